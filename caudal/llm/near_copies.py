"""Joining texts whose sets of five-word sequences are at least 80 % alike.

Every set is folded into a parity sketch: each member is XORed into one of K
cells, so two sets that differ in D members differ in D cells at most. Alike sets
of similar size therefore share nearly all cells. Of each sketch only so many
cells are looked up as two alike sets could differ in, plus one, rarest first:
one of them must be shared. Passages that many texts quote are common cells and
are seldom looked up. All candidate pairs are then compared exactly.

Groups of near copies are not paired off in full. In each shared cell all texts
are first compared with one of them, the one with the fewest passages of its own:
in a group of edited copies that is the original. Texts that this leaves in
different groups are paired only if their bit sketches allow it: members are
XORed into single bits there, so the Hamming distance of two sketches never
exceeds the number of members in which the sets differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.config import materialize, run_dir
from caudal.llm.step_tables import StepTables
from caudal.operators.joins import small_side_join
from caudal.sources.tables import read_table

SHINGLE = 5
PERCENT = 80  # likeness from which two texts are linked
BAND = 4  # ratio of the largest to the smallest set of a size band
CELL_BITS = 40  # of a cell's hash that are counted, enough to tell a trillion cells apart
SKETCH_BITS = 1024  # of a set's bit sketch
FIRST_ROUNDS = 2  # times that all texts of a cell are compared with one of them; more or fewer give the same groups
FILTER_BITS = 27  # of the table that marks shared cells: 16 MB, whatever the corpus
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the five-word sequences; of the whole text if it has fewer words.

    A-Z count as a-z; words are runs of characters other than ASCII white space.
    """
    # On bytes, lower() and split() know ASCII only.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    rolled = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        rolled = mixed(rolled * MIX + hashes[i:i + len(rolled)])
    return np.unique(rolled)


def most_different(size: int) -> int:
    """Members in which a set of this size and one at least 80 % like it can differ at most."""
    return size * (100 - PERCENT) // PERCENT


def sketches(members: np.ndarray) -> list[np.ndarray]:
    """The filled cells of a set's sketch, as hashes, for each size band it can meet a partner in.

    A band's sketch has 1.5 cells for each member of its smallest set; small sets
    have a cell for each member, so that cells enough are filled.
    """
    found = []
    band = 0
    while BAND ** (band + 1) <= len(members):
        band += 1
    # A set a little above its band's lower end may have a partner in the band below.
    below = band > 0 and len(members) * PERCENT <= 100 * BAND**band
    for b in (band, band - 1)[:1 + below]:
        if b < 3:
            cells = members
        else:
            place = ((members >> np.uint64(32)) * np.uint64(BAND**b * 3 // 2)) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
            # A cell is the XOR of its members; its place and band keep cells apart.
            cells = np.bitwise_xor.reduceat(members, starts) ^ mixed(place[starts])
            if len(cells) <= most_different(len(members)):
                cells = np.concatenate((cells, empty_cells(place[starts], BAND**b * 3 // 2)))
        found.append(mixed(cells ^ mixed(np.array([b + 1], np.uint64))))
    return found


def bit_sketch(members: np.ndarray) -> np.ndarray:
    """Parity of the members that fall on each of ``SKETCH_BITS`` bits."""
    parity = np.bincount((members % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.int64)


def empty_cells(filled: np.ndarray, size: int) -> np.ndarray:
    """Cells without members, needed only if too few others are filled; they are the same for all sets."""
    return mixed(np.setdiff1d(np.arange(size, dtype=np.uint64), filled))


def shared_cells(docs: DataFrame) -> np.ndarray:
    """Bit table of the cells that occur in more than one text; some other cells are marked too."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = [c for text in batch["text"] for c in sketches(shingles(text))]
            if cells:
                cell, n = np.unique(np.concatenate(cells) >> np.uint64(64 - CELL_BITS), return_counts=True)
                yield pd.DataFrame({"cell": cell.view(np.int64), "n": n})

    shared = docs.select("text").mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1")
    slots = shared.groupBy(F.shiftright("cell", CELL_BITS - FILTER_BITS + 6).cast("int").alias("slot")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 as int))")).alias("bits"))
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    rows = slots.toArrow()  # as many rows as the table has slots, at most
    table[rows["slot"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def marked(cells: np.ndarray, table: np.ndarray) -> np.ndarray:
    counted = cells >> np.uint64(64 - CELL_BITS)
    slots = (counted >> np.uint64(CELL_BITS - FILTER_BITS + 6)).astype(np.int64)
    return (table[slots] >> (counted & np.uint64(63)) & np.uint64(1)) == 1


def candidates(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """One row per text: ``n_shingles`` and, if it may have a partner, its set, its bit sketch and the cells to look up.

    ``own`` counts the cells that no other text has, in thousandths.

    ``row`` numbers the rows; it is fixed once they are written. Ids need not be
    unique, so ``text_hash`` tells different texts of one id apart.

    Cells that no other text has come first in every look-up order. A text with
    more of them than an alike text could differ in has no partner.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                members = shingles(text)
                bands, own = [], 0
                for cells in sketches(members) if len(members) else ():
                    common = cells[marked(cells, shared.value)]
                    wanted = most_different(len(members)) + 1 - (len(cells) - len(common))
                    own = 1000 - 1000 * len(common) // len(cells)
                    if wanted > 0:
                        bands.append({"wanted": wanted, "cells": common.view(np.int64)})
                key = np.array([np.bitwise_xor.reduce(mixed(members)), members.sum()], np.uint64).tobytes() if bands else None
                rows.append((len(members), key, own, *((members.view(np.int64), bit_sketch(members), bands) if bands else (None,) * 3)))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_hash", "own", "members", "sketch", "bands"]).assign(
                doc_id=batch["doc_id"].values, text_hash=batch["text_hash"].values)

    schema = ("n_shingles long, set_hash binary, own int, members array<long>, sketch array<long>, "
              "bands array<struct<wanted:int,cells:array<long>>>, doc_id string, text_hash long")
    # As text, an id beside null ones is not rounded.
    return (docs.select(F.col("doc_id").cast("long").cast("string"), "text", F.xxhash64("text").alias("text_hash"))
            .mapInPandas(find, schema).withColumn("doc_id", F.col("doc_id").cast("long")).withColumn("row", F.monotonically_increasing_id()))


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of nodes whose sets are alike."""
    of = lambda side: sets.select(F.col("node").alias(side), F.col("members").alias(f"in_{side}"))
    both = F.size(F.array_intersect("in_a", "in_b"))
    either = F.size("in_a") + F.size("in_b") - both
    return pairs.join(of("a"), "a").join(of("b"), "b").where(100 * both >= PERCENT * either).select("a", "b")


def sizes_alike(a: str, b: str) -> Column:
    """Whether sets of these sizes can be alike at all."""
    return F.least(a, b) * 100 >= PERCENT * F.greatest(a, b)


def sketches_alike(a: str, b: str, n_a: str, n_b: str) -> Column:
    """Whether sets with these bit sketches and sizes can be alike: such sets differ in a ninth of their members at most."""
    words = (F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(SKETCH_BITS // 64))
    return reduce(add, words) * (100 + PERCENT) <= (F.col(n_a) + F.col(n_b)) * (100 - PERCENT)


def first_pairs(cells: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of each cell's text with the fewest cells of its own (``a``) and the cell's other texts (``b``)."""
    first = cells.groupBy("cell").agg(F.min(F.struct("own", "node", "n")).alias("first")).select(
        "cell", F.col("first.node").alias("a"), F.col("first.n").alias("n_a"))
    pairs = (cells.join(first, "cell").where("node <> a").where(sizes_alike("n", "n_a"))
             .select("a", "n_a", F.col("node").alias("b"), F.col("n").alias("n_b")).distinct())
    of = lambda side: sets.select(F.col("node").alias(side), F.col("sketch").alias(f"sketch_{side}"))
    return (pairs.join(of("a"), "a").join(of("b"), "b")
            .where(sketches_alike("sketch_a", "sketch_b", "n_a", "n_b")).select("a", "b"))


def remaining_pairs(placed: DataFrame, sets: DataFrame, tables: StepTables) -> DataFrame:
    """Pairs of texts that share a cell, stand in different ``group``s and can be alike by size and sketch.

    Of two such texts, one at least is outside the cell's most frequent group. So
    only those texts look for partners, and a large group is not paired with itself.
    """
    main = placed.groupBy("cell", "group").agg(F.count(F.lit(1)).alias("texts")).groupBy("cell").agg(
        F.max(F.struct("texts", "group"))["group"].alias("main"), F.count(F.lit(1)).alias("groups")).where("groups > 1").drop("groups")
    still = placed.join(main, "cell").join(sets.select("node", "sketch"), "node")
    still = tables.write(still.select("cell", "node", "n", "group", "sketch", (F.col("group") == F.col("main")).alias("in_main")), "remaining")
    side = lambda rows, name: rows.select("cell", F.col("node").alias(name), *(
        F.col(c).alias(f"{c}_{name}") for c in ("n", "group", "sketch", "in_main")))
    return (side(still.where("not in_main"), "a").join(side(still, "b"), "cell")
            .where("group_a <> group_b and (in_main_b or a < b)").where(sizes_alike("n_a", "n_b"))
            .where(sketches_alike("sketch_a", "sketch_b", "n_a", "n_b")).select("a", "b").distinct())


def components(nodes: DataFrame, links: DataFrame, tables: StepTables) -> DataFrame:
    """``node`` and ``group``, the smallest start ``group`` among all nodes it is linked with, directly or not."""
    both = tables.write(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    current = nodes
    while True:
        heard = (both.join(current, both["a"] == current["node"]).groupBy("b").agg(F.min("group").alias("heard")))
        # A group that hears of a smaller one moves there as a whole, so long chains close fast.
        moves = (current.join(heard, current["node"] == heard["b"]).where("heard < group")
                 .groupBy(F.col("group").alias("old")).agg(F.min("heard").alias("new")))
        moves = tables.write(moves, "moves")
        if moves.isEmpty():
            return current
        moved = current.join(moves, current["group"] == moves["old"], "left")
        current = tables.write(moved.select("node", F.coalesce("new", "group").alias("group")), "groups")


def linked_rows(docs: DataFrame, tables: StepTables | None = None) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``group`` and ``smallest`` of every row of ``docs``.

    Linked rows share a ``group``, whatever their ids; ``smallest`` is the smallest
    ``doc_id`` in it. Both are null for texts that cannot have a partner. The
    result reads from ``tables``.
    """
    tables = tables or StepTables(docs.sparkSession, "near-copy-steps")
    found = tables.write(candidates(docs, shared_cells(docs)), "candidates")
    maybe = found.where("set_hash is not null")
    # Texts with equal sets are one node. Its first row stands for it, and that row's number is shorter than the set's hash.
    named = tables.write(maybe.groupBy("set_hash").agg(F.min("row").alias("node"), F.min("doc_id").alias("smallest")), "nodes")
    nodes = named.select("node", F.col("node").alias("group"))
    texts = maybe.withColumnRenamed("row", "node").join(named.select("node"), "node", "left_semi")
    looked_up = (texts.select("node", F.col("n_shingles").alias("n"), "own", F.posexplode("bands").alias("band", "at"))
                 .select("node", "n", "own", "band", "at.wanted", F.explode("at.cells").alias("cell")))
    looked_up = tables.write(looked_up, "lookups")
    counts = looked_up.groupBy("cell").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    rarest = F.row_number().over(Window.partitionBy("node", "band").orderBy(F.coalesce("texts", F.lit(1)), "cell"))
    cells = (looked_up.join(counts, "cell", "left").withColumn("nth", rarest)
             .where("nth <= wanted and texts > 1").select("node", "n", "own", "cell"))
    cells = tables.write(cells, "cells")
    sets = texts.select("node", "members", "sketch").join(cells.select("node").distinct(), "node", "left_semi")
    sets = tables.write(sets, "sets")

    groups, left = nodes, cells
    for _ in range(FIRST_ROUNDS):
        groups = components(groups, compare(first_pairs(left, sets), sets), tables)
        placed = tables.write(cells.join(groups, "node"), "placed")
        # The next round is for texts outside the group of their cell's first text.
        done = placed.groupBy("cell").agg(F.min(F.struct("own", "node", "group"))["group"].alias("done"))
        left = placed.join(done, "cell").where("group <> done").select(*cells.columns)
    groups = components(groups, compare(remaining_pairs(placed, sets, tables), sets), tables)
    groups = groups.join(named, "node")
    smallest = groups.groupBy("group").agg(F.min("smallest").alias("smallest"))
    groups = small_side_join(groups.select("set_hash", "group"), smallest, ["group"], ["set_hash"])
    return (found.select("doc_id", "text_hash", "n_shingles", "set_hash").join(groups, "set_hash", "left")
            .select("doc_id", "text_hash", "n_shingles", "group", "smallest"))


def link_near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own
    included. Null, empty and blank texts have no shingles and are linked with
    nothing. Rows with a null id take part; they never name a component.
    """
    return linked_rows(docs).select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return link_near_copies(read_table(spark, data_dir, "documents"))


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest ``doc_id``.

    Rows are told apart by id and text, so an id that two texts share costs
    neither its place, and of a repeated row one stays. Null ids come last.
    Blank texts are copies of nothing and all stay.
    """
    spark = docs.sparkSession
    tables = StepTables(spark, "near-copy-steps")
    linked = materialize(linked_rows(docs, tables).where("group is not null").select(
        "group", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash").alias("key")), run_dir(spark, "near-copies"))
    tables.remove()
    first = linked.groupBy("group").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1").drop("rows")
    keys = small_side_join(linked, first, ["group"], ["key"]).groupBy("key", "first").agg(F.count(F.lit(1)).alias("rows"))
    keys = materialize(keys.select("key.*", (F.col("key") == F.col("first")).alias("stays"), "rows").where("not stays or rows > 1"),
                       run_dir(spark, "near-copy-keys"))

    def only(rows: DataFrame, listed: DataFrame, how: str) -> DataFrame:
        same = rows["doc_id"].cast("long").eqNullSafe(listed["doc_id"]) & (F.xxhash64(rows["text"]) == listed["text_hash"])
        return rows.join(listed, same, how)

    repeated = keys.where("stays")
    if repeated.isEmpty():
        return only(docs, keys, "left_anti")
    return only(docs, keys, "left_anti").unionByName(only(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))
