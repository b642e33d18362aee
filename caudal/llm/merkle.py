"""Fingerprints of documents that tell equal texts at once and show where others differ.

A Merkle tree: paragraphs (lines) hash their text, sections (runs of paragraphs
between blank lines) hash their paragraphs, and the root hashes the sections.
Equal roots mean equal texts. Below each paragraph hang short codes of its
passages, cut where the characters themselves say so; an edit changes only the
codes around it, so two fingerprints alone tell how much two texts share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.sources.tables import read_table

SHORT_TEXT = 512  # characters below which passages are also cut finer
PASSAGE, SHORT_PASSAGE = 32, 8  # characters of a passage, on average; one divides the other, so fine cuts include all others
LONGEST = 64  # characters of a passage at most: where a phrase repeats, its characters may never ask for a cut
ROOT = 33  # characters of a fingerprint before its first section
PARAGRAPH = 16  # characters of a paragraph's hash

Codes = tuple[np.ndarray, np.ndarray | None]  # of a text's passages, sorted; and of its fine ones if it is short


def passage_codes(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """32-bit codes of a text's passages and the character at which each begins.

    Cuts depend on four neighbouring characters, and every line starts anew. A
    passage of ``LONGEST`` characters ends in any case. A
    short text has fine passages; the third value says which of them begin a
    passage of the usual length, whose code is the sum of theirs.
    """
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    if not len(chars):
        return np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, bool)
    window = chars * np.uint64(0x9E3779B97F4A7C15)
    for back in (1, 2, 3):
        window[back:] += chars[:-back] * np.uint64((0xC2B2AE3D27D4EB4F * (2 * back + 1)) % 2**64)
    window ^= window >> np.uint64(29)
    window *= np.uint64(0xBF58476D1CE4E5B9)
    window ^= window >> np.uint64(32)
    ends = usual = (window % np.uint64(PASSAGE) == 0) | (chars == 10)
    begins = np.concatenate(([0], np.flatnonzero(usual) + 1, [len(chars)]))
    for i in np.flatnonzero(np.diff(begins) > LONGEST):
        usual[begins[i] + LONGEST - 1:begins[i + 1]:LONGEST] = True
    short = len(chars) < SHORT_TEXT
    if short:
        ends = usual | (window % np.uint64(SHORT_PASSAGE) == 0)
    starts = np.flatnonzero(np.concatenate(([True], ends[:-1])))
    codes = np.add.reduceat(window, starts).astype(np.uint32)
    return codes, starts, np.concatenate(([True], usual[:-1]))[starts] if short else None


def sorted_codes(codes: np.ndarray, begins: np.ndarray | None) -> Codes:
    if begins is None or not len(codes):
        return np.sort(codes), None if begins is None else codes
    return np.sort(np.add.reduceat(codes, np.flatnonzero(begins), dtype=np.uint32)), np.sort(codes)


def fingerprint(text: str) -> tuple[str, Codes]:
    """The fingerprint of a text and its passage codes.

    The form is ``root:section/section``, with paragraphs joined by ``.``. A
    paragraph is its hash, which tells sections apart too, and eight
    hexadecimal digits per passage. In short texts these are fine passages, and
    ``-`` stands where one of the usual length begins.
    """
    codes, starts, usual = passage_codes(text)
    digits = codes.astype(">u4").tobytes().hex()
    width = 8
    if usual is not None:
        digits = "".join("- "[not u] + digits[8 * i:8 * i + 8] for i, u in enumerate(usual))
        width = 9
    lines = text.split("\n")
    begins = np.cumsum([0] + [len(line) + 1 for line in lines])
    first = np.searchsorted(starts, begins) * width
    root, section = hashlib.blake2b(digest_size=16), hashlib.blake2b(digest_size=16)
    written = []
    for i, line in enumerate(lines):
        paragraph = hashlib.blake2b(line.encode("utf-8", "surrogatepass"), digest_size=16)
        section.update(paragraph.digest())
        blank = not line.strip()
        if blank or i == len(lines) - 1:
            root.update(section.digest())
            section = hashlib.blake2b(digest_size=16)
        written.append(paragraph.hexdigest()[:PARAGRAPH] + digits[first[i]:first[i + 1]] + ("/" if blank else "."))
    return f"{root.hexdigest()}:{''.join(written)[:-1].replace(' ', '')}", sorted_codes(codes, usual)


def codes_of(mark: str) -> Codes:
    """The passage codes that a fingerprint holds."""
    body = "".join(paragraph[PARAGRAPH:] for paragraph in mark[ROOT:].replace("/", ".").split("."))
    codes = np.frombuffer(bytes.fromhex(body.replace("-", "")), dtype=">u4").astype(np.uint32)
    if body and "-" not in body:
        return sorted_codes(codes, None)
    begins = np.zeros(len(codes), bool)
    begins[np.cumsum([0] + [len(part) // 8 for part in body.split("-")[1:-1]])[:len(codes)]] = True
    return sorted_codes(codes, begins)


def differing_paragraphs(one: str, other: str) -> tuple[list[int], list[int]]:
    """The paragraphs of each of two fingerprinted texts, numbered from 0, that the other lacks at that place.

    Goes down both trees: equal roots end the search, and only sections that
    differ are searched for their paragraphs.
    """
    found: tuple[list[int], list[int]] = ([], [])
    if one[:ROOT] == other[:ROOT]:
        return found
    trees = [[tuple(p[:PARAGRAPH] for p in section.split(".")) for section in mark[ROOT:].split("/")] for mark in (one, other)]
    starts = [np.cumsum([0] + [len(section) for section in tree]).tolist() for tree in trees]
    for kind, *sections in SequenceMatcher(None, *trees, autojunk=False).get_opcodes():
        if kind == "equal":
            continue
        spans = sections[:2], sections[2:]
        inside = [[p for section in tree[low:high] for p in section] for tree, (low, high) in zip(trees, spans)]
        for same, *places in SequenceMatcher(None, *inside, autojunk=False).get_opcodes():
            for side in (0, 1) if same != "equal" else ():
                begin = starts[side][spans[side][0]]
                found[side].extend(range(begin + places[2 * side], begin + places[2 * side + 1]))
    return found


def likeness(one: Codes, other: Codes) -> float:
    """Share of passages, repeats counted, that two texts have in common: 0 to 1; 1 for two empty texts.

    Two short texts are compared by their fine passages, all others by those of the usual length.
    """
    fine = one[1] is not None and other[1] is not None
    a, b = one[fine], other[fine]
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    (x, n), (y, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    return float(np.minimum(n[i], m[j]).sum() / max(len(a), len(b)))


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as many characters from the start of ``following``."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def compared(doc_id, text: str, following: str, own=None, other=None) -> tuple:
    mark, codes = own or fingerprint(text)
    changed = edited(text, following)
    changed_mark, changed_codes = fingerprint(changed)
    near = lambda a, b, same: 1.0 if same else likeness(a, b)
    next_mark, next_codes = other or fingerprint(following)
    return (doc_id, len(text), hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(), mark, changed_mark,
            near(codes, changed_codes, mark == changed_mark), near(codes, next_codes, mark == next_mark))


def ranges(docs: DataFrame, parts: int) -> DataFrame:
    """``docs`` with ``part``, the range of ids that a row belongs to, and ``closing`` rows.

    Each range also gets the first row of the next one, marked as ``closing``; the last range gets that of the first.
    """
    shares = [i / parts for i in range(1, parts)] or [0.0]
    bounds = docs.agg(F.percentile_approx("doc_id", shares)).first()[0] or []  # one id per range
    before = F.filter(F.array(*map(F.lit, bounds)).cast("array<bigint>"), lambda bound: bound <= F.col("doc_id"))
    rows = docs.withColumn("part", F.least(F.size(before), F.lit(parts - 1)))
    lowest = [row[0] for row in rows.groupBy("part").agg(F.min("doc_id")).select("min(doc_id)").collect()]
    first = (rows.where(F.col("doc_id").isin([i for i in lowest if i is not None]) | F.col("doc_id").isNull())
             .groupBy("part").agg(F.min(F.struct("doc_id", "text")).alias("first")))
    previous = F.coalesce(F.lag("part").over(Window.orderBy("part")), F.max("part").over(Window.partitionBy()))
    closing = first.select("first.*", previous.alias("part"), F.lit(True).alias("closing"))  # one row per range
    return rows.withColumn("closing", F.lit(False)).unionByName(closing)


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, an edited copy of it, and say how like they and the next document are.

    ``docs`` has ``doc_id`` and ``text``; null texts count as empty. The next
    document is the next by ``doc_id`` (nulls first, equal ids by text), after the
    last one the first. Texts are shuffled once, by ranges of ids that each hold
    the document after their last one too. An empty table gives an empty one.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # As text, an id beside null ones is not rounded.
    ordered = (ranges(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")), parts)
               .repartitionById(parts, F.col("part")).sortWithinPartitions("part", "closing", "doc_id", "text")
               .select(F.col("doc_id").cast("string"), "text", "closing"))
    columns = [c.split()[0] for c in COMPARED.split(", ")]

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = []
            for doc_id, text, closing in zip(batch["doc_id"], batch["text"], batch["closing"]):
                own = fingerprint(text)
                if last is not None:
                    rows.append(compared(*last[:2], text, last[2], own))
                last = None if closing else (doc_id, text, own)
            yield pd.DataFrame(rows, columns=columns)

    return ordered.mapInPandas(walk, COMPARED.replace("doc_id long", "doc_id string")).withColumn("doc_id", F.col("doc_id").cast("long"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, with a test of how they answer to an edit."""
    return compare_neighbours(read_table(spark, data_dir, "documents"))
