"""Aligning the tokens that two tokenizers make of the same texts.

Both token sequences spell the same bytes. Where a token of either ends, a
stretch ends: each stretch lies in one token of each side and is one link
between them. Where tokens of both sides end, a group of aligned tokens ends.

How many documents link a pair of ids is counted in dense vectors: the distinct
pairs get numbers from a minimal perfect hash, each task adds its counts up in
one vector, and the vectors are summed as a tree. A second pass over the
documents aligns them again and looks the counts up; the pair stored under each
number tells whether the hash met a pair it knows.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.config import materialize, run_dir
from caudal.llm.batches import arrow_batch, slices
from caudal.llm.perfect_hash import PerfectHash, build
from caudal.sources.tables import read_table

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
HELD_PAIRS = 1 << 19  # pairs a task holds before it hands their counts on
SECTION = 1 << 16  # numbers in one stored part of a count vector
FAN_IN = 16  # vectors that are summed at a time


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokenizers:
    """A byte-level merge vocabulary (A) and a SentencePiece one (B), with the bytes of each token."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: bytes) -> None:
        import sentencepiece
        import tiktoken

        spec, characters = json.loads(byte_vocabulary), byte_characters()
        special = {token["content"] for token in spec["added_tokens"]}
        ranks = {bytes(map(characters.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_vocabulary)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.vocab_size())]

    def encode(self, texts: list[str | None]) -> Tokens:
        """The tokens of each text; none if it is null or empty, or if either vocabulary does not spell a space and the text."""
        a_ids, b_ids, counts = [], [], []
        for text, b in zip(texts, self.b.encode([text or "" for text in texts], num_threads=1)):
            spelled = b" " + (text or "").encode("utf-8", "replace")
            a = self.a.encode_ordinary(" " + text) if text and b"".join(map(self.b_bytes.__getitem__, b)) == spelled else []
            if b"".join(map(self.a_bytes.__getitem__, a)) != spelled:
                a = b = []
            a_ids.append(np.array(a, np.int32))
            b_ids.append(np.array(b, np.int32))
            counts.append((len(a), len(b)))
        return Tokens(np.concatenate(a_ids), np.concatenate(b_ids), *np.array(counts, np.int64).T)


@dataclass
class Tokens:
    """Token ids of several documents, one after the other, and how many each document has."""

    a: np.ndarray
    b: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray


@dataclass
class Aligned:
    """Aligned tokens of several documents, one after the other."""

    doc: np.ndarray  # of each link, the document's place
    a: np.ndarray  # of each link, its A id
    b: np.ndarray
    a_stops: np.ndarray  # of each group, the number of A tokens up to its end
    b_stops: np.ndarray
    group_doc: np.ndarray


def align(tokens: Tokens, a_sizes: np.ndarray, b_sizes: np.ndarray) -> Aligned:
    """Links and groups of ``tokens``, given the bytes of each id of A and B."""
    a_ends, b_ends = np.cumsum(a_sizes[tokens.a]), np.cumsum(b_sizes[tokens.b])
    total = int(a_ends[-1]) if len(a_ends) else 0
    a_here, b_here = np.zeros(total + 1, bool), np.zeros(total + 1, bool)
    a_here[a_ends], b_here[b_ends] = True, True
    ends = np.flatnonzero(a_here | b_here)
    a_here, b_here = a_here[ends], b_here[ends]
    a_at, b_at = np.cumsum(a_here), np.cumsum(b_here)  # tokens that end up to here
    a_in, b_in = a_at - a_here, b_at - b_here  # the tokens that the stretch lies in
    doc = np.repeat(np.arange(len(tokens.n_a)), tokens.n_a)[a_in]
    both = a_here & b_here
    return Aligned(doc, tokens.a[a_in], tokens.b[b_in], a_at[both], b_at[both], doc[both])


def write_groups(tokens: Tokens, found: Aligned) -> list[str]:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3``: A ids, then B ids, in order."""
    a_group = np.searchsorted(found.a_stops, np.arange(len(tokens.a)), "right")
    b_group = np.searchsorted(found.b_stops, np.arange(len(tokens.b)), "right")
    a_place = np.arange(len(tokens.a)) + np.concatenate([[0], found.b_stops])[a_group]
    b_place = np.arange(len(tokens.b)) + found.a_stops[b_group]
    ids = np.empty(len(tokens.a) + len(tokens.b), np.int64)
    ids[a_place], ids[b_place] = 3 * tokens.a.astype(np.int64), 3 * tokens.b.astype(np.int64)
    ids[a_place[found.a_stops - 1]] += 1  # the mark that follows an id: a comma, a bar or a semicolon
    ids[b_place[found.b_stops - 1]] += 2
    used, at = np.unique(ids, return_inverse=True)
    names = np.array([f"{i // 3}{',|;'[i % 3]}" for i in used.tolist()], object)[at]
    stops = np.cumsum(tokens.n_a + tokens.n_b).tolist()
    return ["".join(names[start:stop].tolist())[:-1] for start, stop in zip([0, *stops], stops)]


def tokenize(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: bytes) -> DataFrame:
    """``(doc_id, a_ids, b_ids)`` of each document's whole text."""
    files = docs.sparkSession.sparkContext.broadcast((byte_vocabulary, piece_vocabulary))

    def lists(ids: np.ndarray, counts: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids, pa.int32()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(*files.value)
        for rows in slices(batches, "text"):
            found = tokenizers.encode(rows.column("text").to_pylist())
            yield arrow_batch({"doc_id": rows.column("doc_id"), "a_ids": lists(found.a, found.n_a), "b_ids": lists(found.b, found.n_b)})

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type(docs)}, a_ids array<int>, b_ids array<int>")


def id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def stored_tokens(rows: pa.RecordBatch) -> Tokens:
    """The tokens in rows of :func:`tokenize`."""
    a, b = rows.column("a_ids"), rows.column("b_ids")
    return Tokens(*(ids.flatten().to_numpy() for ids in (a, b)),
                  *(pc.list_value_length(ids).to_numpy().astype(np.int64) for ids in (a, b)))


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with their summed counts."""
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(at, counts, len(distinct)).astype(np.int64)


def linked_pairs(tokens: DataFrame, a_sizes: np.ndarray, b_sizes: np.ndarray) -> DataFrame:
    """``(pair, n)``: documents that link each id pair, partly summed. A pair is A id times B ids plus B id."""
    n_b, n_pairs = len(b_sizes), len(a_sizes) * len(b_sizes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        waiting = [pairs]

        def merge() -> tuple[np.ndarray, np.ndarray]:
            new = np.concatenate(waiting)
            del waiting[1:]
            return add_up(np.concatenate([pairs, new]), np.concatenate([counts, np.ones(len(new), np.int64)]))

        for rows in slices(batches, "a_ids"):
            found = align(stored_tokens(rows), a_sizes, b_sizes)
            waiting.append(np.unique(found.doc * n_pairs + found.a * np.int64(n_b) + found.b) % n_pairs)
            if sum(map(len, waiting)) > HELD_PAIRS:
                pairs, counts = merge()
                if len(pairs) > HELD_PAIRS:
                    yield arrow_batch({"pair": pairs, "n": counts})
                    pairs, counts = pairs[:0], counts[:0]
        pairs, counts = merge()
        yield arrow_batch({"pair": pairs, "n": counts})

    return tokens.mapInArrow(count, "pair long, n long")


@dataclass
class PairCounts:
    """For each id pair the number of documents that link it."""

    numbers: PerfectHash
    pairs: np.ndarray  # the pair under each number
    counts: np.ndarray
    highest: np.ndarray  # of each A id, the count of its most frequent pair

    def look_up(self, pairs: np.ndarray) -> np.ndarray:
        """The counts of ``pairs``; 0 for those that no document links."""
        at = self.numbers.numbers(pairs)
        known = at >= 0
        known[known] = self.pairs[at[known]] == pairs[known]
        return np.where(known, self.counts[np.where(known, at, 0)], 0) if len(self.counts) else np.zeros(len(pairs), np.int64)


def sum_vectors(vectors: DataFrame) -> DataFrame:
    """Stored vectors ``(section, part, counts, pairs)`` of all parts, summed ``FAN_IN`` at a time as a tree."""

    def add(group: pd.DataFrame) -> pd.DataFrame:
        counts = sum(np.frombuffer(c, np.int64) for c in group["counts"])
        pairs = np.maximum.reduce([np.frombuffer(p, np.int64) for p in group["pairs"]])
        if any(((p := np.frombuffer(q, np.int64)) != pairs)[p >= 0].any() for q in group["pairs"]):
            raise ValueError("two id pairs share a number")
        return pd.DataFrame({"section": group["section"].iloc[:1], "part": group["part"].iloc[:1],
                             "counts": [counts.tobytes()], "pairs": [pairs.tobytes()]})

    parts = (vectors.agg(F.max("part")).first()[0] or 0) + 1
    while parts > 1:
        merged = vectors.withColumn("part", F.floor(F.col("part") / FAN_IN).cast("int")).groupBy("section", "part").applyInPandas(
            add, vectors.schema)
        vectors, parts = materialize(merged, run_dir(vectors.sparkSession, "pair-counts")), -(-parts // FAN_IN)
    return vectors


def count_pairs(linked: DataFrame, n_a: int, n_b: int) -> PairCounts:
    """Sum the written table ``linked`` (:func:`linked_pairs`) into one vector indexed by a perfect hash.

    The result holds some 16 bytes for each distinct pair, of which there are at
    most ``n_a`` times ``n_b``, however many documents there are.
    """
    spark = linked.sparkSession
    numbers = build(materialize(linked.select("pair").distinct(), run_dir(spark, "distinct-pairs")), stride=n_b)
    shared = spark.sparkContext.broadcast(numbers)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        size = -(-shared.value.n_keys // SECTION) * SECTION
        counts, pairs = np.zeros(size, np.int64), np.full(size, -1, np.int64)
        for batch in batches:
            found, n = add_up(batch["pair"].to_numpy(), batch["n"].to_numpy())
            at = shared.value.numbers(found)
            counts[at] += n
            pairs[at] = found
        for section in range(size // SECTION):
            here = slice(section * SECTION, (section + 1) * SECTION)
            if counts[here].any():
                yield pd.DataFrame({"section": [section], "part": TaskContext.get().partitionId(),
                                    "counts": [counts[here].tobytes()], "pairs": [pairs[here].tobytes()]})

    vectors = materialize(linked.mapInPandas(fill, "section int, part int, counts binary, pairs binary"), run_dir(spark, "pair-counts"))
    rows = sorted(sum_vectors(vectors).collect(), key=lambda row: row.section)
    whole = lambda name: np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(row[name], np.int64) for row in rows)])[:numbers.n_keys]
    pairs, counts = whole("pairs"), whole("counts")
    highest = np.zeros(n_a, np.int64)
    np.maximum.at(highest, pairs // n_b, counts)
    return PairCounts(numbers, pairs, counts, highest)


def align_documents(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: bytes) -> DataFrame:
    """Each document's tokens in two vocabularies, aligned, with how usual their links are.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links; ``n_best``
    counts the links whose pair is the most frequent of its A id (ties included) and
    ``count_sum`` sums the pairs' document counts over the links. ``groups`` lists the
    aligned ids (:func:`write_groups`). Null and empty texts, and texts that a
    vocabulary cannot spell, have no tokens. Repeated rows count each; columns
    other than ``doc_id`` and ``text`` are left out.
    """
    spark, tokenizers = docs.sparkSession, Tokenizers(byte_vocabulary, piece_vocabulary)
    a_sizes, b_sizes = (np.array(list(map(len, tokens)), np.int64) for tokens in (tokenizers.a_bytes, tokenizers.b_bytes))
    tokens = materialize(tokenize(docs, byte_vocabulary, piece_vocabulary), run_dir(spark, "aligned-tokens"))
    linked = materialize(linked_pairs(tokens, a_sizes, b_sizes), run_dir(spark, "linked-pairs"))
    shared = spark.sparkContext.broadcast(count_pairs(linked, len(a_sizes), len(b_sizes)))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "a_ids"):
            ids, known = stored_tokens(rows), shared.value
            found = align(ids, a_sizes, b_sizes)
            counts = known.look_up(found.a * np.int64(len(b_sizes)) + found.b)
            best = counts == known.highest[found.a]
            stops = np.searchsorted(found.doc, np.arange(len(rows)), "right")
            per_doc = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], stops])])
            yield arrow_batch({
                "doc_id": rows.column("doc_id"), "n_a": ids.n_a, "n_b": ids.n_b,
                "n_groups": np.bincount(found.group_doc, minlength=len(rows)), "n_links": np.diff(stops, prepend=0),
                "n_best": per_doc(best.astype(np.int64)), "count_sum": per_doc(counts), "groups": write_groups(ids, found)})

    return tokens.mapInArrow(report, f"doc_id {id_type(docs)}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                     "count_sum long, groups string")


def read_vocabularies(folder: str) -> tuple[str, bytes]:
    """The two vocabulary files of ``folder``; only the driver reads them."""
    with open(os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as a, open(os.path.join(folder, PIECE_VOCABULARY), "rb") as b:
        return a.read(), b.read()


def aligned_documents(spark: SparkSession, data_dir: str, vocabularies: str | None = None) -> DataFrame:
    """All documents, aligned; their groups as a hash. ``vocabularies`` defaults to the folder in TOKENIZER_DIR."""
    files = read_vocabularies(vocabularies or os.environ["TOKENIZER_DIR"])
    aligned = align_documents(read_table(spark, data_dir, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups").withColumn("doc_id", F.col("doc_id").cast("long"))
