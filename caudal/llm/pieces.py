"""Encoding texts into a SentencePiece vocabulary and back, as a shortest path.

A weighted finite-state transducer reads characters and writes pieces. Its arcs
are the vocabulary's pieces, and the bytes of any character that no piece holds;
the normaliser writes a leading space and marks spaces. Composed with a text,
its states are the places between characters and the last piece written; the
path of least total weight is the encoding.

Vocabularies made by merging pairs have one more rule, which is part of the
transducer: a piece may follow another only if merging, best pair first, would
leave the two as they are. One path obeys it throughout, the merged encoding.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm.batches import arrow_batch, slices
from caudal.sources.tables import read_table

SPACE = "▁"  # stands for a space inside pieces
MODEL_FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")  # read on the driver only
CACHED_WORDS, CACHED_PAIRS, LONGEST_CACHED = 800_000, 500_000, 40
HEAD = 3  # characters by which the longest piece that may begin at a place is looked up
OTHER_CHARACTER = 1e6  # weight of a character that no piece holds


@dataclass
class Transducer:
    """The arcs of a vocabulary: piece to id and weight, and each byte's id."""

    ids: dict[str, int]
    weights: dict[str, float]
    byte_ids: list[int]
    written: list[bytes]  # what each id stands for, in bytes
    merging: bool
    longest: int = 0
    reach: dict[str, int] = field(default_factory=dict)  # length of the longest piece with this beginning
    words: dict[str, bytes] = field(default_factory=dict)
    pairs: dict[tuple[str, str], bool] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.ids), default=1)
        for piece in self.ids:
            self.reach[piece[:HEAD]] = max(HEAD, len(piece), self.reach.get(piece[:HEAD], 0))
        # No piece goes on past a space mark or holds a line feed, so words can be encoded one by one.
        self.by_words = not any(re.search(f"[^{SPACE}]{SPACE}|\n", piece) for piece in self.ids)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "words": {}, "pairs": {}}

    def merged(self, text: str) -> list[str]:
        """``text`` after merging neighbours into pieces, lightest first, the leftmost of equals."""
        weigh = lambda a, b: self.weights.get(a + b, math.inf)
        parts = list(text)
        weights = list(map(weigh, parts, parts[1:]))
        while weights and (lightest := min(weights)) < math.inf:
            i = weights.index(lightest)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del weights[i]
            if i:
                weights[i - 1] = weigh(parts[i - 1], parts[i])
            if i < len(weights):
                weights[i] = weigh(parts[i], parts[i + 1])
        return parts

    def stands(self, left: str, piece: str) -> bool:
        """Whether ``piece`` may follow ``left`` ("" at the start); the answer is kept in ``pairs``."""
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        known = self.pairs[left, piece] = (
            not (left and left + piece in self.ids) and self.merged(left + piece) == ([left, piece] if left else [piece]))
        return known

    def lightest_path(self, text: str) -> list[str]:
        """Pieces on the path of least weight through ``text``."""
        reached: list[tuple[float, str]] = [(0.0, "")]
        for end in range(1, len(text) + 1):
            ways = ((reached[start][0] + self.weights.get(text[start:end], OTHER_CHARACTER), text[start:end])
                    for start in range(max(0, end - self.longest), end) if end - start == 1 or text[start:end] in self.ids)
            reached.append(min(ways, key=lambda way: way[0]))
        found, end = [], len(text)
        while end:
            found.append(reached[end][1])
            end -= len(found[-1])
        return found[::-1]

    def merged_path(self, text: str) -> list[str]:
        """Pieces on the only path through ``text`` on which each piece may follow the one before.

        Long pieces are tried first. At most one path leads to any place, so a
        place from which no piece goes on is never entered again.
        """
        ids, pairs, reach = self.ids, self.pairs, self.reach
        size, found, closed = len(text), [""], set()
        at, end = 0, min(size, reach.get(text[:HEAD], HEAD))
        while at < size:
            piece = text[at:end]
            if piece in ids or end - at == 1:
                fits = pairs.get((found[-1], piece))
                if fits is None:
                    fits = self.stands(found[-1], piece)
                if fits and end not in closed:
                    found.append(piece)
                    at, end = end, min(size, end + reach.get(text[end:end + HEAD], HEAD))
                    continue
            end -= 1
            while end == at:  # no piece goes on from here: shorten the one before
                closed.add(at)
                at -= len(found.pop())
                end -= 1
        return found[1:]

    def path(self, text: str) -> list[int]:
        """Ids on the shortest path through ``text``, which is normalised."""
        ids: list[int] = []
        for piece in self.merged_path(text) if self.merging else self.lightest_path(text):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.byte_ids[b] for b in piece.encode("utf-8", "surrogatepass"))
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of the whole text; none for null or empty texts."""
        if not text:
            return np.empty(0, np.int32)
        text = SPACE + text.replace(" ", SPACE)
        found = []
        for word in re.findall(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n", text) if self.by_words else [text]:
            ids = self.words.get(word)
            if ids is None:
                ids = np.array(self.path(word), np.int32).tobytes()
                if len(word) <= LONGEST_CACHED:
                    if len(self.words) >= CACHED_WORDS:
                        self.words.clear()
                    self.words[word] = ids
            found.append(ids)
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """The text that ids stand for. A space mark in the original comes back as a space."""
        text = b"".join(map(self.written.__getitem__, np.asarray(ids, np.int32).tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def compile_vocabulary(model_file: str) -> Transducer:
    """Read a SentencePiece model with an identity normaliser and byte fallback.

    Merge vocabularies number their pieces by falling whole-number scores;
    others carry log probabilities, whose negatives are the arcs' weights.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    every = range(model.vocab_size())
    plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    ids = {model.id_to_piece(i): i for i in plain}
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    written = [b""] * len(every)
    for piece, i in ids.items():
        written[i] = piece.replace(SPACE, " ").encode()
    for b, i in enumerate(byte_ids):
        written[i] = bytes([b])
    weights = {piece: -model.get_score(i) for piece, i in ids.items()}
    return Transducer(ids, weights, byte_ids, written, merging=all(w == int(w) for w in weights.values()))


def encode_texts(docs: DataFrame, transducer: Transducer, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``piece_ids``, ``n_pieces`` and ``round_trip`` (decoding gives the text again) of each row.

    Null and empty texts have no pieces and count as coming back. The columns
    named in ``keep`` follow unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(transducer)  # of the vocabulary's size

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for rows in slices(batches, "text"):
            texts = rows.column("text").to_pylist()
            ids = [automaton.encode(text) for text in texts]
            counts = np.array(list(map(len, ids)), np.int32)
            yield arrow_batch({
                "doc_id": rows.column("doc_id"), "n_pieces": counts,
                "piece_ids": pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), np.concatenate(ids)),
                "round_trip": [automaton.decode(i) == (text or "") for i, text in zip(ids, texts)],
                **{name: rows.column(name) for name in keep}})

    kept = "".join(f", `{name}` {docs.schema[name].dataType.simpleString()}" for name in keep)
    return docs.select(F.col("doc_id").cast("long"), "text", *keep).mapInArrow(
        encode, "doc_id long, n_pieces int, piece_ids array<int>, round_trip boolean" + kept).select(
        "doc_id", "piece_ids", "n_pieces", "round_trip", *keep)


def encoded_documents(spark: SparkSession, data_dir: str, model_file: str = MODEL_FILE) -> DataFrame:
    """All documents as piece ids of the vocabulary in ``model_file``."""
    return encode_texts(read_table(spark, data_dir, "documents"), compile_vocabulary(model_file))
