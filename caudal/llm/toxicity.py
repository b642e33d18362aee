"""Finding toxic words in texts, and toxic texts, with a conditional random field.

A text is a chain of words, each toxic or not. A word's features are its
beginnings and its whole form; the chain adds how often toxic words follow each
other. Texts are only labelled as a whole, so the words to learn from are
labelled first: in toxic texts, those whose most particular telling feature is
surely more common there than in clean texts. Forward and backward passes give each word's
probability of being toxic. Their sum and share in a text give its score; words
above one half are the offending places.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm.batches import arrow_batch, slices
from caudal.sources.tables import read_table

SLOT_BITS = 22  # of a feature's hash, for the place where it is looked up
LONGEST = 10  # characters of a word that its features tell apart
CHAIN = 64  # words in a chain; longer texts are several chains
SAMPLE_PER_CLASS = 700  # labelled texts of each class to learn from, at most
SURE = 1.0  # log ratio from which a feature marks toxic words; it tells once two standard errors lie on one side
USED, MARKED = 3, 8  # texts in which a feature must occur to have a weight, and toxic ones (not just a few copies) to mark words
ROUNDS, RATE, DECAY = 30, 0.5, 1e-3


@lru_cache(maxsize=1)
def characters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point up to 65,535: its lower case, and whether it belongs to words."""
    every = [chr(i) for i in range(1 << 16)]
    lower = [c.lower() for c in every]
    return (np.array([ord(low) if len(low) == 1 else i for i, low in enumerate(lower)], np.uint32),
            np.array([c.isalnum() for c in every]))


@dataclass
class Words:
    """The words of several texts, one after the other."""

    doc: np.ndarray  # of each word, the text's place
    start: np.ndarray  # in code points from the text's beginning
    end: np.ndarray
    form: np.ndarray  # a hash of the word
    features: np.ndarray  # hashes, (words, LONGEST + 1), the most general first; 0 where a word is too short

    def chains(self) -> tuple[np.ndarray, np.ndarray]:
        """Each word's chain and its place in it."""
        first = np.searchsorted(self.doc, self.doc, "left")
        place = np.arange(len(self.doc)) - first
        return np.cumsum(place % CHAIN == 0) - 1, place % CHAIN


def split_words(texts: list[str | None]) -> Words:
    """The words of ``texts``, runs of letters and digits; null counts as empty."""
    lower, in_word = characters()
    codes = np.frombuffer("\n".join([*(text or "" for text in texts), ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.minimum(codes, 0xFFFF)
    edges = np.flatnonzero(np.diff(in_word[codes], prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    begins = np.concatenate([[0], np.cumsum([len(text or "") + 1 for text in texts])])
    doc = np.searchsorted(begins, start, "right") - 1
    low, code = np.concatenate([lower[codes], np.zeros(LONGEST, np.uint32)]), np.zeros(len(start), np.uint32)
    features = np.zeros((len(start), LONGEST + 1), np.uint32)
    whole = np.zeros(len(start), np.uint32)
    for n in range(1, LONGEST + 1):
        code = (code ^ low[start + n - 1]) * np.uint32(0x01000193)
        code ^= code >> np.uint32(15)
        long_enough = end - start >= n
        whole[long_enough] = code[long_enough]
        spread = (code + np.uint32(n)) * np.uint32(0x9E3779B1)
        features[long_enough, n - 1] = spread[long_enough]
    whole = (whole ^ np.minimum(end - start, 255).astype(np.uint32)) * np.uint32(0x85EBCA6B)
    features[:, LONGEST] = whole
    return Words(doc, start - begins[doc], end - begins[doc], whole, features)


class Vocabulary:
    """The features that have weights, numbered from 0, found by their hash."""

    def __init__(self, hashes: np.ndarray) -> None:
        """``hashes`` are distinct, the most frequent last: of two in one slot it is kept."""
        self.hashes = np.append(hashes, np.uint32(0))
        self.slots = np.full(1 << SLOT_BITS, len(hashes), np.int32)
        self.slots[hashes >> np.uint32(32 - SLOT_BITS)] = np.arange(len(hashes))

    def __len__(self) -> int:
        return len(self.hashes) - 1

    def numbers(self, features: np.ndarray) -> np.ndarray:
        """The number of each feature; the vocabulary's length for those without one."""
        found = self.slots[features >> np.uint32(32 - SLOT_BITS)]
        found[self.hashes[found] != features] = len(self)
        return found


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


@dataclass
class Field:
    """Weights of the field and of the curve that turns a text's marginals into its score."""

    vocabulary: Vocabulary
    weights: np.ndarray  # by feature, for a toxic word; the last is for none
    bias: float
    follow: np.ndarray  # log weight of (clean, toxic) after (clean, toxic)
    curve: np.ndarray  # constant, weight of the log of toxic words expected, of their log share

    def suspicion(self, features: np.ndarray) -> np.ndarray:
        """The log weight of each word for being toxic, by its features alone."""
        return self.weights[features].sum(1) + self.bias

    def marginals(self, words: Words, suspicion: np.ndarray, weight: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of being toxic, and the expected number of each succession, weighted by text."""
        chain, place = words.chains()
        shape = (int(chain[-1]) + 1 if len(chain) else 0, CHAIN)
        present, own = np.zeros(shape, bool), np.ones((*shape, 2))
        present[chain, place] = True
        own[chain, place, 1] = np.exp(np.clip(suspicion, -30, 30))
        follow, forward, backward = np.exp(self.follow), np.zeros((*shape, 2)), np.ones((*shape, 2))
        for t in range(CHAIN):
            forward[:, t] = own[:, t] * (forward[:, t - 1] @ follow if t else 1)
            forward[:, t] /= forward[:, t].sum(1, keepdims=True)
        for t in range(CHAIN - 2, -1, -1):
            after = (own[:, t + 1] * backward[:, t + 1]) @ follow.T
            backward[:, t] = np.where(present[:, t + 1, None], after / after.sum(1, keepdims=True), 1)
        both = forward * backward
        toxic = (both[..., 1] / both.sum(2))[chain, place]
        pairs = forward[:, :-1, :, None] * follow * (own * backward)[:, 1:, None, :]
        counted = np.zeros(shape)
        counted[chain, place] = np.broadcast_to(weight, len(chain))
        return toxic, (pairs * (counted[:, 1:] / pairs.sum((2, 3)))[..., None, None]).sum((0, 1))

    def evidence(self, words: Words, toxic: np.ndarray, n_texts: int) -> np.ndarray:
        """Of each text a constant, the log of toxic words expected, and that of their share.

        Marginals count by themselves, so that many faint suspicions do not add up.
        """
        expected = np.bincount(words.doc, toxic ** 2, n_texts)
        share = expected / np.maximum(np.bincount(words.doc, minlength=n_texts), 1)
        return np.stack([np.ones(n_texts), np.log(expected + 0.05), np.log(share + 1e-4)], 1)

    def score(self, texts: list[str | None]) -> tuple[np.ndarray, list[list[dict]]]:
        """Each text's probability of being toxic, and its toxic words as ``start`` and ``end``."""
        words = split_words(texts)
        toxic, _ = self.marginals(words, self.suspicion(self.vocabulary.numbers(words.features)))
        spans: list[list[dict]] = [[] for _ in texts]
        for i in np.flatnonzero(toxic > 0.5).tolist():
            spans[words.doc[i]].append({"start": int(words.start[i]), "end": int(words.end[i])})
        return sigmoid(self.evidence(words, toxic, len(texts)) @ self.curve), spans


def text_counts(words: Words, features: np.ndarray, n_features: int, toxic_text: np.ndarray) -> list[np.ndarray]:
    """Of each numbered feature, the toxic texts and the clean texts that hold it."""
    seen = np.unique(features.astype(np.int64) * len(toxic_text) + words.doc[:, None])
    feature, text = np.divmod(seen, len(toxic_text))
    return [np.bincount(feature[toxic_text[text] == side], minlength=n_features) for side in (True, False)]


def label_words(words: Words, features: np.ndarray, none: int, toxic_text: np.ndarray) -> np.ndarray:
    """Whether each word counts as toxic: its most particular telling feature marks toxic texts, and it is in one.

    ``features`` are numbered; ``none`` stands for no feature.
    """
    found = [n + 0.5 for n in text_counts(words, features, none + 1, toxic_text)]
    share = [n / (1 + np.count_nonzero(toxic_text == side)) for n, side in zip(found, (True, False))]
    ratio, error = np.log(share[0] / share[1]), 2 * np.sqrt(1 / found[0] + 1 / found[1])
    marks = (ratio - error > SURE) & (found[0] > MARKED)
    decided = marks | (ratio + error < SURE)
    marks[none] = decided[none] = False
    best = LONGEST - np.argmax(decided[features[:, ::-1]], 1)
    chosen = features[np.arange(len(best)), best]
    return marks[chosen] & toxic_text[words.doc]


def fit(texts: list[str | None], labels: list[int], share_toxic: float) -> Field:
    """Learn from labelled texts; ``share_toxic`` is the share of label 1 among all labelled texts.

    With one class only, or no text at all, every score is ``share_toxic``.
    """
    prior = np.log(np.clip(share_toxic, 1e-4, 1 - 1e-4) / (1 - np.clip(share_toxic, 1e-4, 1 - 1e-4)))
    field = Field(Vocabulary(np.zeros(0, np.uint32)), np.zeros(1), 0.0, np.zeros((2, 2)), np.array([prior, 0.0, 0.0]))
    toxic_text = np.asarray(labels, int) == 1
    if len(set(labels)) < 2:
        return field
    words = split_words(texts)
    if not len(words.doc):
        return field
    hashes, number = np.unique(words.features, return_inverse=True)
    in_texts = sum(text_counts(words, number.reshape(words.features.shape), len(hashes), toxic_text))
    in_texts[hashes == 0] = 0
    order = np.argsort(in_texts, kind="stable")
    field.vocabulary = Vocabulary(hashes[order[np.searchsorted(in_texts[order], USED):]])
    none = len(field.vocabulary)
    field.weights = np.zeros(none + 1)
    features = field.vocabulary.numbers(words.features)
    known = label_words(words, features, none, toxic_text)
    # Clean texts weigh as much as their share of all labelled texts.
    n_toxic, n_clean = toxic_text.sum(), (~toxic_text).sum()
    weight = np.where(toxic_text, 1.0, max(1.0, np.exp(-prior) * n_toxic / n_clean))[words.doc]
    chain, _ = words.chains()
    joined = np.flatnonzero(chain[1:] == chain[:-1]) + 1
    pairs = np.bincount(2 * known[joined - 1] + known[joined], weight[joined], minlength=4).reshape(2, 2)
    field.bias = float(np.log((known.sum() + 0.5) / (len(known) - known.sum() + 0.5)))
    _, first, form = np.unique(words.form, return_index=True, return_inverse=True)
    features = features[first]  # of each word once
    # Ascent on the likelihood of the words' labels, with steps that shrink where gradients were large.
    sizes = [np.full(none + 1, 1e-3), np.full(5, 1e-3)]
    for _ in range(ROUNDS):
        toxic, expected = field.marginals(words, field.suspicion(features)[form], weight)
        error = np.bincount(form, weight * (known - toxic), len(first))
        slope = np.bincount(features.ravel(), np.repeat(error, LONGEST + 1), none + 1) - DECAY * field.weights
        slope[none] = 0
        others = np.concatenate([[error.sum()], (pairs - expected).ravel()])
        for size, gradient in zip(sizes, (slope, others)):
            size += gradient ** 2
        field.weights += RATE * slope / np.sqrt(sizes[0])
        step = RATE * others / np.sqrt(sizes[1])
        field.bias += float(step[0])
        field.follow += step[1:].reshape(2, 2)
    toxic, _ = field.marginals(words, field.suspicion(features)[form])
    evidence, curve = field.evidence(words, toxic, len(texts)), np.zeros(3)
    for _ in range(25):  # Newton's method for the logistic curve
        chance = sigmoid(evidence @ curve)
        bend = evidence.T * (chance * (1 - chance)) @ evidence + 0.1 * np.eye(3)
        curve += np.linalg.solve(bend, evidence.T @ (toxic_text - chance) - 0.1 * curve)
    curve[0] += prior - np.log(n_toxic / n_clean)
    field.curve = curve
    return field


def learn(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Field:
    """Fit to at most ``per_class`` texts of each label, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (1 toxic, 0 clean, null unknown).
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {row[0]: row[1] for row in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for t in (0, 1)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))  # 2 * per_class rows at most
    rows = sorted(docs.select("doc_id", "text").join(sample, "doc_id").collect(), key=lambda r: (r["doc_id"], r["text"] or ""))
    return fit([r["text"] for r in rows], [r["toxic"] for r in rows], counts.get(1, 0) / max(sum(counts.values()), 1))


def score(docs: DataFrame, field: Field) -> DataFrame:
    """``(doc_id, score, spans)``: each text's probability of being toxic, and where its toxic words are.

    ``spans`` holds code points, ends exclusive. Null and empty texts are scored as
    texts without words; repeated rows are scored each, other columns left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)  # of fixed size
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            scores, spans = shared.value.score(rows.column("text").to_pylist())
            yield arrow_batch({"doc_id": rows.column("doc_id"), "score": scores, "spans": pa.array(spans, span)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(add, f"doc_id {kind}, score double, spans array<struct<start: int, end: int>>")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one fifth of the ids, by checksum, never teaches the field."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, data_dir, "documents")
    field = learn(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score(docs, field).select("doc_id", held_out.alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
