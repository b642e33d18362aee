"""Scoring text quality with naive Bayes support vectors.

A text is the set of its character sequences of one to four characters, hashed
to a fixed number of features. Each feature is scaled by the log ratio of its
counts in good and bad texts; on these a linear support vector machine is fitted
by dual coordinate descent. A logistic curve turns its margin into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm.batches import arrow_batch, slices
from caudal.sources.tables import read_table

FEATURES = 1 << 16
LONGEST = 4  # characters in a sequence
SAMPLE_PER_CLASS = 2_000  # labelled texts of each class to learn from, at most
COST, ROUNDS = 1.0, 12


def features(text: str | None) -> np.ndarray:
    """Sorted numbers of the features that occur in the whole of ``text``; none for null or empty texts."""
    chars = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    seen, code = np.zeros(FEATURES, bool), np.zeros(len(chars), np.uint32)
    for n in range(1, min(LONGEST, len(chars)) + 1):
        code = (code[:len(chars) - n + 1] * np.uint32(0x01000193)) ^ (chars[n - 1:] * np.uint32(0x9E3779B1))
        seen[(code ^ np.uint32(n * 0x2545F491 % 2**32)) >> np.uint32(16)] = True
    return np.flatnonzero(seen)


@dataclass
class Model:
    """Weights per feature and the curve from margin to probability."""

    ratio: np.ndarray
    weight: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, found: np.ndarray) -> float:
        scale = self.ratio[found]
        return float(scale @ self.weight[found]) / max(float(np.sqrt(scale @ scale)), 1e-9) + self.bias

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features(text)) + self.offset, -500, 500))))


def fit(texts: list[str | None], labels: list[int], share_good: float, seed: int = 5) -> Model:
    """Fit the model to a sample; ``share_good`` is the share of label 1 among all labelled texts.

    With one class only, or no text at all, every score is ``share_good``.
    """
    prior = float(np.log(np.clip(share_good, 1e-4, 1 - 1e-4) / (1 - np.clip(share_good, 1e-4, 1 - 1e-4))))
    sign = np.where(np.asarray(labels, int) == 1, 1.0, -1.0)
    ratio, weight = np.zeros(FEATURES), np.zeros(FEATURES)
    if len(set(labels)) < 2:
        return Model(ratio, weight, 0.0, 0.0, prior)
    found = [features(text) for text in texts]
    counts = {s: np.ones(FEATURES) for s in (1.0, -1.0)}
    for f, s in zip(found, sign):
        counts[s][f] += 1
    ratio = np.log(counts[1.0] / counts[1.0].sum()) - np.log(counts[-1.0] / counts[-1.0].sum())
    rows = [ratio[f] / max(np.linalg.norm(ratio[f]), 1e-9) for f in found]

    # Dual coordinate descent: each text's multiplier in turn moves to its optimum between 0 and COST.
    # A constant feature of 1 carries the bias.
    dual, bias, order = np.zeros(len(rows)), 0.0, np.random.default_rng(seed)
    for _ in range(ROUNDS):
        for i in order.permutation(len(rows)):
            gradient = sign[i] * (rows[i] @ weight[found[i]] + bias) - 1
            new = min(max(dual[i] - gradient / (rows[i] @ rows[i] + 1), 0.0), COST)
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weight[found[i]] += step * rows[i]
                bias += step
                dual[i] = new

    model = Model(ratio, weight, bias, 1.0, 0.0)
    margins = np.array([model.margin(f) for f in found])
    slope, offset = 1.0, 0.0
    for _ in range(300):  # gradient ascent on the likelihood of the labels
        error = (sign > 0) - 1 / (1 + np.exp(-np.clip(slope * margins + offset, -500, 500)))
        slope, offset = slope + 2 * np.mean(error * margins) - 0.001 * slope, offset + 2 * np.mean(error)
    sampled = np.log((sign > 0).sum() / (sign < 0).sum())
    return Model(ratio, weight, bias, slope, offset + prior - sampled)


def learn(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Model:
    """Fit the model to at most ``per_class`` texts of each label, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null unknown).
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    counts = {row[0]: row[1] for row in known.groupBy("quality").count().collect()}
    chosen = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for q in (0, 1)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))  # 2 * per_class rows at most
    rows = sorted(docs.select("doc_id", "text").join(sample, "doc_id").collect(), key=lambda r: (r["doc_id"], r["text"] or ""))
    return fit([r["text"] for r in rows], [r["quality"] for r in rows], counts.get(1, 0) / max(sum(counts.values()), 1))


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is good. Null texts count as empty."""
    kept = [c for c in docs.columns if c != "score"]
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, text):
            yield arrow_batch({**dict(zip(rows.schema.names, rows.columns)),
                               "score": [shared.value.score(t) for t in rows.column(text).to_pylist()]})

    schema = docs.select(*kept, F.lit(0.0).alias("score")).schema
    return docs.select(*kept).mapInArrow(add, schema)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; one third of the ids, by checksum, never teaches the model."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = learn(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
