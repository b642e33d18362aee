"""Term statistics in long form: counts, document frequencies and TF-IDF.

A document is a row with an id and an array of terms. Term weights are kept
as ``(id, term, ...)`` rows rather than dense vectors: a document only costs
the terms it holds, and joins on ``term`` let Spark distribute the work by
term (very common terms are spread over tasks).

Weighting follows the smoothed inverse document frequency
``idf = ln((m + 1) / (d + 1))`` where ``m`` counts every document, those
without terms included, and ``d`` counts the documents holding the term.
With a minimum document frequency, terms in fewer documents weigh 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.config import materialize, run_dir
from caudal.functions.text import run_lengths, run_starts
from caudal.operators.joins import small_side_join

HASH_BUCKETS = 1 << 20


def term_frequencies(docs: DataFrame, keys: list[str], terms: str = "terms") -> DataFrame:
    """``(*keys, term, tf)``: occurrences of each distinct term per document."""
    exploded = docs.select(*keys, F.explode(terms).alias("term"))
    return exploded.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf"))


def document_count(docs: DataFrame) -> Column:
    """Number of documents, as a scalar evaluated once."""
    return docs.agg(F.count(F.lit(1)).cast("bigint")).scalar()


def idf_column(m: Column, d: Column) -> Column:
    return F.log((m.cast("double") + 1.0) / (d.cast("double") + 1.0))


def document_frequencies(tf: DataFrame, m: Column, min_doc_freq: int = 2) -> DataFrame:
    """``(term, doc_freq, idf, idf_min_df)`` over the documents behind ``tf``."""
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))
    idf = idf_column(m, F.col("doc_freq"))
    return df.select(
        "term", "doc_freq", idf.alias("idf"),
        F.when(F.col("doc_freq") >= min_doc_freq, idf).otherwise(F.lit(0.0)).alias("idf_min_df"))


def counted_terms(tf: DataFrame) -> DataFrame:
    """``tf`` with ``_d``, the documents that hold each term.

    The counts are written once, so that the texts are read and split once; the
    documents per term come from that table. If the vocabulary is small it is
    broadcast, else the counts of terms that most documents hold are spread.
    """
    out = run_dir(tf.sparkSession, "term_counts")
    counts = materialize(tf, f"{out}/counts")
    freq = materialize(counts.groupBy("term").agg(F.count(F.lit(1)).alias("_d")), f"{out}/documents")
    return small_side_join(counts, freq, ["term"], [c for c in tf.columns if c not in ("term", "tf")])


def tfidf(tf: DataFrame, m: Column, min_doc_freq: int | None = 2,
          weight: str = "weight") -> DataFrame:
    """Add ``weight = tf * idf`` to each ``tf`` row (0 below ``min_doc_freq``).

    ``min_doc_freq=None`` gives the plain weight.
    """
    w = F.col("tf") * idf_column(m, F.col("_d"))
    if min_doc_freq is not None:
        w = F.when(F.col("_d") >= min_doc_freq, w).otherwise(F.lit(0.0))
    return counted_terms(tf).withColumn(weight, w).drop("_d")


def tfidf_both(tf: DataFrame, m: Column, min_doc_freq: int = 2) -> DataFrame:
    """Add ``weight`` (plain) and ``weight_min_df`` from one document-frequency join."""
    plain = F.col("tf") * idf_column(m, F.col("_d"))
    return (counted_terms(tf).withColumn("weight", plain)
            .withColumn("weight_min_df",
                        F.when(F.col("_d") >= min_doc_freq, F.col("weight")).otherwise(F.lit(0.0)))
            .drop("_d"))


def hashed_bucket(term: str | Column, buckets: int = HASH_BUCKETS) -> Column:
    """A fixed bucket in ``0..buckets-1`` for each term (Murmur3 of the string)."""
    t = F.col(term) if isinstance(term, str) else term
    return F.pmod(F.hash(t), F.lit(buckets)).cast("int")


def hashed_term_frequencies(tf: DataFrame, keys: list[str], buckets: int = HASH_BUCKETS) -> DataFrame:
    """``(*keys, bucket, tf)``: term counts folded into hashed buckets.

    ``tf`` has counted terms, or is a table of documents ``(*keys, terms)`` with one row
    each. Documents are folded inside their row: nothing is shuffled, and a task holds the
    buckets of one document at a time.
    """
    if "terms" in tf.columns:
        hashed = tf.select(*keys, F.sort_array(F.transform("terms", lambda t: hashed_bucket(t, buckets))).alias("hashes"))
        return hashed.select(*keys, "hashes", run_starts("hashes").alias("starts")).select(
            *keys, F.inline(run_lengths("hashes", "starts", "bucket", "tf")))
    return (tf.withColumn("bucket", hashed_bucket("term", buckets))
            .groupBy(*keys, "bucket").agg(F.sum("tf").cast("bigint").alias("tf")))


def vocabulary_index(terms: DataFrame) -> DataFrame:
    """``(term, index)``: distinct terms numbered 0.. in ascending code-point order."""
    from caudal.operators.numbering import number_rows

    distinct = terms.select("term").distinct()
    return number_rows(distinct, [F.col("term")], name="index")


def vector_entries(weights: DataFrame, vocabulary: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, index, weight)`` for every non-zero weight."""
    nz = weights.where(F.col("weight") != 0)
    return nz.join(vocabulary, "term").select(*keys, "index", "weight")
