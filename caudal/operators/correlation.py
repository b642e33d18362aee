"""Pearson correlation of sparse weight vectors over a shared vocabulary.

For vectors ``a`` and ``b`` over ``V`` positions the correlation needs only
``Σa``, ``Σa²``, ``Σb``, ``Σb²`` and ``Σab``; the last comes from joining the
non-zero entries on ``term``, so positions where both are 0 cost nothing.
The output holds every ordered pair, so keep the item list short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pairwise_correlation(items: DataFrame, weights: DataFrame, vocabulary_size: Column) -> DataFrame:
    """``(item_a, item_b, correlation)`` for every ordered pair of ``items`` (``item_id``).

    ``weights`` holds ``(item_id, term, weight)``; absent terms are 0. The
    correlation is null when either vector is constant.
    """
    nz = weights.where(F.col("weight") != 0).join(items.select("item_id"), "item_id", "left_semi")
    stats = items.select("item_id").join(
        nz.groupBy("item_id").agg(
            F.sum("weight").alias("s1"), F.sum(F.col("weight") * F.col("weight")).alias("s2"),
            F.count(F.lit(1)).alias("nnz"), F.min("weight").alias("lo"), F.max("weight").alias("hi")),
        "item_id", "left")
    v = vocabulary_size.cast("double")
    constant = (F.coalesce(F.col("nnz"), F.lit(0)) == 0) | (
        (F.col("nnz") == vocabulary_size) & (F.col("lo") == F.col("hi")))
    stats = stats.select(
        "item_id", F.coalesce("s1", F.lit(0.0)).alias("s1"), F.coalesce("s2", F.lit(0.0)).alias("s2"),
        constant.alias("constant"))
    ids = items.agg(F.collect_list("item_id").alias("ids")).scalar()
    a = stats.select(F.col("item_id").alias("item_a"), F.col("s1").alias("s1a"),
                     F.col("s2").alias("s2a"), F.col("constant").alias("ca")).withColumn("_ids", ids)
    pairs = a.select("*", F.explode("_ids").alias("item_b")).drop("_ids")
    b = stats.select(F.col("item_id").alias("item_b"), F.col("s1").alias("s1b"),
                     F.col("s2").alias("s2b"), F.col("constant").alias("cb"))
    pairs = pairs.join(b, "item_b")
    dots = (nz.select(F.col("item_id").alias("item_a"), "term", F.col("weight").alias("wa"))
            .join(nz.select(F.col("item_id").alias("item_b"), "term", F.col("weight").alias("wb")), "term")
            .groupBy("item_a", "item_b").agg(F.sum(F.col("wa") * F.col("wb")).alias("dot")))
    j = pairs.join(dots, ["item_a", "item_b"], "left")
    dot = F.coalesce(F.col("dot"), F.lit(0.0))
    num = v * dot - F.col("s1a") * F.col("s1b")
    den = F.sqrt((v * F.col("s2a") - F.col("s1a") * F.col("s1a"))
                 * (v * F.col("s2b") - F.col("s1b") * F.col("s1b")))
    corr = F.when(F.col("ca") | F.col("cb"), F.lit(None).cast("double")).otherwise(num / den)
    return j.select("item_a", "item_b", corr.alias("correlation"))
