"""Approximate aggregates: distinct reviewers, count quantiles and heavy hitters.

* Distinct reviewers per item use Spark's HyperLogLog++ (``approx_count_distinct``).
* Quantiles of item counts use ``percentile_approx`` (Greenwald-Khanna).
* HEAD items are found in one pass with Spark's frequent-items sketch
  (``approx_top_k``), of a fixed size whatever the number of items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.02
QUANTILE_ACCURACY = 10_000
HEAVY_HITTERS = 2_000  # items reported; at most 1,000 can hold more than a thousandth of all rows each
HEAVY_HITTER_CAPACITY = 8_192  # items tracked; counts are off by a few parts in ten thousand of all rows at most


def approx_distinct_raters(valid: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``(item_id, n_raters_approx)``: distinct non-empty reviewers, never above the row count."""
    user = F.when(F.col("user_id") != "", F.col("user_id"))
    return valid.groupBy("item_id").agg(
        F.least(F.approx_count_distinct(user, rsd), F.count(F.lit(1))).cast("bigint").alias("n_raters_approx"))


def approx_count_quantiles(counts: DataFrame, quantiles: list[float],
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(q, n_ratings)`` for each requested quantile; no rows for no items."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = counts.agg(F.percentile_approx("n_ratings", qs, accuracy).alias("v"))
    return est.where(F.col("v").isNotNull()).select(
        F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("n_ratings")))).select(
        F.col("q").cast("double"), F.col("n_ratings").cast("bigint"))


def heavy_hitters(items: DataFrame, threshold: float, capacity: int = HEAVY_HITTER_CAPACITY) -> DataFrame:
    """``(item_id, n_ratings_est)`` of items whose estimated count exceeds
    ``threshold`` times the largest estimate. ``items`` holds one ``item_id`` per event."""
    top = items.agg(F.expr(f"approx_top_k(item_id, {HEAVY_HITTERS}, {capacity})").alias("top"))
    largest = F.array_max(F.transform("top", lambda e: e["count"]))
    return (top.select(F.explode(F.filter("top", lambda e: e["count"] > F.lit(threshold) * largest)).alias("e"))
            .select("e.item", F.col("e.count").cast("bigint").alias("n_ratings_est"))
            .withColumnRenamed("item", "item_id"))
