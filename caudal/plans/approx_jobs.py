"""Approximate popularity jobs over valid ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caudal.operators import popularity, sketches
from caudal.plans import inputs

POPULARITY_QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-empty reviewers per item."""
    return sketches.approx_distinct_raters(inputs.valid_ratings(spark, data_dir))


def approx_popularity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of item rating counts."""
    counts = popularity.item_popularity(inputs.valid_ratings(spark, data_dir))
    return sketches.approx_count_quantiles(counts, POPULARITY_QUANTILES)


def approx_head_items(spark: SparkSession, data_dir: str,
                      threshold: float = inputs.REPORT_THRESHOLD) -> DataFrame:
    """HEAD items found in one pass with a frequent-items sketch."""
    return sketches.heavy_hitters(inputs.valid_ratings(spark, data_dir), threshold)
