"""Popularity jobs over the ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.config import run_dir
from caudal.functions.ratings import is_valid_rating
from caudal.operators import numbering, popularity
from caudal.plans import inputs
from caudal.sources import tables

# Reference SQL (DuckDB) for the results of these jobs, over a view ``ratings``.
VALID_RATINGS_SQL = "SELECT * FROM ratings WHERE rating BETWEEN 1 AND 5"

ITEM_POPULARITY_SQL = f"""
SELECT item_id, count(*)::BIGINT AS n_ratings FROM ({VALID_RATINGS_SQL}) GROUP BY item_id
"""

ITEM_MEAN_RATING_SQL = f"""
SELECT item_id, avg(rating) AS avg_rating FROM ({VALID_RATINGS_SQL}) GROUP BY item_id
"""

MAX_POPULARITY_SQL = f"""
SELECT coalesce(max(n), 0)::BIGINT AS max_ratings
FROM (SELECT count(*) AS n FROM ({VALID_RATINGS_SQL}) GROUP BY item_id)
"""


def item_profile_sql(threshold: float) -> str:
    """Reference SQL of the item profile at a HEAD threshold."""
    return f"""
WITH s AS (SELECT item_id, count(*)::BIGINT AS n_ratings, avg(rating) AS avg_rating
           FROM ({VALID_RATINGS_SQL}) GROUP BY item_id)
SELECT item_id, n_ratings, avg_rating,
       CASE WHEN n_ratings > {threshold} * (SELECT max(n_ratings) FROM s) THEN 'HEAD' ELSE 'TAIL' END AS segment
FROM s
"""


ITEM_PROFILE_SQL = item_profile_sql(0.5)
LONG_TAIL_REPORT_SQL = item_profile_sql(0.05) + "ORDER BY n_ratings DESC, item_id"
TAIL_RATING_PROFILE_SQL = f"SELECT avg_rating, n_ratings FROM ({item_profile_sql(0.05)}) WHERE segment = 'TAIL'"

MOST_RATED_ITEM_SQL = f"""
SELECT item_id, n_ratings FROM ({ITEM_POPULARITY_SQL}) ORDER BY n_ratings DESC, item_id LIMIT 1
"""

ITEM_RATERS_SQL = f"""
SELECT item_id, list_sort(list(user_id)) AS raters FROM ({VALID_RATINGS_SQL}) GROUP BY item_id
"""

RATING_HISTOGRAM_SQL = "SELECT rating, count(*)::BIGINT AS n FROM ratings GROUP BY rating"

RATING_HISTOGRAM_TREND_SQL = f"""
WITH h AS (SELECT rating, count(*) AS n FROM ({VALID_RATINGS_SQL}) GROUP BY rating),
p AS (SELECT (row_number() OVER (ORDER BY rating) - 1)::DOUBLE AS x, n::DOUBLE AS y FROM h)
SELECT CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) END AS intercept FROM p
"""

LONG_TAIL_CURVE_SQL = f"""
SELECT (row_number() OVER (ORDER BY n_ratings DESC, item_id) - 1)::BIGINT AS position, item_id, n_ratings
FROM ({ITEM_POPULARITY_SQL})
"""

LONG_TAIL_CURVE_TREND_SQL = f"""
WITH p AS (SELECT position::DOUBLE AS x, n_ratings::DOUBLE AS y FROM ({LONG_TAIL_CURVE_SQL}))
SELECT CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) END AS intercept FROM p
"""

RATING_VALIDATION_REPORT_SQL = """
SELECT reason, count(*)::BIGINT AS n_rows, count(DISTINCT item_id)::BIGINT AS n_items
FROM (SELECT item_id, CASE WHEN rating IS NULL THEN 'null_rating'
                           WHEN rating < 1 OR rating > 5 THEN 'rating_out_of_range'
                           ELSE 'ok' END AS reason FROM ratings)
GROUP BY reason
"""


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per item (valid ratings; reviewers not deduplicated)."""
    return popularity.item_popularity(inputs.valid_ratings(spark, data_dir))


def item_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean star rating per item over its valid rows."""
    return popularity.item_mean_rating(inputs.valid_ratings(spark, data_dir))


def max_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest valid rating count of any item; 0 when there are none."""
    return popularity.max_popularity(item_popularity(spark, data_dir))


def item_profile(spark: SparkSession, data_dir: str,
                 threshold: float = inputs.RECOMMENDER_THRESHOLD) -> DataFrame:
    """Count, mean and segment per item at the recommender's HEAD cut."""
    return inputs.profile(spark, data_dir, threshold)


def long_tail_report(spark: SparkSession, data_dir: str,
                     threshold: float = inputs.REPORT_THRESHOLD, out_dir: str | None = None) -> DataFrame:
    """Profile every rated item at the report's cut, by falling popularity.

    Writes under ``out_dir``: ``quarantine`` (rows with a null or out-of-range
    rating) and ``quarantine_count``, ``item_profile`` and
    ``tail_rating_profile``. Returns the sorted profile read back.
    """
    out = out_dir or run_dir(spark, "long_tail_report")
    raw = tables.ratings(spark, data_dir)
    bad = raw.where(~F.coalesce(is_valid_rating("rating"), F.lit(False)))
    tables.write_table(bad, f"{out}/quarantine")
    tables.write_table(spark.read.parquet(f"{out}/quarantine").agg(F.count(F.lit(1)).alias("n_rows")),
                       f"{out}/quarantine_count")
    profile = popularity.item_profile(raw, threshold)
    tables.write_table(profile, f"{out}/item_profile")
    stored = spark.read.parquet(f"{out}/item_profile")
    tables.write_table(popularity.tail_rating_profile(stored), f"{out}/tail_rating_profile")
    return popularity.sort_by_popularity(stored).select("item_id", "n_ratings", "avg_rating", "segment")


def tail_rating_profile(spark: SparkSession, data_dir: str,
                        threshold: float = inputs.REPORT_THRESHOLD) -> DataFrame:
    """``(avg_rating, n_ratings)`` of every TAIL item."""
    return popularity.tail_rating_profile(inputs.profile(spark, data_dir, threshold))


def most_rated_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item with the most valid ratings (ties to the smallest id)."""
    return popularity.most_rated_item(item_popularity(spark, data_dir))


def item_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's reviewers, one entry per valid row, sorted."""
    return popularity.item_raters(inputs.valid_ratings(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per rating value over all rows, null and invalid values included."""
    return popularity.rating_histogram(tables.ratings(spark, data_dir))


def rating_histogram_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of the valid-rating histogram against value position."""
    return popularity.rating_histogram_trend(tables.ratings(spark, data_dir))


def long_tail_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(position, item_id, n_ratings)``: items ranked by falling popularity."""
    counts = item_popularity(spark, data_dir)
    ranked = numbering.number_rows(counts, [F.desc("n_ratings"), F.asc("item_id")])
    return ranked.select("position", "item_id", "n_ratings")


def long_tail_curve_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of popularity against popularity rank."""
    return popularity.popularity_trend(item_popularity(spark, data_dir))


def rating_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct items per validation outcome."""
    return popularity.rating_validation_report(tables.ratings(spark, data_dir))
