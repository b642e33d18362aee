"""Item popularity: counts, means, the HEAD/TAIL cut and rating distributions.

All aggregates are written as ``count``/``sum``/``avg`` so Spark combines them
map-side before the shuffle; one product holding a large share of all rows
therefore costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.config import materialize, run_dir
from caudal.functions.ratings import is_valid_rating, validation_reason

HEAD = "HEAD"
TAIL = "TAIL"


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows whose rating is non-null and within [1, 5]; repeats are kept.

    The predicate reaches the Parquet scan as pushed filters.
    """
    return ratings.where(is_valid_rating("rating"))


def item_popularity(ratings: DataFrame) -> DataFrame:
    """``(item_id, n_ratings)``: rating rows per item, reviewers not deduplicated."""
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def item_mean_rating(ratings: DataFrame) -> DataFrame:
    """``(item_id, avg_rating)``: arithmetic mean of each item's ratings."""
    return ratings.groupBy("item_id").agg(F.avg("rating").alias("avg_rating"))


def item_stats(ratings: DataFrame) -> DataFrame:
    """``(item_id, n_ratings, avg_rating)`` from one aggregation."""
    return ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))


def max_popularity_value(counts: DataFrame, column: str = "n_ratings") -> Column:
    """The largest count, as a scalar subquery evaluated once (0 when empty)."""
    return counts.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint")).scalar()


def max_popularity(counts: DataFrame, column: str = "n_ratings") -> DataFrame:
    """One row ``max_ratings``: the largest count, 0 when there are no items."""
    return counts.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint").alias("max_ratings"))


def segment_column(n: Column, max_n: Column, threshold: float) -> Column:
    """'HEAD' when ``n > threshold * max_n`` (strictly), else 'TAIL'."""
    return F.when(n > F.lit(threshold) * max_n, F.lit(HEAD)).otherwise(F.lit(TAIL))


def label_segments(counts: DataFrame, threshold: float,
                   column: str = "n_ratings", max_from: DataFrame | None = None) -> DataFrame:
    """Add ``segment``. The maximum is taken over ``max_from`` (default: ``counts``)."""
    max_n = max_popularity_value(max_from if max_from is not None else counts, column)
    return counts.withColumn("segment", segment_column(F.col(column), max_n, threshold))


def item_profile(ratings: DataFrame, threshold: float) -> DataFrame:
    """``(item_id, n_ratings, avg_rating, segment)`` of every item with valid ratings.

    The per-item table is written first: the HEAD cut needs its maximum, and
    ratings are then scanned once.
    """
    stats = materialize(item_stats(valid_ratings(ratings)), run_dir(ratings.sparkSession, "item_stats"))
    return label_segments(stats, threshold).select("item_id", "n_ratings", "avg_rating", "segment")


def sort_by_popularity(df: DataFrame) -> DataFrame:
    """Falling count, ties by item id (code-point order)."""
    return df.orderBy(F.desc("n_ratings"), F.asc("item_id"))


def top_rows(df: DataFrame, order_by: list[Column], n: int = 1) -> DataFrame:
    """The first ``n`` rows under ``order_by``: a top-n taken per partition and merged
    (``TakeOrderedAndProject``), never a full sort."""
    return df.orderBy(*order_by).limit(n)


def tail_rating_profile(profile: DataFrame) -> DataFrame:
    """``(avg_rating, n_ratings)`` of each TAIL item; equal pairs stay separate."""
    return profile.where(F.col("segment") == F.lit(TAIL)).select("avg_rating", "n_ratings")


def most_rated_item(counts: DataFrame) -> DataFrame:
    """The item with the most rows, ties to the smallest id; no row when empty.

    A single ``max_by`` over a struct key: partial aggregation, no sort.
    """
    best = counts.agg(F.min(F.struct((-F.col("n_ratings")).alias("neg"), F.col("item_id"))).alias("b"))
    return best.where(F.col("b").isNotNull()).select(
        F.col("b.item_id").alias("item_id"), (-F.col("b.neg")).alias("n_ratings"))


def item_raters(ratings: DataFrame) -> DataFrame:
    """``(item_id, raters)``: each row's user_id, repeats kept, sorted by code point.

    Repeated (item, user) rows are first combined into one counted row so that
    the per-item list is built from distinct reviewers and re-expanded only at
    the end.
    """
    pairs = ratings.groupBy("item_id", "user_id").agg(F.count(F.lit(1)).alias("times"))
    grouped = pairs.groupBy("item_id").agg(
        F.sort_array(F.collect_list(F.struct("user_id", "times"))).alias("r"))
    return grouped.select(
        "item_id",
        F.flatten(F.transform("r", lambda e: F.array_repeat(e["user_id"], e["times"].cast("int"))))
        .alias("raters"))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """``(rating, n)`` over all rows; null is one value; invalid values stay."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def rating_validation_report(ratings: DataFrame) -> DataFrame:
    """``(reason, n_rows, n_items)`` per validation outcome that occurs."""
    return (ratings.select(validation_reason("rating").alias("reason"), "item_id")
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("item_id").alias("n_items")))


def ordinary_least_squares(points: DataFrame, x: str, y: str) -> DataFrame:
    """One row ``(slope, intercept)`` of y on x; both null with fewer than two points."""
    return points.agg(
        F.when(F.count(F.lit(1)) >= 2, F.regr_slope(F.col(y), F.col(x))).alias("slope"),
        F.when(F.count(F.lit(1)) >= 2, F.regr_intercept(F.col(y), F.col(x))).alias("intercept"))


def rating_histogram_trend(ratings: DataFrame) -> DataFrame:
    """Least-squares line of rows per valid rating value against the value's 0-based position.

    The histogram has one row per distinct star value, so ranking it in a
    single window is bounded by the (small) number of distinct values.
    """
    from pyspark.sql import Window

    hist = rating_histogram(valid_ratings(ratings))
    ranked = hist.withColumn("x", (F.row_number().over(Window.orderBy("rating")) - 1).cast("double"))
    return ordinary_least_squares(ranked.withColumn("y", F.col("n").cast("double")), "x", "y")


def popularity_trend(counts: DataFrame) -> DataFrame:
    """Least-squares line of n_ratings against popularity rank, without numbering items.

    Items with the same count occupy one contiguous block of ranks, so the
    sums the fit needs come from one row per distinct count: a block of ``c``
    items with count ``n`` starting at rank ``s`` adds ``n * (c*s + c*(c-1)/2)``
    to the sum of x*y. The number of distinct counts is at most the square
    root of twice the number of ratings, so the one window below stays small.
    """
    from pyspark.sql import Window

    blocks = counts.groupBy("n_ratings").agg(F.count(F.lit(1)).alias("c"))
    w = Window.orderBy(F.desc("n_ratings")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("start", F.coalesce(F.sum("c").over(w), F.lit(0)))
    sums = blocks.agg(
        F.sum("c").cast("double").alias("N"),
        F.sum(F.col("n_ratings").cast("double") * F.col("c")).alias("Sy"),
        F.sum(F.col("n_ratings").cast("double")
              * (F.col("c").cast("double") * F.col("start") + F.col("c").cast("double") * (F.col("c") - 1) / 2))
        .alias("Sxy"))
    mean_x = (F.col("N") - 1) / 2
    mean_y = F.col("Sy") / F.col("N")
    sxx = F.col("N") * (F.col("N") * F.col("N") - 1) / 12
    slope = (F.col("Sxy") - F.col("N") * mean_x * mean_y) / sxx
    ok = F.coalesce(F.col("N"), F.lit(0.0)) >= 2
    return sums.select(
        F.when(ok, slope).alias("slope"),
        F.when(ok, mean_y - slope * mean_x).alias("intercept"))
