"""Reports on demand over the years and on delivered rating files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.config import materialize, run_dir
from caudal.functions.ratings import is_valid_rating
from caudal.plans.inputs import REPORT_THRESHOLD
from caudal.sources import rating_lines, tables

LONG_TAIL_BY_YEAR_SQL = f"""
WITH c AS (SELECT year(rated_at)::INT AS year, item_id, count(*) AS n FROM ratings
           WHERE rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL GROUP BY ALL),
r AS (SELECT *, n > {REPORT_THRESHOLD} * max(n) OVER (PARTITION BY year) AS head,
             row_number() OVER (PARTITION BY year ORDER BY n) AS i, count(*) OVER (PARTITION BY year) AS items FROM c)
SELECT year, sum(n)::BIGINT AS n_ratings, count(*)::BIGINT AS n_items, count(*) FILTER (head)::BIGINT AS n_head,
       coalesce(sum(n) FILTER (NOT head), 0)::DOUBLE / sum(n) AS tail_share,
       round(sum((2 * i - items - 1) * n)::DOUBLE / (count(*) * sum(n)), 6) AS gini
FROM r GROUP BY year
"""


def long_tail_by_year(spark: SparkSession, data_dir: str, threshold: float = REPORT_THRESHOLD) -> DataFrame:
    """How demand spreads over products in each year.

    One row per year with valid, dated ratings: its ratings, rated items and
    HEAD items (above ``threshold`` times the year's top count), the share of
    ratings that TAIL items get, and the Gini coefficient of the items' counts.
    Items with equal counts are taken together, so each year's window holds one
    row per distinct count, however many items there are.
    """
    ratings = tables.ratings(spark, data_dir).where(is_valid_rating() & F.col("rated_at").isNotNull())
    counts = ratings.groupBy(F.year("rated_at").alias("year"), "item_id").agg(F.count(F.lit(1)).alias("n"))
    levels = counts.groupBy("year", "n").agg(F.count(F.lit(1)).alias("items"))
    year = Window.partitionBy("year")
    below = F.coalesce(F.sum("items").over(year.orderBy("n").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # The items of a level have the ranks below + 1 to below + items; this is the sum of 2 rank - all - 1 over them.
    lead = F.col("items").cast("double") * (2 * F.col("below") + F.col("items") - F.col("all"))
    ranked = (levels.withColumn("below", below).withColumn("all", F.sum("items").over(year))
              .withColumn("head", F.col("n") > threshold * F.max("n").over(year)).withColumn("lead", lead))
    rows = F.col("n") * F.col("items")
    total = F.sum(rows)
    return ranked.groupBy("year").agg(
        total.alias("n_ratings"), F.sum("items").alias("n_items"),
        F.sum(F.when(F.col("head"), F.col("items")).otherwise(0)).alias("n_head"),
        (F.sum(F.when(F.col("head"), 0).otherwise(rows)) / total).alias("tail_share"),
        F.round(F.sum(F.col("lead") * F.col("n")) / (F.sum("items").cast("double") * total), 6).alias("gini"))


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each delivered rating file holds, and whether it repeats another.

    Lines accepted, rejected and skipped (empty lines and headers), the first
    and last accepted time, the number of files with the same lines in the same
    places, and the first of their names. A file's content is told by sums over
    a cryptographic hash of each line and its number, which need no order and
    never bring a whole file together.
    """
    parsed = rating_lines.parse_lines(tables.read_table(spark, data_dir, "rating_lines"))
    digest = F.sha2(F.concat_ws(":", "line_no", "value"), 256)
    part = lambda i: F.sum(F.conv(F.substring(digest, 1 + 15 * i, 15), 16, 10).cast("decimal(20,0)"))
    count = lambda condition: F.count(F.when(condition, 1))
    files = materialize(parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), count(~F.col("skipped") & F.col("reason").isNull()).alias("n_accepted"),
        count(F.col("reason").isNotNull()).alias("n_rejected"), count(F.col("skipped")).alias("n_skipped"),
        F.min("rated_at").alias("first_rated_at"), F.max("rated_at").alias("last_rated_at"),
        F.concat_ws(":", *(part(i).cast("string") for i in range(4))).alias("content")), run_dir(spark, "delivery_report"))
    copies = files.groupBy("content").agg(F.count(F.lit(1)).alias("n_copies"), F.min("file_name").alias("first_copy"))
    return files.join(copies, "content").drop("content")
