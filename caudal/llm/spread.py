"""Running sums within groups of any size.

A window over a whole group would put a source that holds a third of the
corpus into one task. Here a group's rows are ordered by a seeded hash, cut
into buckets by the hash's leading bits and summed within each bucket; the
buckets' totals, a small table, give each bucket its start. No task sees more
than one bucket of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def bucket_bits(spark: SparkSession) -> int:
    """Leading hash bits so that a group's buckets outnumber the shuffle partitions four to one."""
    return max(1, (4 * int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())


def group_key(column: Column) -> Column:
    """A never-null text that tells null apart from every value."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def running_sum(df: DataFrame, group: str, order: str, ties: list[str], value: str,
                before: str, total: str) -> DataFrame:
    """Add ``before``, the sum of ``value`` over the group's earlier rows, and ``total``, over all its rows.

    ``order`` is a 64-bit hash column; ``ties`` settle equal hashes. ``group``
    must not hold nulls (see :func:`group_key`). Rows equal in ``order`` and
    all ``ties`` may swap places.
    """
    bucketed = df.withColumn("_bucket", F.shiftrightunsigned(order, 64 - bucket_bits(df.sparkSession)).cast("int"))
    by_group = Window.partitionBy(group)
    starts = (bucketed.groupBy(group, "_bucket").agg(F.sum(value).alias("_sum"))
              .withColumn("_start", F.sum("_sum").over(
                  by_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
              .select(group, "_bucket", F.coalesce("_start", F.lit(0)).alias("_start"),
                      F.sum("_sum").over(by_group).alias(total)))
    inside = (Window.partitionBy(group, "_bucket").orderBy(order, *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (bucketed.withColumn(before, F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(starts, [group, "_bucket"])
            .withColumn(before, F.col(before) + F.col("_start")).drop("_bucket", "_start"))
