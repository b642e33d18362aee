"""Item popularity profiles kept current while ratings arrive as a stream.

A stateful streaming aggregation keeps ``(n_ratings, sum_rating)`` per item in
the checkpointed state store; in update mode each batch emits only the items
it changed, which the sink appends under ``batch=<id>``. The current profile
of an item is its row from the latest batch that touched it; means and
segments are derived when the table is read, so a new maximum re-segments
every item without rewriting any.

Now and then the rows of all items are compacted into one table, committed like
a batch. Readers take the latest compacted table and the batches after it, so
updates that later ones replaced are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from caudal.functions.ratings import is_valid_rating
from caudal.operators.popularity import label_segments
from caudal.sources.tables import RATINGS_SCHEMA
from caudal.streaming.common import read_batches, read_commits, read_parquet_stream, write_batch

COMPACT_EVERY = 16  # batches

STATE_SCHEMA = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("n_ratings", T.LongType()),
    T.StructField("sum_rating", T.DoubleType()),
])


def start_profile_stream(spark: SparkSession, source: str, checkpoint: str, table_dir: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start the stream from the ratings files at ``source``; every so many batches it compacts the table."""
    ratings = read_parquet_stream(spark, source, RATINGS_SCHEMA, max_files_per_trigger)
    sums = ratings.where(is_valid_rating("rating")).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("item_id", "n_ratings", "sum_rating"), table_dir, batch_id)
        if (batch_id + 1) % compact_every == 0:
            compact_profiles(spark, table_dir)

    writer = (sums.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(item_id, n_ratings, sum_rating, batch)``: the last compacted row of each item and its updates since."""
    updates, compacted = read_batches(spark, table_dir, STATE_SCHEMA), f"{table_dir}/compacted"
    through = read_commits(spark, compacted).agg(F.max("batch")).first()[0]
    if through is None:
        return updates
    stored = read_batches(spark, compacted, STATE_SCHEMA).where(F.col("batch") == through)
    return stored.unionByName(updates.where(F.col("batch") > through))


def latest_sums(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(item_id, n_ratings, sum_rating)``: one current row for each item."""
    return latest_rows(spark, table_dir).groupBy("item_id").agg(
        F.max_by(F.struct("n_ratings", "sum_rating"), "batch").alias("s")).select("item_id", "s.n_ratings", "s.sum_rating")


def compact_profiles(spark: SparkSession, table_dir: str) -> None:
    """Write the current row of every item as one table, under the id of the last committed batch.

    A stop on the way leaves an attempt that nobody reads; what it was to replace is still there.
    """
    last = read_commits(spark, table_dir).agg(F.max("batch")).first()[0]
    if last is not None:
        write_batch(latest_sums(spark, table_dir), f"{table_dir}/compacted", last)


def read_profiles(spark: SparkSession, table_dir: str, threshold: float = 0.05) -> DataFrame:
    """The current profile table: ``(item_id, n_ratings, avg_rating, segment)``."""
    sums = latest_sums(spark, table_dir)
    prof = sums.select("item_id", "n_ratings", (F.col("sum_rating") / F.col("n_ratings")).alias("avg_rating"))
    return label_segments(prof, threshold).select("item_id", "n_ratings", "avg_rating", "segment")


def streaming_item_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the ratings table through the profile aggregation to completion."""
    from caudal.config import run_dir
    from caudal.sources.tables import table_path

    out = out_dir or run_dir(spark, "streaming_item_profile")
    q = start_profile_stream(spark, table_path(data_dir, "ratings"), f"{out}/checkpoint", f"{out}/profiles")
    q.awaitTermination()
    compact_profiles(spark, f"{out}/profiles")
    return read_profiles(spark, f"{out}/profiles")
