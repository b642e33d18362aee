"""Daily rating counts per item from delivered files, leaving out late lines.

Files arrive in ascending order of their base name (the part of the path after
the last ``/``); files with equal base names arrive together. Lateness is an
event-time watermark on ``rated_at``: a line is late when it is more than
``delay_seconds`` older than the latest ``rated_at`` of the accepted lines of
all files with a smaller base name.

The watermark is kept per file rather than per micro-batch, so the result does
not depend on how many files a trigger picks up: a backlog of thousands of
files can be taken in a few large batches, and files inside one batch still
see the maxima of the earlier files of that batch. Spark's built-in late-row
filter works per batch (and with the watermark of the batch before the
previous one), so the sink applies the watermark itself.

Each batch stores the latest accepted ``rated_at`` of each of its files in its
commit marker. The markers are a table that every batch reduces to the few
maxima it needs, so the driver never holds more than the files of one trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from caudal.sources import rating_lines
from caudal.streaming.common import is_committed, read_batches, read_commits, read_parquet_stream, write_batch
from caudal.streaming.ingest import LINES_SCHEMA

WEEK_SECONDS = 7 * 24 * 3600

COUNTS_SCHEMA = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("n_ratings", T.LongType()),
    T.StructField("sum_rating", T.DoubleType()),
])


def _event_seconds(col: str = "rated_at"):
    return F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {col})")


def base_name(path):
    """The part of a file path after its last ``/``."""
    return F.regexp_extract(path, r"([^/]+)$", 1)


def file_floors(committed: DataFrame, latest: dict[str, int], delay_seconds: int) -> list[tuple[str, int]]:
    """``(base, earliest kept event second)`` for every file of a batch that has an earlier file.

    ``latest`` holds the latest event second of each of the batch's files, and
    ``committed`` (``key``, ``note``) those of the files before. Earlier files are
    those of either with a smaller base name. The committed table is reduced to
    one maximum for each gap between the batch's names.
    """
    names = sorted(latest)
    if not names:
        return []
    gap = F.size(F.filter(F.array(*map(F.lit, names)), lambda name: name <= F.col("key")))
    before = {r.gap: r.es for r in committed.where("key is not null and note is not null")
              .groupBy(gap.alias("gap")).agg(F.max("note").alias("es")).collect()}
    floors, seen = [], []
    for i, name in enumerate(names):
        seen = [max(seen + [before[i]])] if i in before else seen
        if seen:
            floors.append((name, seen[0] - delay_seconds))
        seen = [max(seen + [latest[name]])]
    return floors


def start_daily_counts(spark: SparkSession, source: str, checkpoint: str, out_dir: str,
                       delay_seconds: int = WEEK_SECONDS, max_files_per_trigger: int | None = 256,
                       available_now: bool = False) -> StreamingQuery:
    """Start the stream over delivered-line files at ``source``."""
    lines = read_parquet_stream(spark, source, LINES_SCHEMA, max_files_per_trigger)
    accepted = rating_lines.accepted_lines(rating_lines.parse_lines(lines)).select(
        base_name("file_name").alias("base"), "item_id", "rating",
        F.to_date("rated_at").alias("day"), _event_seconds().alias("es"))
    counts_dir = f"{out_dir}/counts"

    def sink(batch: DataFrame, batch_id: int) -> None:
        if is_committed(spark, counts_dir, batch_id):
            return
        batch.persist()
        latest = {r.base: r.es for r in batch.groupBy("base").agg(F.max("es").alias("es")).collect()}
        floors = file_floors(read_commits(spark, counts_dir), latest, delay_seconds)
        kept = batch
        if floors:
            # one row per file of this batch, bounded by the files a trigger takes
            floor_table = spark.createDataFrame(floors, "base string, floor long")
            kept = (batch.join(floor_table, "base", "left")
                    .where(F.col("floor").isNull() | (F.col("es") >= F.col("floor"))))
        counts = kept.groupBy("item_id", "day").agg(
            F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating"))
        write_batch(counts, counts_dir, batch_id, notes=sorted(latest.items()))
        batch.unpersist()

    writer = accepted.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(item_id, day, n_ratings, sum_rating)`` summed over all batches."""
    counts = read_batches(spark, f"{out_dir}/counts", COUNTS_SCHEMA)
    return counts.groupBy("item_id", "day").agg(
        F.sum("n_ratings").cast("bigint").alias("n_ratings"), F.sum("sum_rating").alias("sum_rating"))
