"""Continuous ingest of delivered rating lines.

The lines of each new file are parsed and validated with the batch rules
(:mod:`caudal.sources.rating_lines`); accepted rows go to the ratings table
and rejected lines, with their reason, to the quarantine, both keyed by batch
id. The checkpoint records which files each batch read, so a restart neither
skips nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from caudal.sources import rating_lines
from caudal.streaming.common import read_batches, read_parquet_stream, write_batch

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

ACCEPTED_SCHEMA = rating_lines.ACCEPTED_SCHEMA

REJECTED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def start_ingest_stream(spark: SparkSession, source: str, checkpoint: str, table_dir: str,
                        quarantine_dir: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    lines = read_parquet_stream(spark, source, LINES_SCHEMA, max_files_per_trigger)
    parsed = rating_lines.parse_lines(lines)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(rating_lines.accepted_lines(batch), table_dir, batch_id)
        write_batch(rating_lines.rejected_lines(batch), quarantine_dir, batch_id)
        batch.unpersist()

    writer = parsed.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_batches(spark, table_dir, ACCEPTED_SCHEMA).select(*ACCEPTED_SCHEMA.fieldNames())


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return read_batches(spark, quarantine_dir, REJECTED_SCHEMA).select(*REJECTED_SCHEMA.fieldNames())


def streaming_rating_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the delivered lines of ``data_dir`` through the ingest to completion."""
    from caudal.config import run_dir
    from caudal.sources.tables import table_path

    out = out_dir or run_dir(spark, "streaming_rating_ingest")
    q = start_ingest_stream(spark, table_path(data_dir, "rating_lines"), f"{out}/checkpoint",
                            f"{out}/ratings", f"{out}/quarantine")
    q.awaitTermination()
    return read_ingested(spark, f"{out}/ratings")
