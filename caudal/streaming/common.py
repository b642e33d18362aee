"""Stream sources and per-batch sinks shared by the streaming jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def source_pattern(path: str) -> str:
    """A path the file stream source accepts.

    The source needs a folder or a glob; a single file is turned into a glob
    that matches exactly that file.
    """
    if path.endswith("/") or any(c in path for c in "*?[{"):
        return path
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_pattern(path))


COMMIT_SCHEMA = "batch long, attempt string, key string, note long"


def _commit_markers(table_dir: str, batch_id: int) -> str:
    return f"{table_dir}/_commits/batch_{batch_id}"


def is_committed(spark: SparkSession, table_dir: str, batch_id: int) -> bool:
    try:
        return not spark.read.schema(COMMIT_SCHEMA).parquet(f"{_commit_markers(table_dir, batch_id)}/*").isEmpty()
    except AnalysisException:
        return False


def write_batch(df: DataFrame, table_dir: str, batch_id: int,
                notes: list[tuple[str, int | None]] | None = None) -> bool:
    """Write one micro-batch exactly once: a replay of a committed batch writes nothing.

    ``notes`` are ``(key, value)`` pairs stored in the commit marker, so they
    become visible together with the data (see :func:`read_commits`). Each
    attempt has a marker of its own, one file that appears whole or not at all,
    so what a stopped attempt leaves behind never blocks the next. Returns
    False when the batch was already committed.
    """
    spark = df.sparkSession
    if is_committed(spark, table_dir, batch_id):
        return False
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{table_dir}/batch={batch_id}/attempt={attempt}")
    rows = [(batch_id, attempt, key, note) for key, note in notes or [(None, None)]]
    marker = spark.createDataFrame(rows, COMMIT_SCHEMA)
    marker.coalesce(1).write.mode("errorifexists").parquet(f"{_commit_markers(table_dir, batch_id)}/attempt_{attempt}")
    return True


def read_commits(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(batch, attempt, key, note)``: one row per note of every committed batch."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{table_dir}/_commits/*/*")
    except AnalysisException:
        return spark.createDataFrame([], COMMIT_SCHEMA)


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All rows of committed batch attempts written by :func:`write_batch`, with ``batch``."""
    full = T.StructType([*schema.fields, T.StructField("batch", T.LongType()),
                         T.StructField("attempt", T.StringType())])
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{table_dir}/_commits/*/*").select("batch", "attempt")
        data = spark.read.schema(full).option("basePath", table_dir).parquet(f"{table_dir}/batch=*/attempt=*")
    except AnalysisException:
        return spark.createDataFrame([], full).drop("attempt")
    return data.join(commits, ["batch", "attempt"], "left_semi").drop("attempt")
