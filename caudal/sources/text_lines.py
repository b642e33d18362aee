"""Delivered text files as one row per line, with file name and line number.

Spark reads a large file in several splits, so a task knows a line's place in
its split but not how many lines the splits before it hold. The lines are
written once with their place; one count for each split, summed over the splits
before it, then gives every line its number in the whole file. No file passes
through a single task.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.config import materialize, run_dir
from caudal.operators.joins import small_side_join

_SCHEME = "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _relative_name(folder: str):
    """The read file's path below ``folder``, decoded from the form of a URI."""
    root = re.sub(_SCHEME, "", folder).rstrip("/") + "/"
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.replace(F.regexp_replace(path, _SCHEME, ""), F.lit(root), F.lit(""))


def read_text_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """``(file_name, line_no, value)`` for every line of every text file below ``folder``.

    ``folder`` is an absolute path. ``line_no`` counts from 1 within the whole
    file. Only a line feed ends a line: a carriage return stays in ``value``, an
    empty line is a row, and the last line feed starts no further line. The lines
    are written under ``out_dir``.
    """
    out = out_dir or run_dir(spark, "text_lines")
    read = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    lines = materialize(read.select(
        _relative_name(folder).alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), "value"), f"{out}/lines")
    splits = lines.groupBy("file_name", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    shifts = materialize(splits.select(
        "file_name", "split", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift")),
        f"{out}/splits")
    return small_side_join(lines, shifts, ["file_name", "split"], ["place"]).select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "value")
