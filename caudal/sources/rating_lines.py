"""Parsing and validation of delivered rating CSV lines.

Each input row is one line ``(file_name, line_no, value)``. One trailing
carriage return is dropped; empty lines and the header
``user,item,rating,time`` are skipped. Other lines are accepted or rejected
with the first failing check:

1. ``field_count``: not exactly 4 comma-separated fields;
2. ``missing_id``: user or item empty after trimming spaces and one pair of
   enclosing double quotes;
3. ``bad_rating``: not digits with at most one decimal point, or outside [1, 5];
4. ``bad_time``: not 1 to 10 digits (Unix seconds, UTC).

Everything is a built-in expression, so parsing runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEADER = "user,item,rating,time"
RATING_PATTERN = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"
TIME_PATTERN = r"^[0-9]{1,10}\z"

ACCEPTED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampNTZType()),
])
ACCEPTED_COLUMNS = ACCEPTED_SCHEMA.fieldNames()
REJECTED_COLUMNS = ["file_name", "line_no", "value", "reason"]


def _clean(field: Column) -> Column:
    """Trim spaces, then remove one pair of enclosing double quotes."""
    return F.regexp_replace(F.trim(field), r'^"(.*)"\z', "$1")


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Unix seconds as a time-zone-free UTC timestamp."""
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``skipped``, ``reason`` (null when accepted) and the parsed columns."""
    v = F.col("value")
    line = F.when(v.endswith("\r"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(v)
    fields = F.split(F.col("_line"), ",", -1)
    user = _clean(F.col("_f")[0])
    item = _clean(F.col("_f")[1])
    rating = _clean(F.col("_f")[2])
    time = _clean(F.col("_f")[3])
    rating_ok = rating.rlike(RATING_PATTERN)
    rating_value = F.when(rating_ok, rating.cast("double"))
    reason = (F.when(F.size("_f") != 4, F.lit("field_count"))
              .when((user == "") | (item == ""), F.lit("missing_id"))
              .when(~rating_ok | (rating_value < 1) | (rating_value > 5), F.lit("bad_rating"))
              .when(~time.rlike(TIME_PATTERN), F.lit("bad_time")))
    parsed = (lines.withColumn("_line", line).withColumn("_f", fields)
              .withColumn("skipped", (F.col("_line") == "") | (F.col("_line") == HEADER))
              .withColumn("reason", F.when(~F.col("skipped"), reason)))
    ok = ~F.col("skipped") & F.col("reason").isNull()
    return parsed.select(
        "file_name", "line_no", "value", "skipped", "reason",
        F.when(ok, user).alias("user_id"), F.when(ok, item).alias("item_id"),
        F.when(ok, rating_value).alias("rating"),
        F.when(ok, epoch_seconds_to_timestamp(time.cast("bigint"))).alias("rated_at"))


def accepted_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("skipped") & F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("skipped") & F.col("reason").isNotNull()).select(*REJECTED_COLUMNS)
