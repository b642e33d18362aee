"""Loading jobs: delivered rating files, item-profile refresh and raw metadata lines.

Loads are exactly-once through a commit log. A run writes its rows under
``run=<id>`` folders first and appends its file names to the log last; a run
that stops before the log append leaves folders no reader looks at, and the
next run loads those files again. Readers take only runs named in the log.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from caudal.config import run_dir
from caudal.operators import popularity
from caudal.sources import rating_lines, metadata_lines, tables

PROFILE_BUCKETS = 64
REFRESH_THRESHOLD = 0.05


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def loaded_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """``(file_name, run)`` of every committed load."""
    log = _read_or_none(spark, log_dir)
    return log if log is not None else spark.createDataFrame([], "file_name string, run string")


def committed(spark: SparkSession, table_dir: str, log_dir: str) -> DataFrame:
    """Accepted rows of ``table_dir`` written by committed runs."""
    data = _read_or_none(spark, table_dir)
    if data is None:
        return spark.createDataFrame([], rating_lines.ACCEPTED_SCHEMA)
    runs = loaded_files(spark, log_dir).select("run").distinct()
    return data.join(runs, "run", "left_semi").select(*rating_lines.ACCEPTED_COLUMNS)


def ingest_lines(lines: DataFrame, table_dir: str, quarantine_dir: str, log_dir: str) -> DataFrame:
    """Load every file of ``lines`` not yet in the log; return all committed accepted rows.

    Accepted rows are appended to ``table_dir``, rejected lines (with their
    reason) to ``quarantine_dir``, and the loaded file names to ``log_dir``.
    """
    spark = lines.sparkSession
    run = uuid.uuid4().hex
    done = loaded_files(spark, log_dir).select("file_name")
    pending = lines.join(F.broadcast(done) if _small(done) else done, "file_name", "left_anti")
    parsed = rating_lines.parse_lines(pending)
    staged = f"{table_dir}/_staging/run={run}"
    tables.write_table(parsed, staged)
    parsed = spark.read.parquet(staged)
    tables.write_table(rating_lines.accepted_lines(parsed), f"{table_dir}/run={run}")
    tables.write_table(rating_lines.rejected_lines(parsed), f"{quarantine_dir}/run={run}")
    names = parsed.select("file_name").distinct().withColumn("run", F.lit(run))
    tables.write_table(names.coalesce(1), log_dir, mode="append")  # one file appears whole or not at all
    return committed(spark, table_dir, log_dir)


def _small(df: DataFrame) -> bool:
    from caudal.operators.joins import fits_broadcast

    return fits_broadcast(df)


def ingest_rating_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse, validate and load the delivered rating lines of ``data_dir``."""
    out = out_dir or run_dir(spark, "ingest_rating_lines")
    lines = tables.read_table(spark, data_dir, "rating_lines")
    return ingest_lines(lines, f"{out}/ratings", f"{out}/quarantine", f"{out}/loaded_files")


def rejected_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines that fail validation, with the first failing check."""
    parsed = rating_lines.parse_lines(tables.read_table(spark, data_dir, "rating_lines"))
    return rating_lines.rejected_lines(parsed)


# ---- profile refresh ------------------------------------------------------------------------

def _bucket(buckets: int):
    return F.pmod(F.xxhash64("item_id"), F.lit(buckets)).cast("int")


def _state_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating"),
        F.max("rated_at").alias("last_rated_at"))


def current_state(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The stored per-item sums with their ``bucket``: for each bucket, its latest committed version."""
    manifest = _read_or_none(spark, f"{state_dir}/manifest")
    if manifest is None:
        return None
    latest = manifest.where("bucket is not null").groupBy("bucket").agg(F.max_by("run", "seq").alias("run"))
    data = _read_or_none(spark, f"{state_dir}/profiles")
    # At most one row per bucket.
    return data.join(F.broadcast(latest), ["bucket", "run"], "left_semi").select(
        "item_id", "n_ratings", "sum_rating", "last_rated_at", "bucket")


def profiles_with_segments(state: DataFrame, threshold: float = REFRESH_THRESHOLD) -> DataFrame:
    """Derive means and segments from stored sums; the maximum is re-read every time,
    so a new maximum re-segments unchanged items without rewriting them."""
    prof = state.select("item_id", "n_ratings", (F.col("sum_rating") / F.col("n_ratings")).alias("avg_rating"),
                        "last_rated_at")
    return popularity.label_segments(prof, threshold).select(
        "item_id", "n_ratings", "avg_rating", "segment", "last_rated_at")


def apply_rating_files(new_rows: DataFrame, state_dir: str, base: DataFrame | None = None,
                       buckets: int = PROFILE_BUCKETS) -> DataFrame:
    """Upsert the items touched by files of ``new_rows`` not yet applied.

    ``new_rows`` is ``(file_name, item_id, rating, rated_at)``; ``base`` (valid
    ratings) seeds the state on the first run, which also fixes the number of
    ``buckets``. Only buckets holding changed items get a new version. Every run
    writes under an id of its own, and its manifest, a single file that names the
    run, its buckets and its files, is the commit: what a stopped run has written
    is never read.
    """
    spark = new_rows.sparkSession
    manifest = _read_or_none(spark, f"{state_dir}/manifest")
    run, seq, pending = uuid.uuid4().hex, 0, new_rows
    delta = new_rows.select("item_id", "rating", "rated_at")
    if manifest is not None:
        seq, buckets = manifest.agg(F.max("seq") + 1, F.max("buckets")).first()
        applied = manifest.where("file_name is not null").select("file_name").distinct()
        pending = new_rows.join(applied, "file_name", "left_anti")
        delta = pending.select("item_id", "rating", "rated_at")
    elif base is not None:
        delta = delta.unionByName(base.select("item_id", "rating", "rated_at"))
    merged = _state_sums(delta).withColumn("bucket", _bucket(buckets))
    old = current_state(spark, state_dir)
    if old is not None:
        touched = merged.select("bucket").distinct()  # at most one row per bucket
        old = old.join(F.broadcast(touched), "bucket", "left_semi")
        merged = old.alias("o").join(merged.alias("d"), ["item_id", "bucket"], "full").select(
            "item_id", "bucket",
            (F.coalesce("o.n_ratings", F.lit(0)) + F.coalesce("d.n_ratings", F.lit(0))).alias("n_ratings"),
            (F.coalesce("o.sum_rating", F.lit(0.0)) + F.coalesce("d.sum_rating", F.lit(0.0))).alias("sum_rating"),
            F.greatest("o.last_rated_at", "d.last_rated_at").alias("last_rated_at"))
    (merged.withColumn("run", F.lit(run)).repartition("bucket")
     .write.mode("append").partitionBy("run", "bucket").parquet(f"{state_dir}/profiles"))
    stored = _read_or_none(spark, f"{state_dir}/profiles")
    written = (spark.createDataFrame([], "bucket int") if stored is None
               else stored.where(F.col("run") == run).select("bucket").distinct())
    entry = lambda rows, bucket, name: rows.select(
        F.lit(run).alias("run"), F.lit(seq).alias("seq"), F.lit(buckets).alias("buckets"),
        bucket.cast("int").alias("bucket"), name.cast("string").alias("file_name"))
    commit = entry(written, F.col("bucket"), F.lit(None)).unionByName(
        entry(pending.select("file_name").distinct(), F.lit(None), F.col("file_name")))
    tables.write_table(commit.coalesce(1), f"{state_dir}/manifest", mode="append")
    state = current_state(spark, state_dir) if stored is not None else merged
    return profiles_with_segments(state)


def refresh_item_profiles(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the accepted delivered lines into item profiles seeded from the ratings table."""
    state = state_dir or run_dir(spark, "refresh_item_profiles")
    base = popularity.valid_ratings(tables.ratings(spark, data_dir))
    parsed = rating_lines.parse_lines(tables.read_table(spark, data_dir, "rating_lines"))
    new_rows = rating_lines.accepted_lines(parsed)
    return apply_rating_files(new_rows, state, base)


# ---- metadata lines -------------------------------------------------------------------------

def parse_metadata_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw metadata lines; quarantine those that do not parse; return the records."""
    out = out_dir or run_dir(spark, "parse_metadata_lines")
    parsed = metadata_lines.parse_metadata(tables.read_table(spark, data_dir, "metadata_lines"))
    tables.write_table(parsed, f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    tables.write_table(metadata_lines.unparsed_lines(parsed), f"{out}/quarantine")
    return metadata_lines.parsed_records(parsed)


# ---- reference SQL (DuckDB) -----------------------------------------------------------------

PARSED_RATING_LINES_SQL = r"""
WITH l AS (SELECT file_name, line_no, value,
                  CASE WHEN suffix(value, chr(13)) THEN value[1:length(value) - 1] ELSE value END AS line
           FROM rating_lines),
s AS (SELECT *, string_split(line, ',') AS f FROM l WHERE line <> '' AND line <> 'user,item,rating,time'),
c AS (SELECT file_name, line_no, value, len(f) AS nf,
             regexp_replace(trim(f[1]), '^"(.*)"$', '\1') AS u, regexp_replace(trim(f[2]), '^"(.*)"$', '\1') AS i,
             regexp_replace(trim(f[3]), '^"(.*)"$', '\1') AS r, regexp_replace(trim(f[4]), '^"(.*)"$', '\1') AS t
      FROM s),
k AS (SELECT *, CASE WHEN regexp_full_match(r, '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN r::DOUBLE END AS rv FROM c)
SELECT file_name, line_no, value, u, i, rv, t,
       CASE WHEN nf <> 4 THEN 'field_count'
            WHEN u = '' OR i = '' THEN 'missing_id'
            WHEN rv IS NULL OR rv < 1 OR rv > 5 THEN 'bad_rating'
            WHEN NOT regexp_full_match(t, '[0-9]{1,10}') THEN 'bad_time' END AS reason
FROM k
"""

INGEST_RATING_LINES_SQL = f"""
SELECT file_name, line_no, u AS user_id, i AS item_id, rv AS rating,
       make_timestamp(t::BIGINT * 1000000) AS rated_at
FROM ({PARSED_RATING_LINES_SQL}) WHERE reason IS NULL
"""

REJECTED_RATING_LINES_SQL = f"""
SELECT file_name, line_no, value, reason FROM ({PARSED_RATING_LINES_SQL}) WHERE reason IS NOT NULL
"""

REFRESH_ITEM_PROFILES_SQL = f"""
WITH u AS (SELECT item_id, rating, rated_at FROM ratings WHERE rating BETWEEN 1 AND 5
           UNION ALL SELECT item_id, rating, rated_at FROM ({INGEST_RATING_LINES_SQL})),
s AS (SELECT item_id, count(*)::BIGINT AS n_ratings, avg(rating) AS avg_rating, max(rated_at) AS last_rated_at
      FROM u GROUP BY item_id)
SELECT item_id, n_ratings, avg_rating,
       CASE WHEN n_ratings > {REFRESH_THRESHOLD} * (SELECT max(n_ratings) FROM s) THEN 'HEAD' ELSE 'TAIL' END AS segment,
       last_rated_at
FROM s
"""
