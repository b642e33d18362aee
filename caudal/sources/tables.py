"""Table access and the declared schemas of the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampNTZType()),
])

# Headerless CSV exports carry the time as Unix seconds.
RATINGS_CSV_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("unix_seconds", T.LongType()),
])

CATEGORIES_TYPE = T.ArrayType(T.ArrayType(T.StringType()))

# Product metadata as the JSON lines carry it; ``asin`` becomes ``item_id``.
PRODUCTS_JSON_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("brand", T.StringType()),
    T.StructField("categories", CATEGORIES_TYPE),
    T.StructField("description", T.StringType()),
    T.StructField("sales_rank", T.StructType([T.StructField("category", T.StringType()), T.StructField("rank", T.LongType())])),
    T.StructField("related", T.StructType([T.StructField(name, T.ArrayType(T.StringType()))
                                           for name in ("also_bought", "also_viewed", "bought_together")])),
    T.StructField("im_url", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings table with its declared four columns."""
    return read_table(spark, data_dir, "ratings").select(
        F.col("user_id").cast("string"), F.col("item_id").cast("string"),
        F.col("rating").cast("double"), F.col("rated_at").cast("timestamp_ntz"))


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


# Spark reads a quoted "" as null while the null text is ""; a null text that
# cannot occur keeps "" an empty string, and unquoted empty fields stay null.
CSV_NO_NULL_TEXT = "\u0000"


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless rating CSV files ``user,item,rating,unix_seconds``.

    The schema is declared, so no inference pass runs; malformed rows fail the
    read (FAILFAST) unless the caller filters them first with
    :mod:`caudal.sources.rating_lines`. A quoted empty field (``""``) is an
    empty string; an unquoted empty field is missing (null). Spaces around
    values are kept: ids are compared exactly.
    """
    raw = (spark.read.schema(RATINGS_CSV_SCHEMA).option("header", "false")
           .option("mode", "FAILFAST").option("nullValue", CSV_NO_NULL_TEXT)
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    return raw.select(
        "user_id", "item_id", "rating",
        F.expr("timestampadd(SECOND, unix_seconds, TIMESTAMP_NTZ'1970-01-01 00:00:00')")
        .alias("rated_at"))


def read_products_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines product metadata with a declared schema."""
    raw = spark.read.schema(PRODUCTS_JSON_SCHEMA).json(path)
    return raw.withColumnRenamed("asin", "item_id")


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write a result as a distributed table (one file per task).

    By default the path must be new, so an existing table is never replaced.
    """
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def products_sql(spark: SparkSession, products_df: DataFrame, query: str,
                 view: str = "products") -> DataFrame:
    """Register product metadata as a temporary view and run ``query`` over it.

    Catalyst plans the SQL like any DataFrame code, so filters written as
    ``IS NOT NULL`` reach the Parquet scan.
    """
    products_df.createOrReplaceTempView(view)
    return spark.sql(query)
