"""Cutting a corpus into training shards that all hold the same mixture of sources.

Proportional stratified interleaving: the rows of each source are shuffled by a
seeded hash and ranked; a row's rank divided by its source's size says how far
through the source it lies. Sorted by that fraction, every stretch of the
corpus holds each source in proportion, so equal cuts give shards whose row
counts differ by one at most and whose mixture matches the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.config import materialize, run_dir
from caudal.llm.spread import bucket_bits, group_key, running_sum
from caudal.sources.tables import read_table

SHARDS = 24
SEED = 20_240_601


def interleave(docs: DataFrame, shards: int = SHARDS, seed: int = SEED, source: str = "source",
               ties: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the shard).

    Shard sizes differ by one row at most, and each shard holds every source
    in the corpus's proportion. Rows with a null source form a source of their
    own. Rows equal in all ``ties`` columns share a hash and may swap places;
    name enough columns in ``ties`` to tell rows apart. Columns of ``docs``
    named ``shard`` or ``slot`` are replaced. An empty table gives an empty one.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    # Input columns travel in a struct, so their names cannot clash with those used here.
    rows = docs.select(F.struct(*kept).alias("row"), group_key(F.col(source)).alias("group"),
                       F.xxhash64(F.lit(seed), *ties).alias("order"), *(F.col(t).alias(f"tie_{i}") for i, t in enumerate(ties)),
                       F.lit(1).cast("long").alias("one"))
    tie_names = [f"tie_{i}" for i in range(len(ties))]
    ranked = running_sum(rows, "group", "order", tie_names, "one", "rank", "size")
    # A source's own offset within a rank keeps many small sources from meeting at one fraction.
    offset = (F.xxhash64(F.lit(seed), "group") / F.lit(2.0**64) + F.lit(0.5))
    spread = materialize(
        ranked.withColumn("fraction", (F.col("rank") + offset) / F.col("size")).drop("one", "rank", "size"),
        run_dir(spark, "interleave"))

    slices = 1 << bucket_bits(spark)
    sliced = spread.withColumn("slice", F.least(F.floor(F.col("fraction") * slices), F.lit(slices - 1)).cast("int"))
    by_slice = Window.orderBy("slice")  # one row per slice, their number fixed by the shuffle partitions
    starts = (sliced.groupBy("slice").agg(F.count(F.lit(1)).alias("n"))
              .select("slice", (F.sum("n").over(by_slice) - F.col("n")).alias("start"),
                      F.sum("n").over(Window.partitionBy()).alias("total")))
    place = F.row_number().over(Window.partitionBy("slice").orderBy("fraction", "group", "order", *tie_names))
    return (sliced.withColumn("place", place).join(starts, "slice")
            .withColumn("position", F.col("start") + F.col("place") - 1)
            .withColumn("shard", F.expr(f"cast(position * {shards} div total as int)"))
            .withColumn("slot", F.expr(f"position - (shard * total + {shards - 1}) div {shards}"))
            .select("row.*", "shard", "slot"))


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot, with its size in bytes and a checksum of its text.

    ``size`` is the text's UTF-8 length plus 8 bytes of record header. A null
    text has a size of 8 and no checksum.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
    placed = interleave(docs, ties=("doc_id", "text_crc32", "size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")
