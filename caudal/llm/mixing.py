"""Mixing sources to target weights with a curriculum that shifts during training.

Each source has a number of words to deliver (its target) and a weight that
changes over training time 0 to 1. The integral of that weight is the source's
cumulative demand. A source's documents are laid end to end in a seeded order,
again and again for as long as the target asks; where a copy of a document lies
in that stream, the inverse of the demand curve says when it is due. Sorting
by that training position gives the order in which to read the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.config import materialize, run_dir
from caudal.llm.spread import group_key, running_sum
from caudal.llm.words import word_count
from caudal.operators.joins import small_side_join
from caudal.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)  # of the sources in code-point order, repeating
TRENDS = (0.5, 0.0, -0.5)  # heavy sources grow towards the end of training, light ones shrink
SHARE = 1.5  # words to take over all sources, as a multiple of the words there are
MOST_PASSES = 2  # times a document may be read at most
SEED = 7_411


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, trends: tuple[float, ...] = TRENDS,
                   share: float = SHARE, passes: int = MOST_PASSES) -> DataFrame:
    """Add ``target`` and ``trend`` to one row per source (``source``, ``source_size``).

    All targets add up to ``share`` times all words, split by weight. A target
    stops at ``passes`` times its source's size and the excess goes to the other
    sources by weight, until no target is above its limit. So there is one
    level at which every target is ``min(limit, weight * level)``: with the
    sources sorted by limit over weight, it is the first level at which the next
    source stays below its limit.
    """
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (F.col("nth") % len(values) + 1).cast("int"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    by_limit = Window.orderBy("fill", "nth").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (sizes.withColumn("nth", F.row_number().over(by_name) - 1)
            .withColumn("weight", pick(weights)).withColumn("trend", pick(trends))
            .withColumn("limit", F.col("source_size") * float(passes))
            .withColumn("fill", F.col("limit") / F.col("weight"))
            .withColumn("left", F.sum("source_size").over(everything) * share
                        - F.coalesce(F.sum("limit").over(by_limit), F.lit(0.0)))
            .withColumn("level", F.col("left") / (F.sum("weight").over(everything)
                                                  - F.coalesce(F.sum("weight").over(by_limit), F.lit(0.0))))
            .withColumn("level", F.min_by(F.when(F.col("level") <= F.col("fill"), F.col("level")),
                                          F.when(F.col("level") <= F.col("fill"), F.struct("fill", "nth"))).over(everything))
            .withColumn("target", F.least("limit", F.coalesce(F.col("weight") * F.col("level"), F.col("limit"))))
            .select("source", "source_size", "target", "trend"))


def due(demand: Column, trend: Column) -> Column:
    """Training time at which a source has delivered the share ``demand`` of its target.

    The weight runs linearly from 1 - ``trend`` to 1 + ``trend``, so the demand met
    by time t is (1 - trend) t + trend t^2; this is its inverse.
    """
    start = F.lit(1.0) - trend
    return 2 * demand / (start + F.sqrt(start * start + 4 * trend * demand))


def curriculum(docs: DataFrame, words: Column | None = None, source: str = "source",
               ties: tuple[str, ...] = ("doc_id",), seed: int = SEED, **plan) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target``, ``taken`` and ``positions`` to every document.

    ``positions`` lists the training times (0 to 1) at which the document is
    read, once per copy taken; ``taken`` is the words of all its copies. A copy
    is taken if its middle lies before the source's target, so a source's taken
    words miss the target by half a document at most. Null texts have size 0
    and documents without words are never taken. Null sources form one source.
    Input columns with these names are replaced. ``words`` gives a document's
    size if it is not to be counted from ``text``; ``plan`` goes to
    :func:`source_targets`.
    """
    passes = plan.get("passes", MOST_PASSES)
    added = ("size", "source_size", "target", "taken", "positions")
    rows = docs.select(F.struct(*(c for c in docs.columns if c not in added)).alias("row"),
                       F.col(source).alias("source"), group_key(F.col(source)).alias("group"),
                       (word_count(F.col("text")) if words is None else words).alias("size"),
                       F.xxhash64(F.lit(seed), *ties).alias("order"),
                       *(F.col(t).alias(f"tie_{i}") for i, t in enumerate(ties)))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, **plan).withColumn("group", group_key(F.col("source"))).drop("source")
    ordered = running_sum(rows, "group", "order", [f"tie_{i}" for i in range(len(ties))], "size", "before", "all")
    middle = lambda nth: F.col("before") + nth * F.col("source_size") + F.col("size") / 2
    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(passes - 1)), middle),
                      lambda at: (F.col("size") > 0) & (at < F.col("target")))
    return (small_side_join(ordered, targets, ["group"], ["order"])
            .withColumn("positions", F.transform(copies, lambda at: due(at / F.col("target"), F.col("trend"))))
            .select("row.*", "size", "source_size", "target",
                    (F.size("positions") * F.col("size")).cast("long").alias("taken"), "positions"))


def training_order(mixed: DataFrame) -> DataFrame:
    """One row per copy taken, range-sorted by its training ``position``."""
    copies = mixed.withColumn("position", F.explode("positions")).drop("positions")
    parts = int(mixed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return copies.repartitionByRange(parts, "position").sortWithinPartitions("position")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document, and when training reads them; in reading order."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    docs = materialize(docs, run_dir(spark, "word-counts"))  # texts are read once, the counts several times
    mixed = curriculum(docs, words=F.col("words")).drop("words")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (mixed.withColumn("position", F.array_min("positions"))
            .repartitionByRange(parts, F.col("position").asc_nulls_last(), "doc_id")
            .sortWithinPartitions(F.col("position").asc_nulls_last(), "doc_id"))
