"""How visible pages are to visitors who follow links: random-surfer scores.

Each round a visitor follows one of the page's links with probability
``damping`` and else jumps to any page; pages without links always jump. Two
link graphs over the same pages are scored in the same rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.config import checkpoint_dir, materialize, run_dir

DAMPING = 0.85
ROUNDS = 20
SECTION = 50_000  # links of one page that one task follows together


def related_links(products: DataFrame) -> DataFrame:
    """``(page, target)``: every product id named in a product's related lists."""
    lists = F.array(*[F.coalesce(f"related.{name}", F.array().cast("array<string>"))
                      for name in ("also_bought", "also_viewed", "bought_together")])
    return products.select(F.col("item_id").alias("page"), F.explode(F.flatten(lists)).alias("target"))


def page_links(pages: DataFrame, links: DataFrame, added: DataFrame) -> DataFrame:
    """``(page, target, present)``: each link between two different pages once.

    ``present`` tells the links of ``links`` from those that only ``added`` has.
    """
    both = links.select("page", "target", F.lit(True).alias("present")).unionByName(
        added.select("page", "target", F.lit(False).alias("present")))
    known = pages.select("page")
    return (both.where(F.col("page") != F.col("target")).groupBy("page", "target").agg(F.max("present").alias("present"))
            .join(known, "page", "left_semi")
            .join(known.withColumnRenamed("page", "target"), "target", "left_semi"))


def lay_out(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` checkpointed in partitions of ``keys``, sorted, so that joins on them leave it in place.

    Adaptive execution hides how a checkpoint is partitioned, so it is off while this one is written.
    """
    conf = df.sparkSession.conf
    parts, adaptive = int(conf.get("spark.sql.shuffle.partitions")), conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.repartition(parts, *keys).sortWithinPartitions(*keys).checkpoint()
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def numbered_links(links: DataFrame, ids: DataFrame) -> DataFrame:
    """``(id, section, targets, n_present)``: the links of each page as one list of page numbers, or several if it is long.

    ``ids`` is ``(page, id, n_added)``; the first ``n_present`` targets of a list are present links.
    """
    own = links.join(ids.select("page", "id", F.ceil(F.col("n_added") / SECTION).alias("sections")), "page")
    named = own.join(ids.select(F.col("page").alias("target"), F.col("id").alias("to")), "target")
    listed = named.groupBy("id", F.pmod(F.xxhash64("to"), F.col("sections")).alias("section")).agg(
        F.collect_list(F.when(F.col("present"), F.col("to"))).alias("old"),
        F.collect_list(F.when(~F.col("present"), F.col("to"))).alias("new"))
    return listed.select("id", "section", F.concat("old", "new").alias("targets"), F.size("old").alias("n_present"))


def visibility(pages: DataFrame, links: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """``(page, score, score_added)`` after ``rounds``: by present links only, and by all links.

    ``pages`` is ``(page)`` without repeats and ``links`` is from :func:`page_links`.
    Pages are numbered, and the list of each page's links is laid out once and stays
    where it is; a round moves only scores and per-target sums combined in each task.
    A page with very many links is followed in sections by several tasks.
    """
    spark = pages.sparkSession
    checkpoint_dir(spark)
    out = run_dir(spark, "visibility")
    degrees = links.groupBy("page").agg(F.count_if("present").alias("n"), F.count(F.lit(1)).alias("n_added"))
    ids = materialize(pages.join(degrees, "page", "left").select(
        "page", F.monotonically_increasing_id().alias("id"), F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce("n_added", F.lit(0)).alias("n_added")), f"{out}/pages")
    n_pages = ids.count()
    even = F.lit(1.0 / max(n_pages, 1))
    state = ids.select("id", "n", "n_added", even.alias("score"), even.alias("score_added"))
    placed = lay_out(numbered_links(links, ids), ["id", "section"])
    sections = F.ceil(F.col("n_added") / SECTION)

    for i in range(1, rounds + 1):
        idle = state.agg(F.coalesce(F.sum(F.when(F.col("n") == 0, F.col("score"))), F.lit(0.0)),
                         F.coalesce(F.sum(F.when(F.col("n_added") == 0, F.col("score_added"))), F.lit(0.0))).first()
        jump = [((1 - damping) + damping * d) / max(n_pages, 1) for d in idle]
        sent = state.where(F.col("n_added") > 0).select(
            "id", F.try_divide("score", "n").alias("part"), (F.col("score_added") / F.col("n_added")).alias("part_added"),
            F.explode(F.sequence(F.lit(0).cast("long"), sections - 1)).alias("section"))
        followed = placed.join(sent, ["id", "section"]).select(
            "n_present", "part", "part_added", F.posexplode("targets").alias("place", "id"))
        received = followed.groupBy("id").agg(
            F.sum(F.when(F.col("place") < F.col("n_present"), F.col("part"))).alias("got"),
            F.sum("part_added").alias("got_added"))
        state = materialize(state.join(received, "id", "left").select(
            "id", "n", "n_added",
            (F.lit(jump[0]) + damping * F.coalesce("got", F.lit(0.0))).alias("score"),
            (F.lit(jump[1]) + damping * F.coalesce("got_added", F.lit(0.0))).alias("score_added")), f"{out}/round-{i}")
    return ids.select("page", "id").join(state, "id").select("page", "score", "score_added")
