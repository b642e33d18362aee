"""Recommendations seen from the reviewers: what to show them, and what they rated later.

A popular product has a large share of all reviewers and thousands of
recommendations, so its reviewers never meet its whole list. Reviewers who like
the same HEAD items share one merged list, best first, and each of them takes the
first ``k`` places of it that name no product they have rated. The lists are made
as long as nearly all reviewers need; for the few who have rated too many of the
places, longer ones are made.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.config import materialize, run_dir
from caudal.functions.ratings import is_valid_rating
from caudal.operators.joins import small_side_join
from caudal.operators.numbering import number_rows
from caudal.operators.popularity import TAIL
from caudal.operators.similarity import candidate_counts, clustered_heads

SECTION = 16  # places of a recommendation list that are handed out together
DEEPER = 8  # how much longer the lists get for reviewers who have rated too many of the places


def known_reviewers(ratings: DataFrame) -> DataFrame:
    """Rows of reviewers with a non-empty id."""
    return ratings.where(F.col("user_id") != "")


def list_sections(recommendations: DataFrame) -> DataFrame:
    """``(head_id, section, places)``: each HEAD item's list, best first, cut into short sections."""
    scored = recommendations.select("head_id", "item_id", "segment", F.round("similarity", 6).alias("score"))
    ordered = number_rows(scored, [F.col("head_id"), F.desc("score"), F.col("item_id")])
    starts = ordered.groupBy("head_id").agg(F.min("position").alias("start"))
    placed = small_side_join(ordered, starts, ["head_id"], ["item_id"])
    return placed.groupBy("head_id", F.floor((F.col("position") - F.col("start")) / SECTION).alias("section")).agg(
        F.collect_list(F.struct("item_id", "segment", "score")).alias("places"))


def liked_heads(ratings: DataFrame, heads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(user_id, taste)`` and ``(taste, heads)``: a taste is a set of HEAD items that someone likes.

    Reviewers like the items of ``heads`` that they have a valid rating of; those without any are left out.
    """
    out = run_dir(ratings.sparkSession, "liked-heads")
    liked = small_side_join(ratings.where(is_valid_rating("rating")).select("user_id", "item_id"),
                            heads.select(F.col("head_id").alias("item_id")), ["item_id"], ["user_id"], "left_semi")
    fans = materialize(liked.groupBy("user_id").agg(F.sort_array(F.collect_set("item_id")).alias("heads")), f"{out}/fans")
    tastes = materialize(fans.select("heads").distinct().withColumn("taste", F.monotonically_increasing_id()), f"{out}/tastes")
    return small_side_join(fans, tastes, ["heads"], ["user_id"]).select("user_id", "taste"), tastes


def merged_lists(tastes: DataFrame, sections: DataFrame, depth: int) -> DataFrame:
    """``(taste, position, item_id, segment, score)``: the best ``depth`` products for each taste, from position 0.

    Whatever stands before a product in the list that scores it highest also stands before
    it in the merged list, so the first ``depth`` places of each list are enough.
    """
    lists = small_side_join(tastes.select("taste", F.explode("heads").alias("head_id")),
                            sections.where(F.col("section") * SECTION < depth), ["head_id"], ["taste"])
    merged = lists.select("taste", F.inline("places")).groupBy("taste", "item_id").agg(
        F.max("segment").alias("segment"), F.max("score").alias("score"))
    best = Window.partitionBy("taste").orderBy(F.desc("score"), F.asc("item_id"))
    return merged.withColumn("position", F.row_number().over(best) - 1).where(F.col("position") < depth)


def first_unrated(fans: DataFrame, rated: DataFrame, places: DataFrame, k: int) -> DataFrame:
    """``(user_id, item_id, rank, segment, score)``: the first ``k`` places of each reviewer's list not in ``rated``."""
    seen = small_side_join(fans.join(rated, "user_id", "left"), places.select("taste", "item_id", "position"),
                           ["taste", "item_id"], ["user_id"], "left")
    taken = seen.groupBy("user_id", "taste").agg(F.collect_set("position").alias("taken"))
    free = F.slice(F.array_except(F.sequence(F.lit(0), F.size("taken") + (k - 1)), "taken"), 1, k)
    picks = taken.select("user_id", "taste", F.posexplode(free).alias("rank", "position"))
    return small_side_join(picks, places, ["taste", "position"], ["user_id"]).select(
        "user_id", "item_id", (F.col("rank") + 1).alias("rank"), "segment", "score")


def recommend_for_reviewers(ratings: DataFrame, recommendations: DataFrame, k: int = 10) -> DataFrame:
    """``(user_id, item_id, rank, segment, score)``: each reviewer's best ``k`` unrated products.

    Candidates are the recommendations for the HEAD items that a reviewer has a
    valid rating of; any rating of a candidate, valid or not, removes it. A
    candidate's score is its largest similarity over those HEAD items, rounded to
    six decimals; equal scores are ordered by item id.
    """
    spark, ratings = ratings.sparkSession, known_reviewers(ratings)
    sections = materialize(list_sections(recommendations), run_dir(spark, "recommendation-sections"))
    fans, tastes = liked_heads(ratings, sections.select("head_id").distinct())
    found, depth = [], 2 * max(SECTION, k)
    while True:
        out = run_dir(spark, "merged-recommendations")
        places = materialize(merged_lists(tastes, sections, depth), f"{out}/places")
        rated = materialize(small_side_join(ratings.select("user_id", "item_id"), places.select("item_id").distinct(),
                                            ["item_id"], ["user_id"], "left_semi").distinct(), f"{out}/rated")
        # Reviewers who may have rated so many of the places that fewer than k are left.
        busy = materialize(rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > depth - k)
                           .select("user_id"), f"{out}/busy")
        if busy.isEmpty() or places.where(F.col("position") == depth - 1).isEmpty():
            found.append(first_unrated(fans, rated, places, k))
            return reduce(DataFrame.unionByName, found)
        found.append(first_unrated(small_side_join(fans, busy, ["user_id"], ["taste"], "left_anti"), rated, places, k))
        fans = materialize(small_side_join(fans, busy, ["user_id"], ["taste"], "left_semi"), f"{out}/fans")
        ratings = small_side_join(ratings, busy, ["user_id"], ["item_id"], "left_semi")
        tastes = tastes.join(fans.select("taste").distinct(), "taste", "left_semi")
        depth *= DEEPER


def follow_ups(ratings: DataFrame, later: DataFrame, corpus: DataFrame) -> DataFrame:
    """``(head_id, user_id, item_id)``: later ratings of a HEAD item's candidates by its reviewers.

    The reviewer has a valid rating of the HEAD item and none of the candidate
    before. Later ratings meet the few HEAD items of their product's cluster that
    the reviewer rated; candidates nobody turned to are never paired.
    """
    ratings = known_reviewers(ratings)
    turned = known_reviewers(later).select("user_id", "item_id").distinct().join(
        ratings.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    members = corpus.where(F.col("cluster").isNotNull()).select("item_id", "cluster")
    turned = small_side_join(turned, members, ["item_id"], ["user_id"])
    heads = clustered_heads(corpus).withColumnRenamed("head_id", "item_id")
    liked = small_side_join(ratings.where(is_valid_rating("rating")).select("user_id", "item_id"),
                            heads, ["item_id"], ["user_id"]).distinct().withColumnRenamed("item_id", "head_id")
    return turned.join(liked, ["user_id", "cluster"]).where(F.col("head_id") != F.col("item_id")).select(
        "head_id", "user_id", "item_id")


def hit_report(corpus: DataFrame, recommendations: DataFrame, followed: DataFrame) -> DataFrame:
    """Per HEAD item with candidates: how many follow-ups its recommendations foresaw.

    ``hit_rate`` is the share of follow-ups that were recommended (null without
    any); ``chance_rate`` is what recommendations picked at random would reach.
    """
    per_item = followed.groupBy("head_id", "item_id").agg(F.count(F.lit(1)).alias("n"))
    hits = per_item.join(recommendations.select("head_id", "item_id", "segment"), ["head_id", "item_id"], "left")
    hits = hits.groupBy("head_id").agg(
        F.sum("n").alias("n_followups"), F.sum(F.when(F.col("segment").isNotNull(), F.col("n"))).alias("n_hits"),
        F.sum(F.when(F.col("segment") == TAIL, F.col("n"))).alias("n_tail_hits"))
    recs = recommendations.groupBy("head_id").agg(F.count(F.lit(1)).alias("n_recs"))
    counts = candidate_counts(corpus).where(F.col("n_candidates") > 0)
    rows = counts.join(recs, "head_id", "left").join(hits, "head_id", "left").select(
        "head_id", "n_candidates", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                     for c in ("n_recs", "n_followups", "n_hits", "n_tail_hits")])
    return rows.withColumn("hit_rate", F.try_divide(F.col("n_hits").cast("double"), F.col("n_followups"))).withColumn(
        "chance_rate", F.col("n_recs") / F.col("n_candidates"))
