"""Item-to-item recommendation inside clusters.

For every HEAD item of the corpus, its candidates are the other corpus items
of its cluster. Scores come from a sparse join: HEAD term weights meet the
weights of the items of the same cluster on ``(cluster, term)``, and the
products are summed per pair. Pairs sharing no weighted term score 0 and are
never materialised for the threshold: with ``n`` candidates of which ``z``
score above 0, the population mean and variance over all ``n`` follow from
the non-zero scores alone (Chan's parallel-variance update with ``n - z``
zeros). A candidate is recommended when its score exceeds
``mean + alpha * sd`` by a relative margin of 1e-9; zero scores never do,
because the threshold is never negative.

Inputs:

* ``corpus``  ``(item_id, segment, cluster)`` one row per corpus item; ``cluster`` may be null
* ``weights`` ``(item_id, term, weight)`` for corpus items
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.operators.joins import small_side_join
from caudal.operators.popularity import HEAD, TAIL

COSINE = "cosine"
DOT_OVER_SQ_NORMS = "dot_over_sq_norms"
CUT_MARGIN = 1e-9


def clustered_heads(corpus: DataFrame) -> DataFrame:
    """HEAD corpus items that have a cluster: ``(head_id, cluster)``."""
    return corpus.where((F.col("segment") == F.lit(HEAD)) & F.col("cluster").isNotNull()).select(
        F.col("item_id").alias("head_id"), "cluster")


def head_candidates(corpus: DataFrame) -> DataFrame:
    """``(head_id, item_id, cluster, segment)``: every other corpus item of each HEAD's cluster."""
    heads = clustered_heads(corpus)
    members = corpus.where(F.col("cluster").isNotNull()).select("item_id", "cluster", "segment")
    pairs = small_side_join(members, heads, ["cluster"], ["item_id"])
    return pairs.where(F.col("head_id") != F.col("item_id")).select(
        "head_id", "item_id", "cluster", "segment")


def item_norms(weights: DataFrame) -> DataFrame:
    """``(item_id, sq_norm)``: sum of squared weights."""
    return weights.groupBy("item_id").agg(F.sum(F.col("weight") * F.col("weight")).alias("sq_norm"))


def _score(dot, sq_h, sq_i, metric: str):
    if metric == COSINE:
        return dot / (F.sqrt(sq_h) * F.sqrt(sq_i))
    if metric == DOT_OVER_SQ_NORMS:
        return dot / (sq_h * sq_i)
    raise ValueError(f"unknown metric {metric!r}")


def nonzero_scores(corpus: DataFrame, weights: DataFrame, metric: str = COSINE) -> DataFrame:
    """``(head_id, item_id, segment, similarity)`` for pairs sharing a weighted term.

    Only non-zero weights take part, and only HEAD items sit on the small side
    of the join; the per-pair sum is combined map-side.
    """
    nz = weights.where(F.col("weight") != 0).select("item_id", "term", "weight")
    info = corpus.where(F.col("cluster").isNotNull()).select("item_id", "cluster", "segment").join(
        item_norms(nz), "item_id")
    cand_terms = nz.join(info, "item_id")
    heads = clustered_heads(corpus)
    head_terms = (cand_terms.join(heads.withColumnRenamed("head_id", "item_id"), ["item_id", "cluster"], "left_semi")
                  .select(F.col("item_id").alias("head_id"), "cluster", "term",
                          F.col("weight").alias("w_h"), F.col("sq_norm").alias("sq_h")))
    joined = small_side_join(cand_terms, head_terms, ["cluster", "term"], ["item_id"])
    dots = (joined.where(F.col("head_id") != F.col("item_id"))
            .groupBy("head_id", "item_id", "segment", "sq_h", "sq_norm")
            .agg(F.sum(F.col("w_h") * F.col("weight")).alias("dot")))
    return dots.select("head_id", "item_id", "segment",
                       _score(F.col("dot"), F.col("sq_h"), F.col("sq_norm"), metric).alias("similarity"))


def candidate_scores(corpus: DataFrame, weights: DataFrame, metric: str = COSINE) -> DataFrame:
    """``(head_id, item_id, similarity)`` for every HEAD-candidate pair, zeros included."""
    pairs = head_candidates(corpus).select("head_id", "item_id")
    scored = nonzero_scores(corpus, weights, metric).select("head_id", "item_id", "similarity")
    return pairs.join(scored, ["head_id", "item_id"], "left").select(
        "head_id", "item_id", F.coalesce("similarity", F.lit(0.0)).alias("similarity"))


def candidate_counts(corpus: DataFrame) -> DataFrame:
    """``(head_id, cluster, n_candidates)``: the other corpus items of each HEAD's cluster."""
    sizes = corpus.where(F.col("cluster").isNotNull()).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("cluster_size"))
    return clustered_heads(corpus).join(sizes, "cluster").select(
        "head_id", "cluster", (F.col("cluster_size") - 1).alias("n_candidates"))


def similarity_thresholds(corpus: DataFrame, scores: DataFrame, alpha: float = 0.3) -> DataFrame:
    """``(head_id, n_candidates, mean_similarity, sd_similarity, threshold)``.

    ``scores`` needs only the non-zero pairs; the zero-score candidates are
    accounted for from ``n_candidates``.
    """
    stats = scores.where(F.col("similarity") != 0).groupBy("head_id").agg(
        F.count(F.lit(1)).alias("z"), F.avg("similarity").alias("mean_nz"),
        F.var_pop("similarity").alias("var_nz"))
    counts = candidate_counts(corpus).where(F.col("n_candidates") > 0)
    j = counts.join(stats, "head_id", "left")
    n = F.col("n_candidates").cast("double")
    z = F.coalesce(F.col("z"), F.lit(0)).cast("double")
    mean_nz = F.coalesce(F.col("mean_nz"), F.lit(0.0))
    m2_nz = F.coalesce(F.col("var_nz"), F.lit(0.0)) * z
    mean = mean_nz * z / n
    m2 = m2_nz + mean_nz * mean_nz * z * (n - z) / n
    sd = F.sqrt(F.greatest(m2 / n, F.lit(0.0)))
    return j.select("head_id", "n_candidates", mean.alias("mean_similarity"),
                    sd.alias("sd_similarity")).withColumn(
        "threshold", F.col("mean_similarity") + F.lit(alpha) * F.col("sd_similarity"))


def select_recommendations(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Candidates scoring strictly above their HEAD's threshold (with the 1e-9 margin)."""
    t = thresholds.select("head_id", "threshold")
    return scores.join(t, "head_id").where(
        F.col("similarity") > F.col("threshold") * F.lit(1.0 + CUT_MARGIN)).select(
        "head_id", "item_id", "segment", "similarity", "threshold")


def recommend(corpus: DataFrame, weights: DataFrame, alpha: float = 0.3,
              metric: str = COSINE) -> DataFrame:
    """``(head_id, item_id, segment, similarity, threshold)`` for every HEAD of ``corpus``."""
    scores = nonzero_scores(corpus, weights, metric)
    return select_recommendations(scores, similarity_thresholds(corpus, scores, alpha))


def tail_share(recommendations: DataFrame, heads: DataFrame) -> DataFrame:
    """``(head_id, n_recs, n_tail_recs, tail_share)`` for every row of ``heads`` (``head_id``)."""
    per_head = recommendations.groupBy("head_id").agg(
        F.count(F.lit(1)).alias("n_recs"),
        F.count_if(F.col("segment") == F.lit(TAIL)).alias("n_tail_recs"))
    j = heads.select("head_id").join(per_head, "head_id", "left")
    n = F.coalesce(F.col("n_recs"), F.lit(0)).cast("bigint")
    t = F.coalesce(F.col("n_tail_recs"), F.lit(0)).cast("bigint")
    return j.select("head_id", n.alias("n_recs"), t.alias("n_tail_recs"),
                    F.try_divide(t.cast("double"), n.cast("double")).alias("tail_share"))


def tail_exposure(recommendations: DataFrame, shares: DataFrame, corpus: DataFrame) -> DataFrame:
    """One row summarising how much of the recommendation exposure reaches TAIL items.

    Three one-row aggregates, combined as scalar subqueries.
    """
    rec_side = recommendations.agg(
        F.count(F.lit(1)).alias("n_recs"),
        F.count_if(F.col("segment") == F.lit(TAIL)).alias("n_tail_recs"),
        F.count_distinct(F.when(F.col("segment") == F.lit(TAIL), F.col("item_id"))).alias("n_tail_items"))
    n_tail_corpus = corpus.agg(F.count_if(F.col("segment") == F.lit(TAIL))).scalar()
    row = shares.agg(F.count(F.lit(1)).alias("n_heads"),
                     F.count_if(F.col("n_recs") > 0).alias("n_heads_with_recs")).select(
        "n_heads", "n_heads_with_recs",
        rec_side.select("n_recs").scalar().alias("n_recs"),
        rec_side.select("n_tail_recs").scalar().alias("n_tail_recs"),
        rec_side.select("n_tail_items").scalar().alias("n_tail_items"),
        n_tail_corpus.alias("n_tail_corpus"))
    return row.select(
        F.col("n_heads").cast("bigint"), F.col("n_heads_with_recs").cast("bigint"),
        F.col("n_recs").cast("bigint"), F.col("n_tail_recs").cast("bigint"),
        F.try_divide(F.col("n_tail_recs").cast("double"), F.col("n_recs").cast("double")).alias("tail_share"),
        F.col("n_tail_items").cast("bigint"), F.col("n_tail_corpus").cast("bigint"),
        F.try_divide(F.col("n_tail_items").cast("double"), F.col("n_tail_corpus").cast("double"))
        .alias("tail_coverage"))


def cluster_exposure(corpus: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Per cluster: HEAD items, candidates, recommendations and the TAIL share of them.

    One row per cluster that holds a HEAD corpus item.
    """
    heads = candidate_counts(corpus).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_heads"), F.sum("n_candidates").cast("bigint").alias("n_candidates"))
    head_cluster = clustered_heads(corpus)
    recs = recommendations.join(head_cluster, "head_id").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_recs"), F.count_if(F.col("segment") == F.lit(TAIL)).alias("n_tail_recs"))
    j = heads.join(recs, "cluster", "left")
    n = F.coalesce(F.col("n_recs"), F.lit(0)).cast("bigint")
    t = F.coalesce(F.col("n_tail_recs"), F.lit(0)).cast("bigint")
    return j.select("cluster", F.col("n_heads").cast("bigint"), "n_candidates", n.alias("n_recs"),
                    t.alias("n_tail_recs"), F.try_divide(t.cast("double"), n.cast("double")).alias("tail_share"))
