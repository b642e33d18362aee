"""Recommender jobs: HEAD items, their candidates, scores, cuts and TAIL share.

The corpus is every rated item whose product has categories and a
description; segments use the recommender's HEAD cut over all rated items.
A cluster is either the first category name or an assignment passed in (for
example a k-means fit). Two text modes exist:

* ``description``: word terms of the description without stop words, scored by cosine;
* ``categories_chars``: code points of the bracketed categories text re-spaced
  without stop words, scored by dot product over squared lengths (the
  original program's behaviour).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.config import materialize, run_dir
from caudal.functions.categories import first_category
from caudal.operators import correlation, documents, popularity, similarity, terms
from caudal.operators.catalog import item_categories, item_descriptions
from caudal.operators.popularity import HEAD
from caudal.plans import inputs
from caudal.plans.inputs import (CATEGORIES_REPR_SQL, CHARS_SQL, DESCRIPTION_TERMS_SQL,
                                 STOP_WORDS_LIST_SQL, category_items_sql, description_items_sql,
                                 tfidf_sql)
from caudal.sources import tables

DESCRIPTION = "description"
CATEGORIES_CHARS = "categories_chars"
_T = inputs.RECOMMENDER_THRESHOLD


class Corpus:
    """Materialised recommender inputs: items ``(item_id, segment, cluster)``,
    their term ``weights`` and the J1 ``heads`` (every HEAD item with categories)."""

    def __init__(self, items: DataFrame, weights: DataFrame, heads: DataFrame, tf: DataFrame, out: str):
        self.items = items
        self.weights = weights
        self.heads = heads
        self.tf = tf
        self.out = out


def build_corpus(spark: SparkSession, data_dir: str, threshold: float = _T, text: str = DESCRIPTION,
                 clusters: DataFrame | None = None, out_dir: str | None = None,
                 prof: DataFrame | None = None) -> Corpus:
    """Profile, corpus and weights, written once under ``out_dir`` and read back.

    ``clusters`` is ``(item_id, cluster)``; without it the cluster is the first
    category name. ``prof`` is the item profile at ``threshold`` if the caller has it.
    """
    out = out_dir or run_dir(spark, "recommender_inputs")
    if prof is None:
        prof = popularity.item_profile(tables.ratings(spark, data_dir), threshold)
    prods = inputs.products(spark, data_dir)
    j1 = item_categories(prof, prods)
    heads = materialize(j1.where(F.col("segment") == F.lit(HEAD)).select(F.col("item_id").alias("head_id")),
                        f"{out}/heads")
    corpus = item_descriptions(prof, prods)
    if clusters is None:
        corpus = corpus.withColumn("cluster", first_category("categories"))
    else:
        corpus = corpus.join(clusters.select("item_id", "cluster"), "item_id", "left")
    corpus = materialize(corpus, f"{out}/corpus")
    if text == DESCRIPTION:
        tf = documents.description_term_counts(corpus, tables.stop_words(spark, data_dir))
    elif text == CATEGORIES_CHARS:
        docs = documents.categories_text_char_terms(corpus, inputs.stop_words(spark, data_dir))
        tf = terms.term_frequencies(docs, ["item_id"])
    else:
        raise ValueError(f"unknown text mode {text!r}")
    weights = materialize(terms.tfidf(tf, terms.document_count(corpus)), f"{out}/weights")
    items = corpus.select("item_id", "segment", "cluster")
    return Corpus(items, weights, heads, weights.select("item_id", "term", "tf"), out)


def _metric(text: str) -> str:
    return similarity.COSINE if text == DESCRIPTION else similarity.DOT_OVER_SQ_NORMS


def recommendations(corpus: Corpus, text: str = DESCRIPTION, alpha: float = 0.3) -> DataFrame:
    """Recommendations for every HEAD of the corpus; the non-zero scores are
    written once and read by both the cut and the selection."""
    scores = materialize(similarity.nonzero_scores(corpus.items, corpus.weights, _metric(text)),
                         f"{corpus.out}/scores_{_metric(text)}_{uuid.uuid4().hex}")
    thresholds = similarity.similarity_thresholds(corpus.items, scores, alpha)
    return similarity.select_recommendations(scores, thresholds)


# ---- registered jobs ------------------------------------------------------------------------

def head_item_count(spark: SparkSession, data_dir: str, threshold: float = _T) -> DataFrame:
    """Number of HEAD items among rated items with categories."""
    j1 = inputs.category_items(spark, data_dir, threshold)
    return j1.agg(F.count_distinct(F.when(F.col("segment") == F.lit(HEAD), F.col("item_id")))
                  .cast("bigint").alias("n_head"))


def head_items(spark: SparkSession, data_dir: str, threshold: float = _T) -> DataFrame:
    """HEAD items with categories and their first-category cluster."""
    j1 = inputs.category_items(spark, data_dir, threshold)
    return j1.where(F.col("segment") == F.lit(HEAD)).select(
        "item_id", first_category("categories").alias("cluster"))


def cluster_members(spark: SparkSession, data_dir: str, threshold: float = _T) -> DataFrame:
    """Every J1 item of each HEAD item's cluster, the HEAD item included."""
    from caudal.operators.joins import small_side_join

    j1 = inputs.with_first_category_cluster(inputs.category_items(spark, data_dir, threshold))
    j1 = j1.where(F.col("cluster").isNotNull())
    heads = j1.where(F.col("segment") == F.lit(HEAD)).select(F.col("item_id").alias("head_id"), "cluster")
    members = j1.select("item_id", "cluster", "segment", "avg_rating", "n_ratings")
    return small_side_join(members, heads, ["cluster"], ["item_id"]).select(
        "head_id", "item_id", "segment", "avg_rating", "n_ratings")


def head_candidates(spark: SparkSession, data_dir: str, threshold: float = _T) -> DataFrame:
    """Every other corpus item of each HEAD corpus item's cluster."""
    corpus = inputs.with_first_category_cluster(inputs.description_items(spark, data_dir, threshold))
    return similarity.head_candidates(corpus.select("item_id", "segment", "cluster"))


def head_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of description weights for every HEAD-candidate pair."""
    c = build_corpus(spark, data_dir)
    return similarity.candidate_scores(c.items, c.weights, similarity.COSINE)


def head_candidate_scores_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original scoring: categories-text characters, dot product over squared lengths."""
    c = build_corpus(spark, data_dir, text=CATEGORIES_CHARS)
    return similarity.candidate_scores(c.items, c.weights, similarity.DOT_OVER_SQ_NORMS)


def similarity_thresholds(spark: SparkSession, data_dir: str, alpha: float = 0.3) -> DataFrame:
    """Each HEAD item's cut: mean + alpha × population sd over all its candidates."""
    c = build_corpus(spark, data_dir)
    scores = similarity.nonzero_scores(c.items, c.weights, similarity.COSINE)
    return similarity.similarity_thresholds(c.items, scores, alpha)


def recommend_long_tail_given_clusters(spark: SparkSession, data_dir: str, alpha: float = 0.3,
                                       threshold: float = _T) -> DataFrame:
    """Recommendations inside first-category clusters by description similarity."""
    return recommendations(build_corpus(spark, data_dir, threshold), DESCRIPTION, alpha)


def recommend_long_tail_as_written(spark: SparkSession, data_dir: str, alpha: float = 0.3,
                                   threshold: float = _T) -> DataFrame:
    """Recommendations as the original program scored them (categories characters)."""
    c = build_corpus(spark, data_dir, threshold, text=CATEGORIES_CHARS)
    return recommendations(c, CATEGORIES_CHARS, alpha)


def tail_share_report(spark: SparkSession, data_dir: str, alpha: float = 0.3,
                      threshold: float = _T) -> DataFrame:
    """Per HEAD item with categories: recommendations, TAIL ones and their share."""
    c = build_corpus(spark, data_dir, threshold)
    return similarity.tail_share(recommendations(c, DESCRIPTION, alpha), c.heads)


def tail_exposure_summary(spark: SparkSession, data_dir: str, alpha: float = 0.3,
                          threshold: float = _T) -> DataFrame:
    """One row: how much recommendation exposure reaches the long tail."""
    c = build_corpus(spark, data_dir, threshold)
    recs = recommendations(c, DESCRIPTION, alpha)
    return similarity.tail_exposure(recs, similarity.tail_share(recs, c.heads), c.items)


def pairwise_head_correlation(spark: SparkSession, data_dir: str, threshold: float = _T) -> DataFrame:
    """Pearson correlation of description vectors for every ordered pair of HEAD corpus items."""
    c = build_corpus(spark, data_dir, threshold)
    heads = c.items.where(F.col("segment") == F.lit(HEAD)).select("item_id")
    v = c.tf.agg(F.count_distinct("term")).scalar()
    return correlation.pairwise_correlation(heads, c.weights, v)


def cluster_tail_exposure(spark: SparkSession, data_dir: str, alpha: float = 0.3,
                          threshold: float = _T) -> DataFrame:
    """Per first-category cluster: HEAD items, candidates, recommendations and TAIL share."""
    c = build_corpus(spark, data_dir, threshold)
    return similarity.cluster_exposure(c.items, recommendations(c, DESCRIPTION, alpha))


# ---- reference SQL (DuckDB) -----------------------------------------------------------------

HEAD_ITEM_COUNT_SQL = f"""
SELECT count(DISTINCT item_id)::BIGINT AS n_head FROM ({category_items_sql(_T)}) WHERE segment = 'HEAD'
"""

HEAD_ITEMS_SQL = f"""
SELECT item_id, categories[1][1] AS cluster FROM ({category_items_sql(_T)}) WHERE segment = 'HEAD'
"""

CLUSTER_MEMBERS_SQL = f"""
WITH j AS (SELECT *, categories[1][1] AS cluster FROM ({category_items_sql(_T)}))
SELECT h.item_id AS head_id, i.item_id, i.segment, i.avg_rating, i.n_ratings
FROM j h JOIN j i ON h.cluster = i.cluster WHERE h.segment = 'HEAD'
"""

_CORPUS_SQL = f"SELECT item_id, segment, categories, description, categories[1][1] AS cluster FROM ({description_items_sql(_T)})"

HEAD_CANDIDATES_SQL = f"""
WITH c AS ({_CORPUS_SQL})
SELECT h.item_id AS head_id, i.item_id, i.cluster, i.segment
FROM c h JOIN c i ON h.cluster = i.cluster AND h.item_id <> i.item_id WHERE h.segment = 'HEAD'
"""

_DESCRIPTION_DOCS_SQL = (f"SELECT item_id, {DESCRIPTION_TERMS_SQL.format(col='description')} AS terms "
                         f"FROM ({_CORPUS_SQL}) c, {STOP_WORDS_LIST_SQL} sw")
_RESPACED_SQL = ("array_to_string(" + DESCRIPTION_TERMS_SQL.format(col=CATEGORIES_REPR_SQL.format(col='categories'))
                 + ", ' ')")
_CHAR_DOCS_SQL = (f"SELECT item_id, {CHARS_SQL.format(col=_RESPACED_SQL)} AS terms "
                  f"FROM ({_CORPUS_SQL}) c, {STOP_WORDS_LIST_SQL} sw")


def _scores_sql(docs: str, metric: str, corpus: str = _CORPUS_SQL) -> str:
    score = ("dot / (sqrt(nh.sq) * sqrt(ni.sq))" if metric == similarity.COSINE
             else "dot / (nh.sq * ni.sq)")
    return f"""
WITH c AS ({corpus}),
w AS (SELECT * FROM ({tfidf_sql(docs, 'item_id')}) WHERE weight <> 0),
n AS (SELECT item_id, sum(weight * weight) AS sq FROM w GROUP BY item_id),
pairs AS (SELECT h.item_id AS head_id, i.item_id, i.segment
          FROM c h JOIN c i ON h.cluster = i.cluster AND h.item_id <> i.item_id WHERE h.segment = 'HEAD'),
dots AS (SELECT a.item_id AS head_id, b.item_id, sum(a.weight * b.weight) AS dot
         FROM w a JOIN w b ON a.term = b.term AND a.item_id <> b.item_id
         WHERE a.item_id IN (SELECT head_id FROM pairs) GROUP BY ALL)
SELECT p.head_id, p.item_id, p.segment,
       coalesce(CASE WHEN nh.sq > 0 AND ni.sq > 0 THEN {score} END, 0.0) AS similarity
FROM pairs p LEFT JOIN dots d USING (head_id, item_id)
LEFT JOIN n nh ON nh.item_id = p.head_id LEFT JOIN n ni ON ni.item_id = p.item_id
"""


def _thresholds_sql(docs: str, metric: str) -> str:
    return f"""
SELECT head_id, count(*)::BIGINT AS n_candidates, avg(similarity) AS mean_similarity,
       stddev_pop(similarity) AS sd_similarity,
       avg(similarity) + 0.3 * stddev_pop(similarity) AS threshold
FROM ({_scores_sql(docs, metric)}) GROUP BY head_id
"""


def _recommend_sql(docs: str, metric: str, corpus: str = _CORPUS_SQL) -> str:
    return f"""
WITH s AS ({_scores_sql(docs, metric, corpus)}),
t AS (SELECT head_id, avg(similarity) + 0.3 * stddev_pop(similarity) AS threshold FROM s GROUP BY head_id)
SELECT s.head_id, s.item_id, s.segment, s.similarity, t.threshold
FROM s JOIN t USING (head_id) WHERE s.similarity > t.threshold * (1 + 1e-9)
"""


HEAD_CANDIDATE_SCORES_SQL = (f"SELECT head_id, item_id, similarity FROM "
                             f"({_scores_sql(_DESCRIPTION_DOCS_SQL, similarity.COSINE)})")
HEAD_CANDIDATE_SCORES_AS_WRITTEN_SQL = (f"SELECT head_id, item_id, similarity FROM "
                                        f"({_scores_sql(_CHAR_DOCS_SQL, similarity.DOT_OVER_SQ_NORMS)})")
SIMILARITY_THRESHOLDS_SQL = _thresholds_sql(_DESCRIPTION_DOCS_SQL, similarity.COSINE)
RECOMMEND_LONG_TAIL_GIVEN_CLUSTERS_SQL = _recommend_sql(_DESCRIPTION_DOCS_SQL, similarity.COSINE)
RECOMMEND_LONG_TAIL_AS_WRITTEN_SQL = _recommend_sql(_CHAR_DOCS_SQL, similarity.DOT_OVER_SQ_NORMS)

# The same corpus with each item's cluster taken from a fitted assignment, the
# view ``cluster_assignment(item_id, cluster_id)``; rows carry the HEAD's cluster.
_ASSIGNED_CORPUS_SQL = (f"SELECT d.item_id, d.segment, d.categories, d.description, a.cluster_id AS cluster "
                        f"FROM ({description_items_sql(_T)}) d LEFT JOIN cluster_assignment a USING (item_id)")


def _recommend_in_assigned_clusters_sql(docs: str, metric: str) -> str:
    return (f"SELECT r.*, a.cluster_id FROM ({_recommend_sql(docs, metric, _ASSIGNED_CORPUS_SQL)}) r "
            f"JOIN cluster_assignment a ON a.item_id = r.head_id")


RECOMMEND_IN_ASSIGNED_CLUSTERS_SQL = _recommend_in_assigned_clusters_sql(_DESCRIPTION_DOCS_SQL, similarity.COSINE)
RECOMMEND_IN_ASSIGNED_CLUSTERS_AS_WRITTEN_SQL = _recommend_in_assigned_clusters_sql(
    _CHAR_DOCS_SQL, similarity.DOT_OVER_SQ_NORMS)

TAIL_SHARE_REPORT_SQL = f"""
WITH r AS ({RECOMMEND_LONG_TAIL_GIVEN_CLUSTERS_SQL}),
h AS (SELECT DISTINCT item_id AS head_id FROM ({category_items_sql(_T)}) WHERE segment = 'HEAD'),
a AS (SELECT head_id, count(*) AS n, count(*) FILTER (WHERE segment = 'TAIL') AS t FROM r GROUP BY head_id)
SELECT h.head_id, coalesce(a.n, 0)::BIGINT AS n_recs, coalesce(a.t, 0)::BIGINT AS n_tail_recs,
       CASE WHEN coalesce(a.n, 0) > 0 THEN a.t::DOUBLE / a.n END AS tail_share
FROM h LEFT JOIN a USING (head_id)
"""

TAIL_EXPOSURE_SUMMARY_SQL = f"""
WITH r AS ({RECOMMEND_LONG_TAIL_GIVEN_CLUSTERS_SQL}), s AS ({TAIL_SHARE_REPORT_SQL}),
c AS ({_CORPUS_SQL})
SELECT (SELECT count(*) FROM s)::BIGINT AS n_heads,
       (SELECT count(*) FROM s WHERE n_recs > 0)::BIGINT AS n_heads_with_recs,
       (SELECT count(*) FROM r)::BIGINT AS n_recs,
       (SELECT count(*) FROM r WHERE segment = 'TAIL')::BIGINT AS n_tail_recs,
       CASE WHEN (SELECT count(*) FROM r) > 0 THEN
            (SELECT count(*) FROM r WHERE segment = 'TAIL')::DOUBLE / (SELECT count(*) FROM r) END AS tail_share,
       (SELECT count(DISTINCT item_id) FROM r WHERE segment = 'TAIL')::BIGINT AS n_tail_items,
       (SELECT count(*) FROM c WHERE segment = 'TAIL')::BIGINT AS n_tail_corpus,
       CASE WHEN (SELECT count(*) FROM c WHERE segment = 'TAIL') > 0 THEN
            (SELECT count(DISTINCT item_id) FROM r WHERE segment = 'TAIL')::DOUBLE
            / (SELECT count(*) FROM c WHERE segment = 'TAIL') END AS tail_coverage
"""

PAIRWISE_HEAD_CORRELATION_SQL = f"""
WITH c AS ({_CORPUS_SQL}),
w AS ({tfidf_sql(_DESCRIPTION_DOCS_SQL, 'item_id')}),
v AS (SELECT DISTINCT term FROM w),
h AS (SELECT item_id FROM c WHERE segment = 'HEAD'),
dense AS (SELECT h.item_id, v.term, coalesce(w.weight, 0.0) AS x
          FROM h CROSS JOIN v LEFT JOIN w ON w.item_id = h.item_id AND w.term = v.term)
SELECT a.item_id AS item_a, b.item_id AS item_b,
       CASE WHEN var_pop(a.x) > 0 AND var_pop(b.x) > 0 THEN corr(a.x, b.x) END AS correlation
FROM dense a JOIN dense b USING (term) GROUP BY ALL
"""

CLUSTER_TAIL_EXPOSURE_SQL = f"""
WITH c AS ({_CORPUS_SQL}), r AS ({RECOMMEND_LONG_TAIL_GIVEN_CLUSTERS_SQL}),
sizes AS (SELECT cluster, count(*) AS n FROM c WHERE cluster IS NOT NULL GROUP BY cluster),
h AS (SELECT c.item_id AS head_id, c.cluster, sizes.n - 1 AS n_candidates
      FROM c JOIN sizes USING (cluster) WHERE c.segment = 'HEAD'),
hc AS (SELECT cluster, count(*)::BIGINT AS n_heads, sum(n_candidates)::BIGINT AS n_candidates FROM h GROUP BY cluster),
rc AS (SELECT h.cluster, count(*) AS n_recs, count(*) FILTER (WHERE r.segment = 'TAIL') AS n_tail_recs
       FROM r JOIN h USING (head_id) GROUP BY h.cluster)
SELECT hc.cluster, hc.n_heads, hc.n_candidates, coalesce(rc.n_recs, 0)::BIGINT AS n_recs,
       coalesce(rc.n_tail_recs, 0)::BIGINT AS n_tail_recs,
       CASE WHEN coalesce(rc.n_recs, 0) > 0 THEN rc.n_tail_recs::DOUBLE / rc.n_recs END AS tail_share
FROM hc LEFT JOIN rc USING (cluster)
"""
