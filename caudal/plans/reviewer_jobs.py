"""Jobs about reviewers: what to recommend to each, and whether recommendations foresaw later ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caudal.config import materialize, run_dir
from caudal.operators import reviewers
from caudal.plans import recommend_jobs
from caudal.plans.ingest_jobs import INGEST_RATING_LINES_SQL
from caudal.plans.recommend_jobs import HEAD_CANDIDATES_SQL, RECOMMEND_LONG_TAIL_GIVEN_CLUSTERS_SQL
from caudal.sources import rating_lines, tables


def recommend_for_reviewers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each reviewer's ``k`` best unrated products among the recommendations for HEAD items they rated."""
    recs = materialize(recommend_jobs.recommend_long_tail_given_clusters(spark, data_dir),
                       run_dir(spark, "recommend_for_reviewers"))
    return reviewers.recommend_for_reviewers(tables.ratings(spark, data_dir), recs, k)


def recommendation_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often reviewers of a HEAD item later rated a product recommended for it.

    Recommendations use the ratings table alone; the ratings delivered after it
    are the later behaviour.
    """
    corpus = recommend_jobs.build_corpus(spark, data_dir)
    recs = materialize(recommend_jobs.recommendations(corpus), f"{corpus.out}/recommendations")
    later = rating_lines.accepted_lines(rating_lines.parse_lines(tables.read_table(spark, data_dir, "rating_lines")))
    followed = reviewers.follow_ups(tables.ratings(spark, data_dir), later, corpus.items)
    return reviewers.hit_report(corpus.items, recs, followed)


# ---- reference SQL (DuckDB) -----------------------------------------------------------------

RECOMMEND_FOR_REVIEWERS_SQL = f"""
WITH r AS ({RECOMMEND_LONG_TAIL_GIVEN_CLUSTERS_SQL}),
liked AS (SELECT DISTINCT user_id, item_id AS head_id FROM ratings WHERE rating BETWEEN 1 AND 5 AND user_id <> ''),
c AS (SELECT user_id, item_id, any_value(segment) AS segment, round(max(similarity), 6) AS score
      FROM liked JOIN r USING (head_id) GROUP BY ALL),
f AS (SELECT * FROM c ANTI JOIN ratings USING (user_id, item_id)),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank FROM f)
SELECT user_id, item_id, rank, segment, score FROM k WHERE rank <= 10
"""

RECOMMENDATION_HIT_REPORT_SQL = f"""
WITH c AS ({HEAD_CANDIDATES_SQL}), r AS ({RECOMMEND_LONG_TAIL_GIVEN_CLUSTERS_SQL}),
liked AS (SELECT DISTINCT user_id, item_id AS head_id FROM ratings WHERE rating BETWEEN 1 AND 5 AND user_id <> ''),
later AS (SELECT DISTINCT user_id, item_id FROM ({INGEST_RATING_LINES_SQL}) ANTI JOIN ratings USING (user_id, item_id)),
f AS (SELECT c.head_id, c.item_id, r.segment FROM later JOIN c USING (item_id) JOIN liked USING (user_id, head_id)
      LEFT JOIN r ON r.head_id = c.head_id AND r.item_id = c.item_id),
a AS (SELECT head_id, count(*)::BIGINT AS n_followups, count(segment)::BIGINT AS n_hits,
             count(*) FILTER (WHERE segment = 'TAIL')::BIGINT AS n_tail_hits FROM f GROUP BY head_id),
n AS (SELECT head_id, count(*)::BIGINT AS n_candidates FROM c GROUP BY head_id),
m AS (SELECT head_id, count(*)::BIGINT AS n_recs FROM r GROUP BY head_id)
SELECT head_id, n_candidates, coalesce(n_recs, 0)::BIGINT AS n_recs, coalesce(n_followups, 0)::BIGINT AS n_followups,
       coalesce(n_hits, 0)::BIGINT AS n_hits, coalesce(n_tail_hits, 0)::BIGINT AS n_tail_hits,
       CASE WHEN n_followups > 0 THEN n_hits / n_followups END AS hit_rate,
       coalesce(n_recs, 0) / n_candidates AS chance_rate
FROM n LEFT JOIN m USING (head_id) LEFT JOIN a USING (head_id)
"""
