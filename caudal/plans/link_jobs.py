"""Visibility of products to shoppers who follow product links, before and after recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.config import materialize, run_dir
from caudal.operators import links
from caudal.plans import inputs, recommend_jobs
from caudal.plans.recommend_jobs import RECOMMEND_LONG_TAIL_GIVEN_CLUSTERS_SQL


def long_tail_visibility_boost(spark: SparkSession, data_dir: str, rounds: int = links.ROUNDS) -> DataFrame:
    """Each product page's random-surfer score, without and with recommendation links on HEAD pages.

    ``(item_id, segment, visibility, visibility_boosted)``, one row per product;
    each score column sums to 1. ``segment`` is null for unrated products.
    """
    out = run_dir(spark, "long_tail_visibility_boost")
    products = inputs.products(spark, data_dir)
    pages = materialize(products.select(F.col("item_id").alias("page")).distinct(), f"{out}/pages")
    recs = recommend_jobs.recommend_long_tail_given_clusters(spark, data_dir)
    added = recs.select(F.col("head_id").alias("page"), F.col("item_id").alias("target"))
    linked = materialize(links.page_links(pages, links.related_links(products), added), f"{out}/links")
    scores = links.visibility(pages, linked, rounds)
    segments = inputs.profile(spark, data_dir, inputs.RECOMMENDER_THRESHOLD).select("item_id", "segment")
    return scores.withColumnsRenamed({"page": "item_id", "score": "visibility", "score_added": "visibility_boosted"}).join(
        segments, "item_id", "left").select("item_id", "segment", "visibility", "visibility_boosted")


# ---- reference SQL (DuckDB) -----------------------------------------------------------------

def _rounds_sql(graph: str, rounds: int) -> str:
    """One table of scores per round over the links of ``graph``, ending in ``{graph}_{rounds}``."""
    steps = [f"{graph}_0 AS MATERIALIZED (SELECT item_id, 1.0::DOUBLE / n AS s FROM pages, total)"]
    for i in range(1, rounds + 1):
        last = f"{graph}_{i - 1}"
        steps.append(f"""{graph}_{i} AS MATERIALIZED (
SELECT p.item_id, 0.15 / n + 0.85 * ((SELECT coalesce(sum(s), 0) FROM {last} ANTI JOIN {graph}_out USING (item_id)) / n
                                     + coalesce(g.s, 0)) AS s
FROM total, pages p LEFT JOIN (SELECT l.target AS item_id, sum(r.s / o.n) AS s FROM {graph} l
     JOIN {last} r USING (item_id) JOIN {graph}_out o USING (item_id) GROUP BY l.target) g USING (item_id))""")
    return ",\n".join(steps)


LONG_TAIL_VISIBILITY_BOOST_SQL = f"""
WITH pages AS (SELECT DISTINCT item_id FROM products), total AS (SELECT count(*) AS n FROM pages),
named AS (SELECT item_id, unnest(list_concat(related.also_bought, related.also_viewed, related.bought_together)) AS target
          FROM products WHERE related IS NOT NULL),
plain AS MATERIALIZED (SELECT DISTINCT item_id, target FROM named WHERE item_id <> target
                       AND target IN (SELECT item_id FROM pages)),
added AS MATERIALIZED (SELECT * FROM plain UNION
                       SELECT head_id, item_id FROM ({RECOMMEND_LONG_TAIL_GIVEN_CLUSTERS_SQL})),
plain_out AS (SELECT item_id, count(*) AS n FROM plain GROUP BY item_id),
added_out AS (SELECT item_id, count(*) AS n FROM added GROUP BY item_id),
{_rounds_sql("plain", links.ROUNDS)},
{_rounds_sql("added", links.ROUNDS)}
SELECT item_id, segment, p.s AS visibility, a.s AS visibility_boosted
FROM plain_{links.ROUNDS} p JOIN added_{links.ROUNDS} a USING (item_id)
LEFT JOIN ({inputs.profile_sql(inputs.RECOMMENDER_THRESHOLD)}) USING (item_id)
"""
