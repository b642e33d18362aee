"""Physical plans: filters reach the scan, no Python in the hot path, no Cartesian products."""

from __future__ import annotations

import contextlib
import io

from caudal.operators import terms
from caudal.plans import popularity_jobs, recommend_jobs, text_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_rating_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = _plan(popularity_jobs.item_popularity(spark, sf001))
    assert "PushedFilters: [IsNotNull(rating), GreaterThanOrEqual(rating,1.0), LessThanOrEqual(rating,5.0)]" in plan
    assert "ReadSchema: struct<item_id:string,rating:double>" in plan
    assert "partial_count" in plan


def test_recommender_plan_has_no_python_and_no_pairs(spark, sf001):
    plans = [
        _plan(recommend_jobs.recommend_long_tail_given_clusters(spark, sf001)),
        _plan(recommend_jobs.head_candidate_scores(spark, sf001)),
        _plan(text_jobs.description_tfidf(spark, sf001)),
    ]
    for plan in plans:
        assert not any(node in plan for node in PYTHON_NODES)
        assert not any(node in plan for node in PAIR_NODES)


def test_head_side_is_broadcast_when_small(spark, sf001):
    plan = _plan(recommend_jobs.recommend_long_tail_given_clusters(spark, sf001))
    assert "BroadcastHashJoin" in plan


def test_texts_are_split_into_terms_once(spark, sf001, monkeypatch):
    plans = []
    write = terms.materialize
    monkeypatch.setattr(terms, "materialize", lambda df, path: plans.append(_plan(df)) or write(df, path))
    plans.append(_plan(text_jobs.description_tfidf(spark, sf001)))
    assert len(plans) == 3
    assert ["Generate" in plan for plan in plans] == [True, False, False]
