"""Size-checked joins: the salted path gives the broadcast path's rows."""

from __future__ import annotations

import pytest

from caudal import config
from caudal.operators.joins import fits_broadcast, salted_join, small_side_join
from caudal.plans import recommend_jobs
from tests import fixtures
from tests.conftest import write_tables


def test_salted_join_keeps_join_meaning(spark):
    big = spark.createDataFrame([(i % 3, f"r{i}") for i in range(60)], "k int, id string")
    small = spark.createDataFrame([(0, "x"), (1, "y"), (5, "z")], "k int, v string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = sorted(map(tuple, big.join(small, "k", how).collect()), key=repr)
        salted = sorted(map(tuple, salted_join(big, small, ["k"], ["id"], 7, how).collect()), key=repr)
        assert plain == salted, how


def test_fits_broadcast_counts(spark):
    df = spark.range(10)
    assert fits_broadcast(df, 10) and not fits_broadcast(df, 9) and not fits_broadcast(df, -1)


def test_recommender_without_broadcast(spark, tmp_path, monkeypatch):
    folder = write_tables(spark, str(tmp_path), **fixtures.hand_tables())
    monkeypatch.setattr(config, "BROADCAST_ROW_LIMIT", -1)
    recs = recommend_jobs.recommend_long_tail_given_clusters(spark, folder).collect()
    assert {(r.head_id, r.item_id) for r in recs} == fixtures.RECOMMENDED
    scores = {(r.head_id, r.item_id): r.similarity for r in recommend_jobs.head_candidate_scores(spark, folder).collect()}
    for pair, (cosine, _) in fixtures.SCORES.items():
        assert scores[pair] == pytest.approx(cosine, abs=1e-6)
    big = spark.createDataFrame([(1, "a")], "k int, id string")
    assert small_side_join(big, big.select("k"), ["k"], ["id"]).count() == 1
