"""Popularity operators: validity, the strict HEAD cut, numbering and trends."""

from __future__ import annotations

import numpy as np
import pytest

from caudal.operators import popularity
from caudal.plans import popularity_jobs
from tests import fixtures
from tests.conftest import write_tables


@pytest.fixture(scope="module")
def hand_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pop"))
    return write_tables(spark, folder, **fixtures.hand_tables())


def test_invalid_ratings_enter_no_figure(spark, hand_dir):
    prof = {r.item_id: r for r in popularity_jobs.item_profile(spark, hand_dir).collect()}
    assert prof["A"].n_ratings == 6 and prof["A"].avg_rating == pytest.approx(4.0)
    assert prof["B"].n_ratings == 4
    # C has exactly half of the top count: the cut is strict.
    assert prof["C"].n_ratings == 3 and prof["C"].segment == "TAIL"
    assert prof["B"].segment == "HEAD"


def test_report_writes_quarantine_and_sorts(spark, hand_dir, scratch):
    rows = popularity_jobs.long_tail_report(spark, hand_dir, out_dir=scratch).collect()
    assert [r.item_id for r in rows][:3] == ["A", "B", "C"]
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 2
    assert spark.read.parquet(f"{scratch}/quarantine_count").first().n_rows == 2
    assert spark.read.parquet(f"{scratch}/tail_rating_profile").count() == sum(r.segment == "TAIL" for r in rows)


def test_repeat_reviewers_kept_and_sorted(spark):
    df = spark.createDataFrame([("X", "b"), ("X", "a"), ("X", "b"), ("X", "")], "item_id string, user_id string")
    assert popularity.item_raters(df).first().raters == ["", "a", "b", "b"]


def test_most_rated_breaks_ties_by_id(spark):
    counts = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1)], "item_id string, n_ratings bigint")
    assert tuple(popularity.most_rated_item(counts).first()) == ("a", 3)
    assert popularity.most_rated_item(counts.limit(0)).count() == 0


def test_max_is_zero_without_rows(spark):
    counts = spark.createDataFrame([], "item_id string, n_ratings bigint")
    assert popularity.max_popularity(counts).first().max_ratings == 0


def test_popularity_trend_matches_least_squares(spark):
    counts = [9, 7, 7, 4, 4, 4, 1, 1]
    df = spark.createDataFrame([(f"i{i}", c) for i, c in enumerate(counts)], "item_id string, n_ratings bigint")
    row = popularity.popularity_trend(df).first()
    slope, intercept = np.polyfit(np.arange(len(counts)), sorted(counts, reverse=True), 1)
    assert row.slope == pytest.approx(slope) and row.intercept == pytest.approx(intercept)
    one = popularity.popularity_trend(df.limit(1)).first()
    assert one.slope is None and one.intercept is None


def test_histogram_keeps_null_and_invalid(spark, hand_dir):
    hist = {r.rating: r.n for r in popularity_jobs.rating_histogram(spark, hand_dir).collect()}
    assert hist[None] == 1 and hist[0.0] == 1
    report = {r.reason: r.n_rows for r in popularity_jobs.rating_validation_report(spark, hand_dir).collect()}
    assert report == {"ok": 18, "null_rating": 1, "rating_out_of_range": 1}
