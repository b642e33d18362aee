"""Yearly demand and delivery reports against counts by hand."""

from __future__ import annotations

import duckdb
import pytest

from caudal.plans import report_jobs


def test_long_tail_by_year_matches_sql(spark, sf001):
    db = duckdb.connect()
    db.execute(f"CREATE VIEW ratings AS SELECT * FROM '{sf001}/ratings.parquet'")
    want = sorted(db.execute(report_jobs.LONG_TAIL_BY_YEAR_SQL).fetchall())
    got = sorted(map(tuple, report_jobs.long_tail_by_year(spark, sf001).collect()))
    assert len(got) == len(want) > 1
    for g, w in zip(got, want):
        assert g == pytest.approx(w, abs=2e-6)


def test_delivery_report_counts_lines_and_finds_copies(spark, scratch):
    # Lines made up for the test.
    good, late = "u1,i1,5,1406160000", "u2,i1,4,1406160060"
    files = {"b.csv": [good, "", late], "a.csv": [good, "", late], "c.csv": [late, "", good],
             "d.csv": ["user,item,rating,time", "u,i,five,1"], "e.csv": [good + "\r", "", late]}
    rows = [(name, n, line) for name, lines in files.items() for n, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "file_name string, line_no long, value string").write.parquet(f"{scratch}/rating_lines.parquet")
    got = {r.file_name: r for r in report_jobs.delivery_report(spark, scratch).collect()}
    assert {n: (r.n_lines, r.n_accepted, r.n_rejected, r.n_skipped) for n, r in got.items()} == {
        **dict.fromkeys(["a.csv", "b.csv", "c.csv", "e.csv"], (3, 2, 0, 1)), "d.csv": (2, 0, 1, 1)}
    assert {n: (r.n_copies, r.first_copy) for n, r in got.items()} == {
        "a.csv": (2, "a.csv"), "b.csv": (2, "a.csv"), "c.csv": (1, "c.csv"), "d.csv": (1, "d.csv"), "e.csv": (1, "e.csv")}
    assert got["d.csv"].first_rated_at is None
    assert (got["a.csv"].last_rated_at - got["a.csv"].first_rated_at).total_seconds() == 60
