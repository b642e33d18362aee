"""Exactly-once loading and order-independent profile refresh."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from caudal.plans import ingest_jobs
from caudal.sources import rating_lines, tables


def _lines(spark, sf001):
    return tables.read_table(spark, sf001, "rating_lines")


def test_rerun_loads_no_file_twice(spark, sf001, scratch):
    lines = _lines(spark, sf001)
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    first, second = files[:10], files[10:]
    args = (f"{scratch}/ratings", f"{scratch}/quarantine", f"{scratch}/log")
    ingest_jobs.ingest_lines(lines.where(F.col("file_name").isin(first)), *args)
    ingest_jobs.ingest_lines(lines, *args)
    again = ingest_jobs.ingest_lines(lines, *args)
    expected = rating_lines.accepted_lines(rating_lines.parse_lines(lines))
    assert again.count() == expected.count()
    assert again.select("file_name", "line_no").distinct().count() == again.count()
    assert ingest_jobs.loaded_files(spark, f"{scratch}/log").count() == len(files)
    assert len(second) > 0


def test_uncommitted_run_is_invisible(spark, sf001, scratch):
    lines = _lines(spark, sf001)
    parsed = rating_lines.parse_lines(lines)
    # A run that wrote its rows but stopped before the log append.
    tables.write_table(rating_lines.accepted_lines(parsed), f"{scratch}/ratings/run=stopped")
    loaded = ingest_jobs.ingest_lines(lines, f"{scratch}/ratings", f"{scratch}/quarantine", f"{scratch}/log")
    assert loaded.count() == rating_lines.accepted_lines(parsed).count()


def test_refresh_equals_recompute_whatever_the_grouping(spark, sf001, scratch):
    base = tables.ratings(spark, sf001).where("rating BETWEEN 1 AND 5")
    new = rating_lines.accepted_lines(rating_lines.parse_lines(_lines(spark, sf001)))
    files = sorted(r.file_name for r in new.select("file_name").distinct().collect())
    one = ingest_jobs.apply_rating_files(new, f"{scratch}/one", base)
    for group in (files[20:], files[:5], files[5:20], files):
        staged = ingest_jobs.apply_rating_files(new.where(F.col("file_name").isin(group)), f"{scratch}/many", base)
    key = lambda r: r.item_id
    a = sorted(one.collect(), key=key)
    b = sorted(staged.collect(), key=key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert (x.item_id, x.n_ratings, x.segment, x.last_rated_at) == (y.item_id, y.n_ratings, y.segment, y.last_rated_at)
        assert abs(x.avg_rating - y.avg_rating) < 1e-9
    union = base.select("item_id").unionByName(new.select("item_id"))
    assert one.agg(F.sum("n_ratings")).first()[0] == union.count()


def test_refresh_stopped_before_its_commit_leaves_no_trace(spark, sf001, scratch, monkeypatch):
    base = tables.ratings(spark, sf001).where("rating BETWEEN 1 AND 5")
    new = rating_lines.accepted_lines(rating_lines.parse_lines(_lines(spark, sf001)))
    with monkeypatch.context() as stopped:
        def stop(*args, **kwargs):
            raise RuntimeError("stopped")
        stopped.setattr(ingest_jobs.tables, "write_table", stop)
        with pytest.raises(RuntimeError):
            ingest_jobs.apply_rating_files(new, scratch, base)
    again = ingest_jobs.apply_rating_files(new, scratch, base)
    assert again.agg(F.sum("n_ratings")).first()[0] == base.count() + new.count()
    assert again.count() == again.select("item_id").distinct().count()
