"""Approximate aggregates stay within their error bounds on the sf0.01 ratings."""

from __future__ import annotations

import duckdb

from caudal.plans import approx_jobs


def _exact(sf001, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ratings AS SELECT * FROM '{sf001}/ratings.parquet'")
    con.execute("CREATE VIEW valid AS SELECT * FROM ratings WHERE rating BETWEEN 1 AND 5")
    return con.execute(sql).fetchall()


def test_distinct_raters_within_five_percent(spark, sf001):
    exact = dict(_exact(sf001, "SELECT item_id, count(DISTINCT nullif(user_id, '')) FROM valid GROUP BY 1"))
    rows = dict(_exact(sf001, "SELECT item_id, count(*) FROM valid GROUP BY 1"))
    got = {r.item_id: r.n_raters_approx for r in approx_jobs.approx_distinct_raters(spark, sf001).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[i] - exact[i]) <= 0.05 * exact[i] for i in exact)
    assert close >= 0.99 * len(exact)
    assert all(got[i] <= rows[i] for i in got)


def test_quantiles_within_rank_error(spark, sf001):
    counts = sorted(n for (n,) in _exact(sf001, "SELECT count(*) FROM valid GROUP BY item_id"))
    n = len(counts)
    got = {r.q: r.n_ratings for r in approx_jobs.approx_popularity_quantiles(spark, sf001).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        ranks = [i + 1 for i, c in enumerate(counts) if c == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, sf001):
    exact = dict(_exact(sf001, "SELECT item_id, count(*) FROM valid GROUP BY 1"))
    v = sum(exact.values())
    e = 0.001 * v
    top = max(exact.values())
    got = {r.item_id: r.n_ratings_est for r in approx_jobs.approx_head_items(spark, sf001).collect()}
    for item, n in exact.items():
        if n > 0.05 * top + e:
            assert item in got
        if n < 0.05 * top - e:
            assert item not in got
    for item, est in got.items():
        assert abs(est - exact[item]) <= e
