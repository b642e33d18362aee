"""Visibility scores against a plain loop over a small made-up link graph."""

from __future__ import annotations

import pytest

from caudal.operators import links


def _scores(pages: list[str], edges: set, rounds: int) -> dict[str, float]:
    score = {p: 1 / len(pages) for p in pages}
    for _ in range(rounds):
        idle = sum(s for p, s in score.items() if not any(a == p for a, _ in edges))
        new = {p: (0.15 + 0.85 * idle) / len(pages) for p in pages}
        for a, b in edges:
            new[b] += 0.85 * score[a] / sum(x == a for x, _ in edges)
        score = new
    return score


def test_visibility_equals_a_plain_loop(spark, monkeypatch):
    monkeypatch.setattr(links, "SECTION", 3)  # the page with most links is followed in several sections
    pages = [f"p{i}" for i in range(12)]
    present = {("p0", "p1"), ("p1", "p2"), ("p2", "p0"), ("p3", "p0"), ("p3", "p2"), ("p4", "p4"), ("p5", "gone"), ("gone", "p5")}
    added = {("p0", p) for p in pages} | {("p7", "p3")}
    frame = lambda edges: spark.createDataFrame(sorted(edges) * 2, "page string, target string")
    page_table = spark.createDataFrame([(p,) for p in pages], "page string")
    linked = links.page_links(page_table, frame(present), frame(added))
    got = {r.page: r for r in links.visibility(page_table, linked, rounds=6).collect()}
    real = lambda edges: {(a, b) for a, b in edges if a != b and "gone" not in (a, b)}
    want, want_added = _scores(pages, real(present), 6), _scores(pages, real(present | added), 6)
    assert set(got) == set(pages)
    for page, row in got.items():
        assert row.score == pytest.approx(want[page], abs=1e-12)
        assert row.score_added == pytest.approx(want_added[page], abs=1e-12)
    assert sum(r.score for r in got.values()) == pytest.approx(1) == sum(r.score_added for r in got.values())


def test_related_links_of_missing_lists(spark):
    schema = ("item_id string, related struct<also_bought: array<string>, also_viewed: array<string>,"
              " bought_together: array<string>>")
    rows = [("a", (["b"], None, ["c", None])), ("b", None), ("c", ([], [], []))]
    got = links.related_links(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.page, r.target or "") for r in got) == [("a", ""), ("a", "b"), ("a", "c")]


def test_laid_out_links_are_joined_in_place(spark):
    links_table = links.lay_out(spark.range(100).selectExpr("id % 7 AS page", "id AS target"), ["page"])
    scores = spark.range(7).withColumnRenamed("id", "page").hint("merge")
    plan = links_table.join(scores, "page")._jdf.queryExecution().toString()
    assert plan.split("== Physical Plan ==")[1].count("Exchange hashpartitioning") == 1
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_links_of_a_page_are_one_list(spark, monkeypatch):
    monkeypatch.setattr(links, "SECTION", 40)
    ids = spark.range(31).selectExpr("concat('p', id) AS page", "id", "if(id = 0, 60L, 3L) AS n_added")
    rows = [("p0", f"p{n % 30 + 1}", n < 20) for n in range(60)] + [("p1", "p2", False), ("p1", "p3", True), ("p1", "p4", True)]
    listed = links.numbered_links(spark.createDataFrame(rows, "page string, target string, present boolean"), ids).collect()
    assert sorted(r.id for r in listed) == [0, 0, 1]
    assert sum(len(r.targets) for r in listed if r.id == 0) == 60 and sum(r.n_present for r in listed if r.id == 0) == 20
    short = next(r for r in listed if r.id == 1)
    assert short.n_present == 2 and sorted(short.targets[:2]) == [3, 4] and short.targets[2:] == [2]
