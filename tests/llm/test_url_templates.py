"""Which path segments keep their name in URL templates."""

from __future__ import annotations

from caudal.llm import urls


def judged(spark, pages: list[str]) -> dict[str, tuple[str, str]]:
    found = urls.judge(spark.createDataFrame(list(enumerate(pages)), "page_id long, url string"))
    return {pages[r["page_id"]]: (r["template"], r["verdict"]) for r in found.collect()}


def test_small_hosts_learn_from_the_same_section_elsewhere(spark):
    labelled = [f"http://s{i % 3}.{end}/{i}" for i in range(60) for end in ("com/de", "org/good")]
    small = [f"http://small{host}.net/{section}/{i}" for host in range(4) for section in ("de", "good") for i in range(3)]
    got = judged(spark, labelled + small)
    for page in small:
        assert got[page] == (("/de/*", "block") if "/de/" in page else ("/good/*", "allow"))


def test_many_equal_sections_stay_apart(spark):
    pages = [f"http://large.net/section{i % 60}/{i}" for i in range(1200)]
    assert {template for template, _ in judged(spark, pages).values()} == {f"/section{i}/*" for i in range(60)}


def test_numbers_that_many_hosts_share_are_no_sections(spark):
    pages = [f"http://host{host}.net/news/{i}" for host in range(30) for i in range(10)]
    assert {template for template, _ in judged(spark, pages).values()} == {"/news/*"}
