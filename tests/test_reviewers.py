"""Reviewers' recommendations against a brute-force ranking over made-up ratings."""

from __future__ import annotations

import random

from caudal.operators import reviewers


def _brute(ratings, recs, k):
    best = {}
    for user, head, stars, _ in ratings:
        if user and stars is not None and 1 <= stars <= 5:
            for h, item, segment, sim in recs:
                if h == head and not any(u == user and i == item for u, i, _, _ in ratings):
                    score = round(sim, 6)
                    if (user, item) not in best or score > best[user, item][0]:
                        best[user, item] = (score, segment)
    rows = set()
    for user in {u for u, _ in best}:
        mine = sorted(((-score, item, seg) for (u, item), (score, seg) in best.items() if u == user))
        rows |= {(user, item, rank, seg, -score) for rank, (score, item, seg) in enumerate(mine[:k], 1)}
    return rows


def test_reviewers_get_their_best_unrated_products(spark, monkeypatch):
    monkeypatch.setattr(reviewers, "SECTION", 4)
    rng = random.Random(5)
    items = [f"i{n:02d}" for n in range(60)]
    recs = [(h, i, "TAIL" if int(i[1:]) % 3 else "HEAD", rng.choice([0.1, 0.25, 0.5, rng.random()]))
            for h in ("h1", "h2", "i01") for i in items if i != h and rng.random() < 0.8]
    ratings = [(f"u{n}", h, rng.choice([1.0, 5.0, 0.0, None]), None) for n in range(25) for h in ("h1", "h2", "i01")]
    # one reviewer has rated almost every recommended product, another is without an id
    ratings += [("u3", i, 2.0, None) for i in items[:55]] + [("u3", "h1", 4.0, None), ("", "h1", 5.0, None)]
    ratings += [(f"u{rng.randrange(25)}", rng.choice(items), rng.choice([3.0, 9.0, None]), None) for _ in range(80)]
    got = reviewers.recommend_for_reviewers(
        spark.createDataFrame(ratings + ratings[:40], "user_id string, item_id string, rating double, rated_at timestamp_ntz"),
        spark.createDataFrame(recs, "head_id string, item_id string, segment string, similarity double"), k=5).collect()
    want = _brute(ratings, recs, 5)
    assert len(want) > 60
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_a_reviewer_meets_only_the_start_of_a_long_list(spark):
    recs = spark.range(5000).selectExpr("'h' AS head_id", "cast(id AS string) AS item_id", "'TAIL' AS segment",
                                        "1 - id / 10000 AS similarity")
    sections = reviewers.list_sections(recs).collect()
    assert len(sections) == -(-5000 // reviewers.SECTION)
    assert max(len(s.places) for s in sections) == reviewers.SECTION
    assert [p.item_id for s in sections if s.section == 0 for p in s.places] == [str(i) for i in range(reviewers.SECTION)]


def test_reviewers_with_one_taste_share_a_list(spark):
    recs = spark.range(3000).selectExpr("concat('h', id % 2) AS head_id", "cast(id AS string) AS item_id", "'TAIL' AS segment",
                                        "1 - id / 10000 AS similarity")
    ratings = spark.range(900).selectExpr("concat('u', id % 300) AS user_id", "concat('h', id div 300 % 2) AS item_id",
                                        "4.0D AS rating")
    sections = reviewers.list_sections(recs)
    fans, tastes = reviewers.liked_heads(ratings, sections.select("head_id").distinct())
    assert fans.count() == 300 and sorted(r.heads for r in tastes.collect()) == [["h0", "h1"]]
    places = sorted(reviewers.merged_lists(tastes, sections, 20).collect(), key=lambda r: r.position)
    assert [(r.position, r.item_id) for r in places] == [(n, str(n)) for n in range(20)]
