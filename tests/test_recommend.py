"""Recommender on the hand catalogue: scores, cuts, recommendations and TAIL share."""

from __future__ import annotations

import pytest

from caudal.operators import similarity
from caudal.plans import catalog_jobs, recommend_jobs, text_jobs
from tests import fixtures
from tests.conftest import write_tables


@pytest.fixture(scope="module")
def hand_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hand"))
    return write_tables(spark, folder, **fixtures.hand_tables())


def test_row_counts(spark, hand_dir):
    assert catalog_jobs.products_with_categories(spark, hand_dir).count() == 7
    assert catalog_jobs.products_with_description(spark, hand_dir).count() == 6
    assert catalog_jobs.item_categories(spark, hand_dir).count() == 6
    assert catalog_jobs.item_descriptions(spark, hand_dir).count() == 5
    assert catalog_jobs.merge_item_attributes(spark, hand_dir).count() == 8


def test_idf_values(spark, hand_dir):
    got = {r.term: r.idf_min_df for r in text_jobs.description_idf(spark, hand_dir).collect()}
    for term, idf in fixtures.IDF.items():
        assert got[term] == pytest.approx(idf, abs=1e-6)
    assert all(v == 0 for t, v in got.items() if t not in fixtures.IDF)
    assert "The" in got and "the" not in got


def test_cosine_scores_include_zero_pairs(spark, hand_dir):
    rows = recommend_jobs.head_candidate_scores(spark, hand_dir).collect()
    got = {(r.head_id, r.item_id): r.similarity for r in rows}
    assert set(got) == set(fixtures.SCORES)
    for pair, (cosine, _) in fixtures.SCORES.items():
        assert got[pair] == pytest.approx(cosine, abs=1e-6)
        assert 0.0 <= got[pair] <= 1.0 + 1e-12


def test_as_written_metric_on_descriptions(spark, hand_dir):
    c = recommend_jobs.build_corpus(spark, hand_dir)
    rows = similarity.candidate_scores(c.items, c.weights, similarity.DOT_OVER_SQ_NORMS).collect()
    for r in rows:
        assert r.similarity == pytest.approx(fixtures.SCORES[(r.head_id, r.item_id)][1], abs=1e-6)
    scores = similarity.nonzero_scores(c.items, c.weights, similarity.DOT_OVER_SQ_NORMS)
    t = {r.head_id: r.threshold for r in similarity.similarity_thresholds(c.items, scores).collect()}
    for head, value in fixtures.THRESHOLDS_SQ_NORMS.items():
        assert t[head] == pytest.approx(value, abs=1e-6)


def test_thresholds_count_zero_scores(spark, hand_dir):
    rows = recommend_jobs.similarity_thresholds(spark, hand_dir).collect()
    got = {r.head_id: r for r in rows}
    for head, value in fixtures.THRESHOLDS_COSINE.items():
        assert got[head].threshold == pytest.approx(value, abs=1e-6)
        assert got[head].n_candidates == 3


def test_recommendations_and_tail_share(spark, hand_dir):
    recs = recommend_jobs.recommend_long_tail_given_clusters(spark, hand_dir).collect()
    assert {(r.head_id, r.item_id) for r in recs} == fixtures.RECOMMENDED
    assert all(r.head_id != r.item_id for r in recs)
    shares = {r.head_id: r for r in recommend_jobs.tail_share_report(spark, hand_dir).collect()}
    assert set(shares) == {"A", "B"}
    assert shares["A"].tail_share == 1.0 and shares["B"].tail_share == 1.0


def test_raising_alpha_only_removes_rows(spark, hand_dir):
    low = {(r.head_id, r.item_id) for r in
           recommend_jobs.recommend_long_tail_given_clusters(spark, hand_dir, alpha=0.0).collect()}
    high = {(r.head_id, r.item_id) for r in
            recommend_jobs.recommend_long_tail_given_clusters(spark, hand_dir, alpha=1.0).collect()}
    assert high <= low


def test_exposure_summary(spark, hand_dir):
    row = recommend_jobs.tail_exposure_summary(spark, hand_dir).first()
    assert (row.n_heads, row.n_heads_with_recs, row.n_recs, row.n_tail_recs) == (2, 2, 2, 2)
    assert row.n_tail_items == 2
    assert row.n_tail_corpus == 3
    assert row.tail_coverage == pytest.approx(2 / 3)


def test_head_alone_in_cluster_gets_zero_counts(spark, tmp_path):
    rows = [("u1", "X", 5.0, fixtures.T0), ("u2", "X", 5.0, fixtures.T0), ("u1", "Y", 3.0, fixtures.T0)]
    products = [("X", "t", [["Solo"]], "lonely words here"), ("Y", "t", [["Other"]], "lonely words")]
    folder = write_tables(spark, str(tmp_path), ratings=(rows, fixtures.RATINGS_SCHEMA),
                          products=(products, fixtures.PRODUCTS_SCHEMA),
                          stop_words=(fixtures.STOP_WORDS, fixtures.STOP_SCHEMA))
    assert recommend_jobs.recommend_long_tail_given_clusters(spark, folder).count() == 0
    share = recommend_jobs.tail_share_report(spark, folder).collect()
    assert [(r.head_id, r.n_recs, r.n_tail_recs, r.tail_share) for r in share] == [("X", 0, 0, None)]


def test_result_ignores_partitioning(spark, hand_dir):
    a = recommend_jobs.recommend_long_tail_given_clusters(spark, hand_dir)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = recommend_jobs.recommend_long_tail_given_clusters(spark, hand_dir)
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_correlation_matches_numpy(spark, hand_dir):
    import numpy as np

    c = recommend_jobs.build_corpus(spark, hand_dir)
    w = c.weights.collect()
    vocab = sorted({r.term for r in c.tf.collect()})
    vec = {i: np.zeros(len(vocab)) for i in ("A", "B")}
    for r in w:
        if r.item_id in vec:
            vec[r.item_id][vocab.index(r.term)] = r.weight
    got = {(r.item_a, r.item_b): r.correlation for r in
           recommend_jobs.pairwise_head_correlation(spark, hand_dir).collect()}
    assert len(got) == 4
    for (a, b), value in got.items():
        assert value == pytest.approx(np.corrcoef(vec[a], vec[b])[0, 1], abs=1e-9)
    assert got[("A", "A")] == pytest.approx(1.0)


def test_damaged_ids_are_repaired_only_when_certain(spark, scratch):
    # made-up product ids, some damaged
    ids = ["B0A", "b0a", " B0A ", "x1", "X1 ", "0012", "12", "é1", "gone", "B0A\t"]
    ratings = [(f"u{n}", item, None if n % 2 else 5.0, fixtures.T0) for n, item in enumerate(ids * 2)]
    products = [("B0A", None, None, None), ("B0A", None, None, None), ("X1", None, None, None), (" x1", None, None, None),
                ("0012", None, None, None), ("É1", None, None, None)]
    folder = write_tables(spark, f"{scratch}/in", ratings=(ratings, fixtures.RATINGS_SCHEMA),
                          products=(products, fixtures.PRODUCTS_SCHEMA))
    rows = catalog_jobs.reconcile_rating_items(spark, folder, f"{scratch}/out").collect()
    assert {r.item_id: (r.status, r.product_id, r.n_rows) for r in rows} == {
        "B0A": ("exact", "B0A", 2), "b0a": ("repaired", "B0A", 2), " B0A ": ("repaired", "B0A", 2),
        "x1": ("ambiguous", None, 2), "X1 ": ("ambiguous", None, 2), "0012": ("exact", "0012", 2),
        "12": ("unknown", None, 2), "é1": ("unknown", None, 2), "gone": ("unknown", None, 2), "B0A\t": ("unknown", None, 2)}
    repaired = sorted((r.user_id, r.item_id, r.rating) for r in spark.read.parquet(f"{scratch}/out/ratings").collect())
    spelled = {"b0a": "B0A", " B0A ": "B0A"}
    assert repaired == sorted((u, spelled.get(i, i), s) for u, i, s, _ in ratings)
