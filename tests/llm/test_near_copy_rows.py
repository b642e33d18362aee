"""Which row of a group of near copies stays when ids are repeated, shared or missing."""

from __future__ import annotations

from caudal.llm import near_copies


def test_one_row_of_each_group_stays(spark):
    first, second, third = (" ".join(f"{name}{i}" for i in range(60)) for name in ("ash", "elm", "oak"))
    rows = [(1, first), (1, first), (1, first),  # a repeated row
            (2, second), (3, second), (3, third),  # id 3 stands for a copy and for a text of its own
            (None, first + " more"), (7, "short text"), (8, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((tuple(r) for r in near_copies.keep_one(docs).collect()), key=str)
    assert kept == sorted([(1, first), (2, second), (3, third), (7, "short text"), (8, None), (8, None)], key=str)


def test_texts_with_one_id_are_not_linked_by_it(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in ("ash", "elm")]
    docs = spark.createDataFrame([(5, texts[0]), (6, texts[0]), (5, texts[1]), (9, texts[1])], "doc_id long, text string")
    groups = {}
    for row in near_copies.linked_rows(docs).collect():
        groups.setdefault(row["group"], []).append(row["doc_id"])
    assert sorted(map(sorted, groups.values())) == [[5, 6], [5, 9]]


def test_large_ids_beside_a_null_one(spark):
    text = " ".join(f"word{i}" for i in range(30))
    rows = [(2**60 + 1, text), (2**60 + 3, text), (None, "other words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    linked = near_copies.link_near_copies(docs).collect()
    assert {(r.doc_id, r.component_id) for r in linked} == {(2**60 + 1, 2**60 + 1), (2**60 + 3, 2**60 + 1), (None, None)}
    assert {r.doc_id for r in near_copies.keep_one(docs).collect()} == {2**60 + 1, None}
