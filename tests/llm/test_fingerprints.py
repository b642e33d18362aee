"""Likeness of texts of any length, from their fingerprints."""

from __future__ import annotations

import random

from caudal.llm import merkle


def letters(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n))


def test_near_copies_are_alike_at_every_length():
    for limit in (256, merkle.SHORT_TEXT):
        found = []
        for seed in range(50):
            text = letters(seed, limit + 2)
            marks = [merkle.fingerprint(t) for t in (text, text[:-6])]
            assert [tuple(map(str, merkle.codes_of(mark))) for mark, _ in marks] == [tuple(map(str, codes)) for _, codes in marks]
            found.append(merkle.likeness(marks[0][1], marks[1][1]))
        assert sum(found) / len(found) > 0.85


def test_long_unrelated_texts_are_not_alike():
    one, other = (merkle.fingerprint(letters(seed, 400_000))[1] for seed in (1, 2))
    # One passage in 32 is a single character with its three neighbours, which other texts may have too.
    assert merkle.likeness(one, other) < 1 / merkle.PASSAGE


def test_returned_fingerprints_are_whole(spark):
    texts = [letters(i, 40 * i) for i in range(40)]
    rows = merkle.compare_neighbours(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        text, following = texts[row["doc_id"]], texts[(row["doc_id"] + 1) % 40]
        assert row["fingerprint"] == merkle.fingerprint(text)[0]
        assert row["edited_fingerprint"] == merkle.fingerprint(merkle.edited(text, following))[0]


def test_trees_name_the_edited_paragraphs():
    lines = [letters(i, 80) for i in range(12)]
    lines[3] = lines[8] = ""
    changed = lines[:5] + ["new"] + lines[5:10] + ["edited " + lines[10]] + lines[11:]
    one, other = (merkle.fingerprint("\n".join(text))[0] for text in (lines, changed))
    assert merkle.differing_paragraphs(one, other) == ([10], [5, 11])
    assert merkle.differing_paragraphs(one, one) == ([], [])


def test_repetitive_texts_stay_like_their_edited_form():
    for phrase in ("spam ", "ab", "x", "buy now, pay later; "):
        text = phrase * (9_000 // len(phrase))
        changed = merkle.edited(text, letters(8, 5_000))
        assert merkle.likeness(merkle.fingerprint(text)[1], merkle.fingerprint(changed)[1]) > 0.5


def test_each_document_meets_the_next_one(spark):
    ids = [2**60 + 1, None, 2**60 + 3, 7, 7, -4, 90, 91]
    rows = [(i, f"text {n} " * n) for n, i in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ordered = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1]))
    expected = [merkle.compared(*row, following[1]) for row, following in zip(ordered, ordered[1:] + ordered[:1])]
    got = [tuple(row) for row in merkle.compare_neighbours(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    alone = merkle.compare_neighbours(docs.where("doc_id = 90")).collect()
    assert [row.near_next for row in alone] == [1.0]
