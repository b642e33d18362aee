"""The toxicity field against all labellings of short texts, and on held-out texts. All texts are made up."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from caudal.llm import batches, toxicity
from caudal.llm.toxicity import Field, Vocabulary, fit, learn, score, split_words

# made-up words: harmless ones, and beginnings of invented insults
PLAIN = ["".join(p) for p in itertools.product(["ba", "lo", "mi", "te"], ["ran", "sul", "vek"], ["", "o", "is"])]
INSULTS = ["grux", "splorf"]


def _text(rng: random.Random, toxic: bool, mild: bool = False) -> str:
    words = rng.choices(PLAIN, k=rng.randint(20, 200))
    for _ in range(rng.randint(3, 8) if toxic else mild):
        words[rng.randrange(len(words))] = rng.choice(INSULTS) + rng.choice(["", "a", "en", "ulo"])
    return " ".join(w.upper() if rng.random() < 0.1 else w + rng.choice(["", "", ".", "!"]) for w in words)


def _table(rng: random.Random, n: int) -> list[tuple[int, str, int]]:
    return [(i, _text(rng, i % 3 == 0, mild=i % 10 == 1), int(i % 3 == 0)) for i in range(n)]


def test_marginals_equal_a_sum_over_all_labellings(monkeypatch):
    monkeypatch.setattr(toxicity, "CHAIN", 8)
    rng = np.random.default_rng(2)
    words = split_words(["a bb ccc dd e", None, "one two, three! four five six 7", ""])
    field = Field(Vocabulary(np.zeros(0, np.uint32)), np.zeros(1), 0.0, rng.normal(size=(2, 2)), np.zeros(3))
    own = rng.normal(size=len(words.doc))
    toxic, pairs = field.marginals(words, own)
    expected, all_pairs = [], np.zeros((2, 2))
    for doc in (0, 2):
        mine = own[words.doc == doc]
        ways = list(itertools.product((0, 1), repeat=len(mine)))
        weight = np.exp([sum(x for x, y in zip(mine, way) if y) + sum(field.follow[a, b] for a, b in zip(way, way[1:])) for way in ways])
        weight /= weight.sum()
        expected += list(weight @ np.array(ways))
        for way, w in zip(ways, weight):
            for a, b in zip(way, way[1:]):
                all_pairs[a, b] += w
    assert toxic == pytest.approx(expected) and pairs == pytest.approx(all_pairs)


def test_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 5_000)
    rng = random.Random(8)
    table = _table(rng, 900)
    docs = spark.createDataFrame([(i, text, "x", 0.5) for i, text, _ in table] + [(None, None, "x", 0.5), (-1, "", "x", 0.5)],
                                 "doc_id long, text string, spans string, score double")
    labels = spark.createDataFrame([(i, t) for i, _, t in table if i < 600] + [(700, None), (None, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score(docs, learn(docs, labels, per_class=150)).collect()}
    assert len(got) == 902 and got[None].score == got[-1].score < 0.5 and got[-1].spans == []
    right = [(got[i].score >= 0.5) == (t == 1) for i, _, t in table[600:]]
    assert np.mean(right) > 0.97
    for i, text, toxic in table[600:]:
        found = {text[s.start:s.end].lower() for s in got[i].spans}
        assert all(word.startswith(tuple(INSULTS)) for word in found)
        assert found or not toxic


def test_one_class_or_no_text_gives_the_known_share():
    for texts, labels in ((["a b", "c"], [0, 0]), ([None, ""], [0, 1]), ([], [])):
        scores, spans = fit(texts, labels, 0.25).score(["a b", None, "\n" * 50])
        assert scores == pytest.approx([0.25] * 3) and spans == [[], [], []]


def test_long_texts_and_characters_beyond_the_first_plane():
    text = "🎉 idéal x " * 50_000
    words = split_words([text, "Ünï𝔸b"])
    assert len(words.doc) == 100_002
    assert [text[a:b] for a, b in zip(words.start[-4:-2], words.end[-4:-2])] == ["idéal", "x"]
    assert (words.start[-2:].tolist(), words.end[-2:].tolist()) == ([0, 4], [3, 5])
