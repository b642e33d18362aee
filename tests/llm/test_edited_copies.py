"""Groups of edited copies, some of them just below the likeness that links two texts."""

from __future__ import annotations

import random

import numpy as np

from caudal.llm import near_copies


def groups(sets: dict[int, set]) -> dict[int, int]:
    """The smallest id that each one's links lead to, by comparing all pairs."""
    found = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((found[a], found[b]))
                found = {i: low if g == high else g for i, g in found.items()}
    return found


def test_groups_of_edited_copies_match_brute_force(spark):
    dice = random.Random(5)
    texts = {}
    for family in range(3):
        original = [f"f{family}w{i}" for i in range(150)]
        for copy in range(40):
            words = list(original)
            for _ in range(dice.randrange(6)):  # each edit changes up to five sequences
                words[dice.randrange(150)] = f"new{dice.randrange(10**9)}"
            texts[len(texts)] = words
    ids = list(texts)
    dice.shuffle(ids)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in zip(ids, texts.values())], "doc_id long, text string")
    sets = {i: {tuple(words[at:at + 5]) for at in range(146)} for i, words in zip(ids, texts.values())}
    expected = groups(sets)
    assert 3 < len(set(expected.values())) < 60
    assert {r.doc_id: r.component_id for r in near_copies.link_near_copies(docs).collect()} == expected


def test_bit_sketches_never_exceed_the_difference():
    dice = random.Random(6)
    for size in (1, 40, 3_000):
        one = near_copies.shingles(" ".join(str(dice.random()) for _ in range(size)))
        other = near_copies.mixed(one[:len(one) // 3])
        both = [near_copies.bit_sketch(members) for members in (one, np.union1d(one, other))]
        distance = sum(int(x).bit_count() for x in (both[0] ^ both[1]).view(np.uint64))
        assert distance <= len(np.setdiff1d(other, one))
