"""Token alignment against all pairs of overlapping tokens, and perfect hashing."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from caudal.llm import batches, perfect_hash, token_alignment
from caudal.llm.token_alignment import Tokenizers, align_documents, byte_characters, read_vocabularies

TEXTS = [
    "The quick brown fox, and the other fox.", "The quick brown fox, and the other fox.", " two  spaces\n\n\tand tabs ",
    "Überraschung für naïve façade", "中文和 emoji 🎉👩‍👩‍👧 mixed", "special <|endoftext|> and <s> are plain", "x", " ", None, "",
    "a space mark ▁ cannot come back", "nul \x00 and \x7f", "1234567890 3.14159", "the the the the", "don't we'll THEY'RE",
]


@pytest.fixture(scope="module")
def files():
    return read_vocabularies(os.environ["TOKENIZER_DIR"])


def _spelled(files, text):
    """Tokens of both vocabularies as (id, bytes), through the vocabularies' own libraries."""
    plain = Tokenizer.from_str(files[0])
    plain.encode_special_tokens = True
    characters, own = byte_characters(), Tokenizers(*files)
    a = [(i, bytes(characters[c] for c in plain.id_to_token(i))) for i in plain.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, own.b_bytes[i]) for i in own.b.encode(text)]
    whole = b" " + text.encode()
    return (a, b) if text and b"".join(t for _, t in a) == whole == b"".join(t for _, t in b) else ([], [])


def _places(tokens):
    at, found = 0, []
    for i, token in tokens:
        found.append((i, at, at + len(token)))
        at += len(token)
    return found


def _brute(files, texts):
    docs = []
    for text in texts:
        a, b = map(_places, _spelled(files, text or ""))
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = ["|".join(",".join(str(i) for i, _, e in side if start < e <= stop) for side in (a, b))
                  for start, stop in zip([0, *cuts], cuts)]
        docs.append((len(a), len(b), links, groups))
    counts = Counter(pair for doc in docs for pair in set(doc[2]))
    highest = {}
    for (i, _), n in counts.items():
        highest[i] = max(n, highest.get(i, 0))
    return [(n_a, n_b, len(groups), len(links), sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links), ";".join(groups))
            for n_a, n_b, links, groups in docs]


def test_alignment_equals_all_overlapping_pairs(spark, files, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 60)
    monkeypatch.setattr(token_alignment, "HELD_PAIRS", 20)
    monkeypatch.setattr(token_alignment, "SECTION", 64)
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    rng = random.Random(4)
    words = "an the fox Über quick 12 , ! \n 中文 naïve".split(" ")
    texts = TEXTS + [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(40)] + ["long " * 3000]
    rows = [(2**60 + i, text, 1, "other") for i, text in enumerate(texts)] + [(None, "x", 1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int, groups string").repartition(5)
    got = {r.doc_id: tuple(r)[1:] for r in align_documents(docs, *files).collect()}
    want = _brute(files, texts + ["x"])
    assert got == {(2**60 + i if i < len(texts) else None): row for i, row in enumerate(want)}
    assert got[2**60 + TEXTS.index("x")][0] > 0 and got[2**60 + 10][0] == 0


def test_no_documents(spark, files):
    assert align_documents(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []


def test_perfect_hash_numbers_keys_without_gaps(spark, scratch, monkeypatch):
    monkeypatch.setattr(perfect_hash, "BUCKET_KEYS", 3_000)
    keys = np.unique(np.random.default_rng(1).integers(0, 10**9, 20_000)) * 8
    spark.createDataFrame([(int(k),) for k in keys], "pair long").write.parquet(f"{scratch}/keys")
    numbers = perfect_hash.build(spark.read.parquet(f"{scratch}/keys"), stride=8)
    assert sorted(numbers.numbers(keys).tolist()) == list(range(len(keys)))
    assert numbers.words.nbytes * 8 < 5 * len(keys)
    assert numbers.numbers(keys[:0]).size == 0 and (numbers.numbers(keys + 1) < len(keys)).all()
