"""A hand-built catalogue small enough to check every number by hand.

All ids, users and texts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

RATINGS_SCHEMA = "user_id string, item_id string, rating double, rated_at timestamp_ntz"
PRODUCTS_SCHEMA = "item_id string, title string, categories array<array<string>>, description string"
STOP_SCHEMA = "word string"

T0 = dt.datetime(2014, 1, 1)

_RATINGS = {
    "A": [5, 4, 5, 3, 4, 3],
    "B": [5, 5, 4, 2],
    "C": [3, 4, 5],
    "D": [2],
    "E": [1, 2],
    "F": [5],
    "G": [4],
}

PRODUCTS = [
    ("A", "t", [["Games", "PC"]], "the space shooter with space ships"),
    ("B", "t", [["Games", "PC"]], "a space strategy game"),
    ("C", "t", [["Games", "PC"]], "space shooter for two"),
    ("D", "t", [["Games", "PC"]], "farm strategy game"),
    ("E", "t", [["Gear", "Cable"]], "The long cable"),
    ("F", "t", [["Gear", "Cable"]], None),
    ("H", "t", [["Gear", "Cable"]], "short cable"),
    ("I", "t", None, "mystery box"),
    ("A", "t", [["Games", "PC"]], "the space shooter with space ships"),
]

STOP_WORDS = [("the",), ("a",), ("with",), ("for",)]


def ratings_rows():
    rows = []
    for item, stars in _RATINGS.items():
        for i, s in enumerate(stars):
            rows.append((f"u{i}", item, float(s), T0 + dt.timedelta(days=i)))
    rows.append(("u9", "A", None, None))
    rows.append(("u9", "B", 0.0, T0))
    return rows


def hand_tables():
    return {
        "ratings": (ratings_rows(), RATINGS_SCHEMA),
        "products": (PRODUCTS, PRODUCTS_SCHEMA),
        "stop_words": (STOP_WORDS, STOP_SCHEMA),
    }


# Expected scores: (head, candidate) -> (cosine, dot over squared norms)
SCORES = {
    ("A", "B"): (0.290548, 0.256744),
    ("A", "C"): (0.944654, 1.102704),
    ("A", "D"): (0.0, 0.0),
    ("B", "A"): (0.290548, 0.256744),
    ("B", "C"): (0.192992, 0.226555),
    ("B", "D"): (0.924070, 0.888646),
}
THRESHOLDS_COSINE = {"A": 0.530252, "B": 0.566432}
THRESHOLDS_SQ_NORMS = {"A": 0.594483, "B": 0.548889}
RECOMMENDED = {("A", "C"), ("B", "D")}
IDF = {"space": 0.405465, "shooter": 0.693147, "strategy": 0.693147, "game": 0.693147}
