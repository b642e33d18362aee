"""Conversation repair against a search through all edits. All chat turns here are made up."""

from __future__ import annotations

import heapq
import itertools
import random
import re

from caudal.llm import conversations
from caudal.llm.conversations import Repairer, learn_rules, repair_conversations


def _cheapest(letters: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, by searching edit sequences from the cheapest on."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, written = heapq.heappop(queue)
        if at == len(letters) and re.fullmatch("(s?(ua)+)?", written):
            return cost, audit
        state = (at, written[-1:], written == "s")
        if (state, cost, audit) in done or len(written) > len(letters) + 3:
            continue
        done.add((state, cost, audit))
        steps = [(5, "I", at, "u"), (5, "I", at, "a")]
        if at < len(letters):
            turn = letters[at]
            steps.append((2, "D", at + 1, ""))
            if turn != "x":
                extra = 5 * turn.isupper()
                steps += [(extra, "K", at + 1, turn.lower()), (extra + 1, "R", at + 1, "u"), (extra + 1, "R", at + 1, "a")]
        for price, edit, after, speaker in steps:
            if re.fullmatch("s?(ua)*u?", written + speaker):
                heapq.heappush(queue, (cost + price, audit + edit, after, written + speaker))
    raise AssertionError("no repair")


def test_repairs_equal_a_search_through_all_edits(spark):
    rng = random.Random(3)
    short = ["".join(p) for n in range(4) for p in itertools.product("xsuaoSUA", repeat=n)]
    longer = ["".join(rng.choices("xsuaoSUAO", (1, 2, 6, 6, 1, 1, 2, 2, 1), k=rng.randint(4, 7))) for _ in range(150)]
    patterns = spark.createDataFrame([(s, 1 + len(s)) for s in short + longer], "letters string, n long")
    rules = learn_rules(patterns)
    assert len(rules) > 20
    with_rules, without = Repairer(rules), Repairer([])
    for letters in short[::3] + longer:
        assert with_rules.repair(letters) == _cheapest(letters), letters
        assert without.repair(letters) == with_rules.repair(letters)


def test_very_long_conversations_share_rules(spark):
    letters = "s" + "ua" * 20_000 + "x" + "uaU" * 5_000 + "a"
    rules = learn_rules(spark.createDataFrame([(letters, 1)], "letters string, n long"))
    assert len(conversations.shorten(letters, rules)) < 1_000
    cost, audit = Repairer(rules).repair(letters)
    assert cost == 2 + 2 * 5_000 + 2 and len(audit) == len(letters)


def _plain_repair(rows: list[tuple]) -> tuple:
    """Counts, edits and repaired turns of one conversation, turn by turn."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, letters = [], ""
    for i, (_, role, text) in enumerate(rows):
        body = text.strip(" \t\n\v\f\r")
        fault = ("blank" if not body else "duplicate" if any(r[1:] == (role, text) for r in rows[:i])
                 else "truncated" if body[-1] not in ".!?" else None)
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        letters += "x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
        faults.append(fault)
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit = _cheapest(letters)
    left, repaired = iter(rows), []
    for edit in audit:
        row = next(left) if edit != "I" else None
        if edit == "K":
            repaired.append(row[1:])
        elif edit != "D":
            repaired.append(("assistant" if repaired and repaired[-1][0][:1] == "u" else "user", row[2] if row else ""))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), repaired


def test_conversations_with_odd_rows(spark):
    rng = random.Random(11)
    texts = ["Hello.", "Well?", "cut of", "", None, " \t\n", "Yes!\n ", "Ünï.", "no ", "So."]
    table = {c: [(rng.choice([None, 0, 1, 2, 5, 9]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]),
                  rng.choice(texts) if rng.random() < 0.6 else f"Turn {i}.") for i in range(rng.randint(1, 6))] for c in range(120)}
    rows = [(c, t, r, x, "kept out", 7) for c, turns in table.items() for t, r, x in turns]
    schema = "conv_id long, turn long, role string, text string, letters string, place int"
    report, repaired = repair_conversations(spark.createDataFrame(rows, schema))
    got: dict = {}
    for r in repaired.collect():
        got.setdefault(r.conv_id, {})[r.turn] = (r.role, r.text)
    reported = {r[0]: tuple(r[1:]) for r in report.collect()}
    assert set(reported) == set(table)
    for c, turns in table.items():
        counts, kept = _plain_repair(turns)
        assert reported[c] == counts, c
        assert got.get(c, {}) == dict(enumerate(kept, 1)), c


def test_no_conversations(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == repaired.count() == 0
