"""Repairing the structure of conversations with the cheapest edits.

A well-formed conversation is empty, or turns of user and assistant in
alternation, from a user turn to an assistant turn, after at most one system
turn. Turns may be kept, given another speaker, deleted or inserted; blank and
repeated turns must go, and keeping a turn that breaks off costs extra.

Each turn becomes one letter for its speaker and fault. Pairs of letters that
are frequent over all conversations become grammar rules (Re-Pair), and every
rule gets one min-plus matrix: for each state before and after its turns, the
least cost and, as a rope, the edits behind it. Conversations are then products
of few matrices, and share those of their common parts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.config import materialize, run_dir

KEEP, SPEAKER, DELETE, INSERT = "K", "R", "D", "I"
SPEAKER_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
ROUNDS, MOST_RULES = 12, 512  # bounds of the grammar; what it does not cover is multiplied turn by turn
FIRST_RULE = 0x100  # rules are named by the characters from here on

# States by what was written last: nothing, system, user, assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
WHOLE = (NOTHING, ASSISTANT)  # a conversation may end here
FOLLOWS = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}


@dataclass(slots=True)
class Edits:
    """The cheapest edits of a stretch of turns: ``(before, after)`` to cost and rope.

    A rope is the edits' letters, or the state between two parts to look them up in.
    """

    best: dict[tuple[int, int], tuple[int, str | int]]
    left: Edits | None = None
    right: Edits | None = None

    def spell(self, before: int, after: int) -> str:
        """The edits from state ``before`` to ``after``, as letters."""
        _, rope = self.best[before, after]
        return rope if isinstance(rope, str) else self.left.spell(before, rope) + self.right.spell(rope, after)

    def then(self, other: Edits) -> Edits:
        """Both stretches one after the other; of equally cheap edits the least by their letters."""
        joined = Edits({}, self, other)
        for before in STATES:
            for after in STATES:
                ways = [(self.best[before, k][0] + other.best[k, after][0], k) for k in STATES
                        if (before, k) in self.best and (k, after) in other.best]
                if ways:
                    cost = min(ways)[0]
                    between = [k for c, k in ways if c == cost]
                    if len(between) > 1:
                        between.sort(key=lambda k: self.spell(before, k) + other.spell(k, after))
                    joined.best[before, after] = (cost, between[0])
        return joined


def inserted() -> Edits:
    """Turns inserted at one place: none, or as many as lead from one state to another."""
    best = {(state, state): (0, "") for state in STATES}
    for state in STATES:
        at, n = state, 0
        while (at := ASSISTANT if at == USER else USER) != state and (state, at) not in best:
            n += 1
            best[state, at] = (n * INSERT_COST, n * INSERT)
    return Edits(best)


def turn_edits(letter: str) -> Edits:
    """One turn, named by :func:`turn_letter`, and what is inserted before it."""
    best = {(state, state): (DELETE_COST, DELETE) for state in STATES}
    if letter != "x":
        extra = TRUNCATED_COST if letter.isupper() else 0
        for speaker, steps in FOLLOWS.items():
            for before, after in steps.items():
                if speaker == letter.lower():
                    best[before, after] = (extra, KEEP)
                elif speaker != "s":
                    best[before, after] = (extra + SPEAKER_COST, SPEAKER)
    return inserted().then(Edits(best))


def product(parts: list[Edits]) -> Edits:
    """All parts in order, multiplied as a balanced tree."""
    while len(parts) > 1:
        parts = [a.then(b) for a, b in zip(parts[::2], parts[1::2])] + parts[len(parts) // 2 * 2:]
    return parts[0]


def shorten(letters: str, rules: list[str]) -> str:
    """``letters`` with each rule's pair replaced by its name, oldest rule first."""
    for i, pair in enumerate(rules):
        letters = letters.replace(pair, chr(FIRST_RULE + i))
    return letters


class Repairer:
    """The matrices of all turn letters and rules, from the bottom up."""

    def __init__(self, rules: list[str]) -> None:
        self.rules = rules
        self.edits = {letter: turn_edits(letter) for letter in "xsuaoSUAO"}
        for i, (left, right) in enumerate(rules):
            self.edits[chr(FIRST_RULE + i)] = self.edits[left].then(self.edits[right])

    def repair(self, letters: str) -> tuple[int, str]:
        """Cost and letters of the cheapest edits of a whole conversation."""
        whole = product([*map(self.edits.__getitem__, shorten(letters, self.rules)), inserted()])
        cost = min(whole.best[NOTHING, end][0] for end in WHOLE)
        return cost, min(whole.spell(NOTHING, end) for end in WHOLE if whole.best[NOTHING, end][0] == cost)


def learn_rules(patterns: DataFrame) -> list[str]:
    """Re-Pair over ``(letters, n)``: pairs of names that are frequent in all conversations.

    A round takes the most frequent pairs that share no name, so that replacing one
    leaves the counts of the others as they are.
    """
    rules: list[str] = []

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter = Counter()
            for letters, n in zip(batch["letters"], batch["n"]):
                short = shorten(letters, rules)
                for pair in zip(short, short[1:]):
                    found["".join(pair)] += n
            yield pd.DataFrame({"pair": list(found), "n": list(found.values())}).astype({"pair": object, "n": "int64"})

    for _ in range(ROUNDS):
        counts = patterns.mapInPandas(pairs, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        frequent = counts.where("n > 1").orderBy(F.desc("n"), "pair").limit(MOST_RULES).collect()
        taken: set[str] = set()
        chosen = [row.pair for row in frequent if taken.isdisjoint(row.pair) and not taken.update(row.pair)]
        rules = rules + chosen[:MOST_RULES - len(rules)]
        if not chosen or len(rules) == MOST_RULES:
            break
    return rules


def turn_letter(fault: Column, initial: Column) -> Column:
    """``x`` for a turn that must go, else the speaker's initial (``o`` for others), upper case if truncated."""
    speaker = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (F.when(fault.isin("blank", "duplicate"), "x").when(fault == "truncated", F.upper(speaker)).otherwise(speaker))


def mark_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, place, fault, letter, skipped)`` of every turn.

    ``place`` counts a conversation's turns from 1, by ``turn`` (nulls first), then
    role and text. ``fault`` is the first of ``blank``, ``duplicate`` (role and text
    came before) and ``truncated`` (no full stop, exclamation or question mark at the end),
    or null. ``new_turn`` marks the first turn of each number, ``illegal`` one
    whose speaker may not follow the one before.
    """
    text = F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"),
                                 F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    inside = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    last = F.regexp_extract("text", r"([^ \t-\r])[ \t-\r]*+\z", 1)
    initial = F.substring("role", 1, 1)
    placed = turns.select("*", F.row_number().over(inside).alias("place"), F.lag("turn").over(inside).alias("turn_before"),
                          F.lag(initial).over(inside).alias("initial_before"))
    fault = F.when(last == "", "blank").when(F.row_number().over(alike) > 1, "duplicate").when(
        ~last.isin(".", "!", "?"), "truncated")
    return placed.withColumn("fault", fault).select(
        "conv_id", "turn", "role", "text", "place", "fault", turn_letter(F.col("fault"), initial).alias("letter"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))).alias("new_turn"),
        ((F.col("place") > 1) & ~F.concat("initial_before", initial).isin("su", "ua", "au")).alias("illegal"))


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(report, repaired)`` of a table ``(conv_id, turn, role, text)``; other columns are left out.

    ``report`` has one row per conversation: ``gaps`` in its turn numbers, turns
    that are ``blank``, ``duplicate`` or ``truncated``, ``illegal`` changes of speaker, and
    the ``cost`` and ``audit`` (K keep, R other speaker, D delete, I insert) of the
    cheapest repair. ``repaired`` has the turns after it, numbered from 1; inserted
    ones are empty. Null roles and texts count as empty, repeated rows as
    duplicates; a conversation may end up without turns.

    A conversation's turns are ordered by one task, which sorts them on disk if
    need be; only its letters are held in memory.
    """
    spark = conversations.sparkSession
    out = run_dir(spark, "conversations")
    turns = materialize(mark_turns(conversations), f"{out}/turns")
    counted = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    letters = F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda t: t["letter"])
    found = materialize(turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        counted("blank"), counted("duplicate"), counted("truncated"), F.count_if("illegal").alias("illegal"),
        F.array_join(letters, "").alias("letters")), f"{out}/letters")
    patterns = materialize(found.groupBy("letters").agg(F.count(F.lit(1)).alias("n")), f"{out}/patterns")
    rules = learn_rules(patterns)

    def add_repairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        repairer = Repairer(rules)
        for batch in batches:
            repairs = {letters: repairer.repair(letters) for letters in batch["letters"].unique()}
            edits = batch.pop("letters").map(repairs)
            yield batch.assign(cost=edits.str[0], audit=edits.str[1])

    schema = found.drop("letters").select("*", F.lit(0).cast("long").alias("cost"), F.lit("").alias("audit")).schema
    report = materialize(found.mapInPandas(add_repairs, schema), f"{out}/report")
    return report, apply_edits(turns, report)


def apply_edits(turns: DataFrame, report: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text)``: the turns that each conversation's ``audit`` leaves or adds."""
    so_far = Window.partitionBy("conv_id").orderBy("step")
    # A repaired conversation has an odd number of turns if it begins with a system turn.
    system = F.length(F.translate("audit", DELETE, "")) % 2
    edits = report.select("conv_id", system.alias("system"), F.posexplode(F.split("audit", "(?!^)(?!$)")).alias("step", "edit")).select(
        "conv_id", "system", "edit", F.when(F.col("edit") != INSERT, F.count_if(F.col("edit") != INSERT).over(so_far)).alias("place"),
        F.count_if(F.col("edit") != DELETE).over(so_far).alias("position")).where(F.col("edit").isin(KEEP, SPEAKER, INSERT))
    speaker = F.when((F.col("position") - F.col("system")) % 2 == 1, "user").otherwise("assistant")
    return edits.join(turns.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left").select(
        "conv_id", F.col("position").alias("turn"), F.when(F.col("edit") == KEEP, F.col("role")).otherwise(speaker).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
