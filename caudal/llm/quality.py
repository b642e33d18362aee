"""Judging documents by rules that vote, weighed by how often each rule proves right.

Every rule says good, bad or nothing about a document. No labels are needed:
expectation-maximisation finds the accuracies of the rules and the share of
good documents that explain best how the votes agree and differ over the whole
corpus. A document is kept if it is then likelier good than bad, so one
mistaken rule no longer rejects a sound text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.config import materialize, run_dir
from caudal.llm.words import WORD, count_of, one_space
from caudal.sources.tables import read_table

FEWEST_WORDS = 50
SYMBOLS = "#*$%&|<>"
GOOD, BAD, ABSTAIN = 1, 0, 2
KEEP_FROM = 0.5  # posterior probability of a good document
ROUNDS = 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``stats``: what the rules look at, counted over the whole text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that repeat an earlier line),
    ``n_repeat_words`` (words inside three-word sequences that occur more than
    once), ``n_shouts`` (exclamation marks), ``n_stops``
    (words that end in a full stop or comma) and ``n_lines`` (lines with a word). All are 0 for null
    and empty texts. A column named ``stats`` is replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    measured = (docs.withColumn("_spaced", one_space(value)).withColumn("_words", F.array_remove(F.split("_spaced", " "), ""))
                .withColumn("_lines", F.filter(F.split(value, "\n"), lambda line: line.rlike(WORD))))
    after = lambda n: F.slice("_words", n + 1, F.size("_words"))
    # Words hold no spaces, so a struct of three written as text stands for one triple only.
    measured = measured.withColumn("_triples", F.slice(F.arrays_zip("_words", after(1), after(2)), 1, F.greatest(
        F.size("_words") - 2, F.lit(0))).cast("array<string>"))
    # Equal triples lie side by side once sorted; texts that repeat none skip the sorting.
    measured = measured.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_triples")) < F.size("_triples"),
        F.sort_array(F.transform("_triples", lambda triple, i: F.struct(F.xxhash64(triple).alias("hashed"), i.alias("i")))))
        .otherwise(F.array().cast("array<struct<hashed:bigint,i:int>>")))
    neighbour = lambda i: F.get("_sorted", i)["hashed"]
    again = F.filter("_sorted", lambda t, i: F.coalesce(t["hashed"] == neighbour(i - 1), F.lit(False))
                     | F.coalesce(t["hashed"] == neighbour(i + 1), F.lit(False)))
    covered = F.array_distinct(F.flatten(F.transform(again, lambda t: F.array(t["i"], t["i"] + 1, t["i"] + 2))))
    long = lambda number: F.coalesce(number, F.lit(0)).cast("long")
    return measured.withColumn("stats", F.struct(
        long(F.size("_words")).alias("n_words"), long(F.char_length(F.replace("_spaced", F.lit(" "), F.lit("")))).alias("word_chars"),
        long(count_of(value, *SYMBOLS)).alias("n_symbols"),
        long(F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        long(F.size(covered)).alias("n_repeat_words"),
        long(count_of(value, "!")).alias("n_shouts"), long(count_of(F.concat("_spaced", F.lit(" ")), ". ", ", ")).alias("n_stops"), long(F.size("_lines")).alias("n_lines"),
    )).drop("_spaced", "_words", "_lines", "_triples", "_sorted")


def clearly_bad(stats: Column) -> Column:
    """Too short to judge, or more than half of it repeats itself."""
    return (stats["n_words"] < FEWEST_WORDS) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])


def votes(stats: Column) -> list[Column]:
    """One vote per rule. Shares are of the document's words, or of its lines for repeated lines."""
    share = lambda count: count / F.greatest(stats["n_words"], F.lit(1))
    length = share(stats["word_chars"])
    vote = lambda good, bad: F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)
    dup_lines = stats["n_dup_lines"] / F.greatest(stats["n_lines"], F.lit(1))
    symbols, shouts, stops = share(stats["n_symbols"]), share(stats["n_shouts"]), share(stats["n_stops"])
    repeats = share(stats["n_repeat_words"])
    in_words = stats["n_symbols"] / F.greatest(stats["word_chars"], F.lit(1))
    return [
        vote(symbols < 0.01, symbols > 0.1),
        vote(in_words < 0.002, in_words > 0.02),
        vote(stops > 0.05, stops < 0.02),
        vote(shouts < 0.01, shouts > 0.1),
        vote(repeats < 0.1, repeats > 0.3),
        vote((dup_lines == 0) & (stats["n_lines"] >= 3), dup_lines > 0.3),
        vote(length.between(3.5, 8), (length < 2.5) | (length > 12)),
        vote(stats["n_words"] >= 2 * FEWEST_WORDS, stats["n_words"] < FEWEST_WORDS),
    ]


def learn_accuracies(patterns: list[tuple[tuple[int, ...], int]], rounds: int = ROUNDS) -> tuple[float, list[dict]]:
    """Prior log-odds of good, and for each rule the log-odds that each of its votes adds.

    ``patterns`` holds each combination of votes with its number of documents.
    An abstention adds nothing. Starts from rules whose bad votes are seldom wrong;
    a vote never counts for the side it was cast against. One document of each
    class with each vote is added, so no vote is ever conclusive.
    """
    start = {GOOD: 0.5, BAD: -4.0, ABSTAIN: 0.0}
    prior, weights = math.log(4), [dict(start) for _ in patterns[0][0]] if patterns else []
    for _ in range(rounds):
        mass = [[dict.fromkeys(start, 1.0) for _ in weights] for _ in range(2)]
        totals = [1.0, 1.0]
        for pattern, n in patterns:
            odds = prior + sum(w[v] for w, v in zip(weights, pattern))
            good = 1 / (1 + math.exp(-odds))
            for kind, part in ((1, good * n), (0, (1 - good) * n)):
                totals[kind] += part
                for counts, v in zip(mass[kind], pattern):
                    counts[v] += part
        prior = math.log(totals[1] / totals[0])
        weights = []
        for good, bad in zip(mass[1], mass[0]):
            ratio = lambda v: math.log(good[v] / (good[GOOD] + good[BAD]) / (bad[v] / (bad[GOOD] + bad[BAD])))
            weights.append({GOOD: max(0.0, ratio(GOOD)), BAD: min(0.0, ratio(BAD)), ABSTAIN: 0.0})
    return prior, weights


def weigh(measured: DataFrame) -> DataFrame:
    """Add ``quality``, the probability that a document is good, and ``kept``.

    ``measured`` comes from :func:`measure` and is written once, since the
    votes of all documents must be counted before any is judged. Texts that
    :func:`clearly_bad` rejects outright are not kept and teach the rules nothing. Columns with
    these names are replaced; an empty table gives an empty one.
    """
    measured = materialize(measured, run_dir(measured.sparkSession, "document-stats"))
    cast = votes(F.col("stats"))
    counted = measured.where(~clearly_bad(F.col("stats"))).groupBy(*(v.alias(f"v{i}") for i, v in enumerate(cast))).count()
    patterns = [(tuple(row[:-1]), row[-1]) for row in counted.collect()]  # at most 3 to the power of the rules
    prior, weights = learn_accuracies(patterns)
    odds = F.lit(prior)
    for vote, weight in zip(cast, weights):
        odds = odds + F.when(vote == GOOD, weight[GOOD]).when(vote == BAD, weight[BAD]).otherwise(weight[ABSTAIN])
    return (measured.withColumn("quality", 1 / (1 + F.exp(-odds)))
            .withColumn("kept", ~clearly_bad(F.col("stats")) & (F.col("quality") >= KEEP_FROM)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = weigh(measure(docs).drop("text"))
    return judged.select("doc_id", *(F.col(f"stats.{name}") for name in COUNTS),
                         clearly_bad(F.col("stats")).alias("base_failed"), "kept", "quality")
