"""Tokenising, stop-word removal and last-field extraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whitespace that separates words: space, tab, line feed and carriage return.
# No-break spaces and other Unicode blanks do not split.
WORD_SEPARATORS = r"[ \t\n\r]+"

# One code point, line breaks included.
ANY_CHARACTER = r"(?s)."


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_pieces(text: str | Column) -> Column:
    """Split on WORD_SEPARATORS, dropping empty pieces; case and punctuation stay."""
    return F.filter(F.split(_col(text), WORD_SEPARATORS), lambda x: x != F.lit(""))


def char_terms(text: str | Column) -> Column:
    """Every code point of the text, in order, repeats kept."""
    return F.regexp_extract_all(_col(text), F.lit(ANY_CHARACTER), 0)


def run_starts(values: str) -> Column:
    """Positions in the sorted array column ``values`` where another value begins."""
    v = F.col(values)
    positions = F.when(F.size(v) > 0, F.sequence(F.lit(0), F.size(v) - 1))
    return F.filter(positions, lambda i: (i == 0) | (F.get(v, i) != F.get(v, i - 1)))


def run_lengths(values: str, starts: str, value: str, length: str) -> Column:
    """Each distinct value of the sorted array column ``values`` and how often it stands there, as structs.

    ``starts`` is a column with the array's :func:`run_starts`.
    """
    v, s = F.col(values), F.col(starts)
    return F.transform(s, lambda start, n: F.struct(
        F.get(v, start).alias(value),
        (F.coalesce(F.get(s, n + 1), F.size(v)) - start).cast("bigint").alias(length)))


def stop_word_array(stop_words: DataFrame, column: str = "word") -> Column:
    """The stop-word list as one array value, computed once per query.

    The list is evaluated as a scalar subquery, so every task sees it as a
    constant. Any length works, but each word of a text is looked up along the
    list; with lists beyond some thousand words, count terms with a join instead
    (see ``caudal.operators.documents``).
    """
    return stop_words.agg(F.collect_set(column).alias("w")).scalar()


STOP_COLUMN = "_stop_words"


def with_stop_words(df: DataFrame, stop: Column) -> DataFrame:
    """Bind the stop-word list to a column so lambdas can refer to it.

    Spark does not accept a subquery inside a higher-order function, but a
    lambda may read a column that holds the subquery's value.
    """
    return df.withColumn(STOP_COLUMN, stop)


def remove_stop_words(pieces: Column, stop: Column) -> Column:
    """Drop pieces equal to a stop word (exact, case-sensitive); order and repeats stay.

    ``stop`` must be a column reference (see :func:`with_stop_words`).
    """
    return F.filter(pieces, lambda x: ~F.array_contains(stop, x))


def respace_without_stop_words(text: str | Column, stop: Column) -> Column:
    """Split on whitespace, drop stop words, rejoin with single spaces."""
    return F.array_join(remove_stop_words(word_pieces(text), stop), " ")


def last_field(text: str | Column, sep: str = ":") -> Column:
    """Text after the last ``sep``, or the whole text when there is none."""
    return F.substring_index(_col(text), sep, -1)
