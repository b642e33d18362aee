"""Words of a text: runs of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def one_space(text: Column) -> Column:
    """``text`` with every white-space character replaced by a space; empty for null.

    Plain replacements and a split at one character run several times faster
    than patterns do.
    """
    text = F.coalesce(text, F.lit(""))
    for space in SPACES[1:]:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return text


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null or blank texts."""
    return F.array_remove(F.split(one_space(text), " "), "")


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for null."""
    return F.size(words(text)).cast("long")


def count_of(text: Column, *parts: str) -> Column:
    """How often any of ``parts`` (ASCII, equally long, none overlapping another) occurs in ``text``."""
    left = text
    for part in parts:
        left = F.replace(left, F.lit(part), F.lit(""))
    return F.floor((F.octet_length(text) - F.octet_length(left)) / len(parts[0]))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, LOWER)
