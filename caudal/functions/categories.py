"""Renderings of nested category paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def categories_repr(categories: str | Column = "categories") -> Column:
    """Bracketed form such as ``[['PC', 'Games'], ['Mac']]``.

    Names are written in single quotes without escaping, joined by ``', '``;
    paths are joined by ``', '`` inside outer brackets. ``[]`` gives ``[]``.
    """
    paths = F.transform(
        _col(categories),
        lambda path: F.concat(
            F.lit("["),
            F.array_join(F.transform(path, lambda name: F.concat(F.lit("'"), name, F.lit("'"))), ", "),
            F.lit("]")))
    return F.concat(F.lit("["), F.array_join(paths, ", "), F.lit("]"))


def category_names(categories: str | Column = "categories") -> Column:
    """Every name of every path, in path order, repeats kept."""
    return F.flatten(_col(categories))


def categories_plain(categories: str | Column = "categories") -> Column:
    """All names in path order joined by single spaces; empty for ``[]``."""
    return F.array_join(category_names(categories), " ")


def first_category(categories: str | Column = "categories") -> Column:
    """First name of the first path; null for null, ``[]`` or an empty first path."""
    return F.try_element_at(F.try_element_at(_col(categories), F.lit(1)), F.lit(1))
