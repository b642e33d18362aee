"""Every match of a pattern in a text, with its place, as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:bigint,end:bigint,value:string>>"


def pieces(text: Column, pattern: str) -> tuple[Column, Column]:
    """The parts between matches and the matches: ``gap, match, gap, ..., gap`` is the text again."""
    return F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def spans(text: Column, pattern: str, needs: str | None = None) -> Column:
    """Leftmost matches that do not overlap, as (start, end, value) in code points, ``end`` exclusive.

    ``pattern`` must not match the empty string. Null texts have no matches.
    Texts without a match of ``needs``, a cheaper pattern, are not searched.
    """
    gaps, found = pieces(text, pattern)
    step = F.arrays_zip(gaps.alias("gap"), found.alias("hit"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.char_length(piece["gap"])
        end = begin + F.coalesce(F.char_length(piece["hit"]), F.lit(0))
        one = F.struct(begin.cast("long").alias("start"), end.cast("long").alias("end"), piece["hit"].alias("value"))
        return F.struct(end.cast("long").alias("at"),
                        F.when(piece["hit"].isNull(), state["spans"])
                        .otherwise(F.concat(state["spans"], F.array(one))).cast(SPANS).alias("spans"))

    walked = F.aggregate(step, start, add, lambda state: state["spans"])
    has_any = text.rlike(pattern) if needs is None else text.rlike(needs) & text.rlike(pattern)
    return F.when(has_any, walked).otherwise(F.array().cast(SPANS))
