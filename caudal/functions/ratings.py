"""Validity rules for star ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_STARS = 1.0
MAX_STARS = 5.0


def is_valid_rating(rating: str | Column = "rating") -> Column:
    """True for a non-null rating in [1, 5]."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return r.isNotNull() & (r >= F.lit(MIN_STARS)) & (r <= F.lit(MAX_STARS))


def validation_reason(rating: str | Column = "rating") -> Column:
    """'null_rating', 'rating_out_of_range' or 'ok' for each ratings row."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return (F.when(r.isNull(), F.lit("null_rating"))
            .when((r < F.lit(MIN_STARS)) | (r > F.lit(MAX_STARS)), F.lit("rating_out_of_range"))
            .otherwise(F.lit("ok")))
