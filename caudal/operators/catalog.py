"""Product metadata: de-duplication, null filters and joins with rating profiles.

Products that repeat an ``item_id`` are exact copies, so one copy is kept
(``dropDuplicates`` on the key). The de-duplication hash-partitions products
by ``item_id``, the same partitioning the profile aggregation produces, so the
following joins on ``item_id`` need no further exchange.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.functions.categories import first_category
from caudal.operators.joins import small_side_join


def distinct_products(products: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``item_id``; pass ``columns`` to prune before the shuffle."""
    cols = columns or products.columns
    if "item_id" not in cols:
        cols = ["item_id", *cols]
    return products.select(*cols).dropDuplicates(["item_id"])


def products_with_categories(products: DataFrame) -> DataFrame:
    """``(item_id, categories)`` where categories is not null; ``[]`` stays."""
    p = products.where(F.col("categories").isNotNull()).select("item_id", "categories")
    return p.dropDuplicates(["item_id"])


def products_with_description(products: DataFrame) -> DataFrame:
    """``(item_id, categories, description)`` where both are not null; ``[]`` and ``''`` stay."""
    p = (products.where(F.col("categories").isNotNull() & F.col("description").isNotNull())
         .select("item_id", "categories", "description"))
    return p.dropDuplicates(["item_id"])


def item_categories(profile: DataFrame, products: DataFrame) -> DataFrame:
    """Profiles of rated items with categories (inner join on the exact id)."""
    return profile.join(products_with_categories(products), "item_id", "inner")


def item_descriptions(profile: DataFrame, products: DataFrame) -> DataFrame:
    """Profiles of rated items with categories and description: the similarity corpus."""
    return profile.join(products_with_description(products), "item_id", "inner")


def merge_item_attributes(profile: DataFrame, products: DataFrame) -> DataFrame:
    """One row per item known to the profiles or to products with categories (full outer join)."""
    p = products_with_categories(products)
    return profile.select("item_id", "segment", "n_ratings").join(p, "item_id", "full")


def product_catalog(products: DataFrame) -> DataFrame:
    """One row per product with its first category name and missing-text flags."""
    p = distinct_products(products, ["item_id", "title", "categories", "description"])
    return p.select(
        "item_id", "title", "categories", "description",
        first_category("categories").alias("first_category"),
        F.col("categories").isNotNull().alias("has_categories"),
        F.col("description").isNotNull().alias("has_description"))


def plain_id(item_id: str) -> Column:
    """An id without surrounding spaces and with ASCII letters in upper case; all else stays."""
    return F.translate(F.trim(F.col(item_id)), string.ascii_lowercase, string.ascii_uppercase)


def reconcile_items(ratings: DataFrame, products: DataFrame) -> DataFrame:
    """``(item_id, status, product_id, n_rows)``: each rated id matched to the catalogue.

    An id that the catalogue holds is ``exact``. Others are compared by their plain
    form: with one product of that form they are ``repaired``, with several
    ``ambiguous`` and with none ``unknown``. Only the first two have a ``product_id``.
    """
    rated = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_rows"))
    known = products.select("item_id").distinct()
    forms = known.groupBy(plain_id("item_id").alias("form")).agg(
        F.count(F.lit(1)).alias("n_alike"), F.min("item_id").alias("alike"))
    found = rated.join(known.withColumn("exact", F.lit(True)), "item_id", "left").withColumn(
        "form", plain_id("item_id")).join(forms, "form", "left")
    status = (F.when(F.col("exact"), "exact").when(F.col("n_alike") == 1, "repaired")
              .when(F.col("n_alike") > 1, "ambiguous").otherwise("unknown"))
    return found.select("item_id", status.alias("status"), "exact", "alike", "n_rows").select(
        "item_id", "status", F.when(F.col("exact"), F.col("item_id")).when(F.col("status") == "repaired", F.col("alike"))
        .alias("product_id"), "n_rows")


def repair_ratings(ratings: DataFrame, matches: DataFrame) -> DataFrame:
    """All ratings rows, repaired ids replaced by the product's own spelling."""
    repairs = matches.where(F.col("status") == "repaired").select("item_id", "product_id")
    return small_side_join(ratings, repairs, ["item_id"], ["user_id"], "left").withColumn(
        "item_id", F.coalesce("product_id", "item_id")).select(*ratings.columns)
