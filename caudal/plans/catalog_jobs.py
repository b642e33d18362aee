"""Catalogue jobs: product filters, joins with profiles and the clean catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.config import materialize, run_dir
from caudal.functions.categories import categories_plain, categories_repr
from caudal.operators import catalog
from caudal.plans import inputs
from caudal.plans.inputs import (CATEGORIES_REPR_SQL, category_items_sql, description_items_sql,
                                 profile_sql)
from caudal.sources import tables

PRODUCTS_WITH_CATEGORIES_SQL = """
SELECT DISTINCT item_id, categories FROM products WHERE categories IS NOT NULL
"""

PRODUCTS_WITH_DESCRIPTION_SQL = """
SELECT DISTINCT item_id, categories, description FROM products
WHERE categories IS NOT NULL AND description IS NOT NULL
"""

ITEM_CATEGORIES_SQL = category_items_sql(inputs.RECOMMENDER_THRESHOLD)
ITEM_DESCRIPTIONS_SQL = description_items_sql(inputs.RECOMMENDER_THRESHOLD)

MERGE_ITEM_ATTRIBUTES_SQL = f"""
SELECT coalesce(pr.item_id, p.item_id) AS item_id, pr.segment, pr.n_ratings, p.categories
FROM ({profile_sql(inputs.REPORT_THRESHOLD)}) pr
FULL JOIN (SELECT DISTINCT item_id, categories FROM products WHERE categories IS NOT NULL) p USING (item_id)
"""

CATEGORIES_TEXT_SQL = f"""
SELECT item_id, {CATEGORIES_REPR_SQL.format(col='categories')} AS categories_repr,
       array_to_string(flatten(categories), ' ') AS categories_plain
FROM (SELECT DISTINCT item_id, categories FROM products WHERE categories IS NOT NULL)
"""

LOAD_PRODUCT_CATALOG_SQL = """
SELECT item_id, title, categories, description,
       categories[1][1] AS first_category,
       categories IS NOT NULL AS has_categories, description IS NOT NULL AS has_description
FROM (SELECT DISTINCT item_id, title, categories, description FROM products)
"""


def products_with_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with non-null categories, one row per id."""
    return catalog.products_with_categories(inputs.products(spark, data_dir))


def products_with_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with non-null categories and description, one row per id."""
    return catalog.products_with_description(inputs.products(spark, data_dir))


def item_categories(spark: SparkSession, data_dir: str,
                    threshold: float = inputs.RECOMMENDER_THRESHOLD) -> DataFrame:
    """J1: profiles of rated items with categories."""
    return inputs.category_items(spark, data_dir, threshold).select(
        "item_id", "segment", "avg_rating", "n_ratings", "categories")


def item_descriptions(spark: SparkSession, data_dir: str,
                      threshold: float = inputs.RECOMMENDER_THRESHOLD) -> DataFrame:
    """J2: the description-similarity corpus with profiles."""
    return inputs.description_items(spark, data_dir, threshold).select(
        "item_id", "segment", "avg_rating", "n_ratings", "categories", "description")


def merge_item_attributes(spark: SparkSession, data_dir: str,
                          threshold: float = inputs.REPORT_THRESHOLD) -> DataFrame:
    """One attribute row per rated or categorised item (full outer merge)."""
    prof = inputs.profile(spark, data_dir, threshold)
    return catalog.merge_item_attributes(prof, inputs.products(spark, data_dir)).select(
        "item_id", "segment", "n_ratings", "categories")


def categories_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bracketed and plain renderings of each product's categories."""
    p = catalog.products_with_categories(inputs.products(spark, data_dir))
    return p.select("item_id", categories_repr("categories").alias("categories_repr"),
                    categories_plain("categories").alias("categories_plain"))


def load_product_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean catalogue: one row per product with first category and missing-text flags.

    Reads the products with a declared column set, counts and drops repeated
    rows (the count goes to ``repeats``), writes ``catalog`` and returns it.
    """
    out = out_dir or run_dir(spark, "load_product_catalog")
    raw = inputs.products(spark, data_dir).select(
        F.col("item_id").cast("string"), F.col("title").cast("string"),
        F.col("categories").cast(tables.CATEGORIES_TYPE), F.col("description").cast("string"))
    clean = catalog.product_catalog(raw)
    tables.write_table(clean, f"{out}/catalog")
    stored = spark.read.parquet(f"{out}/catalog")
    repeats = raw.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", stored.agg(F.count(F.lit(1))).scalar().alias("n_products")).withColumn(
        "n_repeated_rows", F.col("n_rows") - F.col("n_products"))
    tables.write_table(repeats, f"{out}/repeats")
    return stored


PRODUCTS_SQL_TEXT = "SELECT asin, categories FROM metadata_table"


def products_sql(spark: SparkSession, data_dir: str, query: str = PRODUCTS_SQL_TEXT) -> DataFrame:
    """Run a user's SQL over product metadata, offered as ``metadata_table`` with ``item_id`` named ``asin``.

    Rows with a null in any column of the result are left out.
    """
    metadata = inputs.products(spark, data_dir).withColumnRenamed("item_id", "asin")
    found = tables.products_sql(spark, metadata, query, view="metadata_table")
    return found.where(" AND ".join(f"`{c}` IS NOT NULL" for c in found.columns))


PRODUCTS_SQL_SQL = "SELECT item_id AS asin, categories FROM products WHERE categories IS NOT NULL"


def reconcile_rating_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each rated product id matched to the catalogue, damaged ones repaired where that is certain.

    Writes the matches and, as ``ratings``, all ratings rows with repaired ids under ``out_dir``.
    """
    out = out_dir or run_dir(spark, "reconcile_rating_items")
    ratings = tables.ratings(spark, data_dir)
    matches = materialize(catalog.reconcile_items(ratings, inputs.products(spark, data_dir)), f"{out}/matches")
    tables.write_table(catalog.repair_ratings(ratings, matches), f"{out}/ratings")
    return matches


_PLAIN_ID_SQL = ("translate(trim(item_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')")

RECONCILE_RATING_ITEMS_SQL = f"""
WITH r AS (SELECT item_id, {_PLAIN_ID_SQL} AS form, count(*)::BIGINT AS n_rows FROM ratings GROUP BY ALL),
p AS (SELECT DISTINCT item_id FROM products),
f AS (SELECT {_PLAIN_ID_SQL} AS form, count(*) AS n, min(item_id) AS product_id FROM p GROUP BY ALL),
s AS (SELECT r.item_id, n_rows, product_id,
             CASE WHEN r.item_id IN (SELECT item_id FROM p) THEN 'exact' WHEN n = 1 THEN 'repaired'
                  WHEN n > 1 THEN 'ambiguous' ELSE 'unknown' END AS status
      FROM r LEFT JOIN f USING (form))
SELECT item_id, status, CASE status WHEN 'exact' THEN item_id WHEN 'repaired' THEN product_id END AS product_id, n_rows
FROM s
"""
