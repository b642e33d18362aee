"""Shared inputs of the jobs: valid ratings, profiles, corpora and stop words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.functions.categories import first_category
from caudal.functions.text import stop_word_array
from caudal.operators import catalog, popularity
from caudal.sources import tables

# The HEAD cut of the main recommender and of the profile report.
RECOMMENDER_THRESHOLD = 0.5
REPORT_THRESHOLD = 0.05


def valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity.valid_ratings(tables.ratings(spark, data_dir))


def profile(spark: SparkSession, data_dir: str, threshold: float) -> DataFrame:
    """``(item_id, n_ratings, avg_rating, segment)`` of every item with valid ratings."""
    return popularity.item_profile(tables.ratings(spark, data_dir), threshold)


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.products(spark, data_dir)


def stop_words(spark: SparkSession, data_dir: str) -> Column:
    return stop_word_array(tables.stop_words(spark, data_dir))


def category_items(spark: SparkSession, data_dir: str, threshold: float) -> DataFrame:
    """J1: profiles of rated items whose product has categories."""
    return catalog.item_categories(profile(spark, data_dir, threshold), products(spark, data_dir))


def description_items(spark: SparkSession, data_dir: str, threshold: float) -> DataFrame:
    """J2: profiles of rated items whose product has categories and a description."""
    return catalog.item_descriptions(profile(spark, data_dir, threshold), products(spark, data_dir))


def with_first_category_cluster(items: DataFrame) -> DataFrame:
    """Add ``cluster``: the first name of the first category path (null if none)."""
    return items.withColumn("cluster", first_category("categories"))


# Reference SQL (DuckDB) for the shared inputs above. Views: ratings, products, stop_words.

DISTINCT_PRODUCTS_SQL = "SELECT DISTINCT item_id, title, categories, description FROM products"


def profile_sql(threshold: float) -> str:
    """Item profile at a HEAD threshold."""
    return f"""
SELECT item_id, n_ratings, avg_rating,
       CASE WHEN n_ratings > {threshold} * (SELECT max(n) FROM (SELECT count(*) AS n FROM ratings
            WHERE rating BETWEEN 1 AND 5 GROUP BY item_id)) THEN 'HEAD' ELSE 'TAIL' END AS segment
FROM (SELECT item_id, count(*)::BIGINT AS n_ratings, avg(rating) AS avg_rating
      FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY item_id)
"""


def category_items_sql(threshold: float) -> str:
    """J1: profiles of rated items with categories."""
    return f"""
SELECT pr.item_id, pr.segment, pr.avg_rating, pr.n_ratings, p.categories
FROM ({profile_sql(threshold)}) pr
JOIN (SELECT DISTINCT item_id, categories FROM products WHERE categories IS NOT NULL) p USING (item_id)
"""


def description_items_sql(threshold: float) -> str:
    """J2: profiles of rated items with categories and a description."""
    return f"""
SELECT pr.item_id, pr.segment, pr.avg_rating, pr.n_ratings, p.categories, p.description
FROM ({profile_sql(threshold)}) pr
JOIN (SELECT DISTINCT item_id, categories, description FROM products
      WHERE categories IS NOT NULL AND description IS NOT NULL) p USING (item_id)
"""


STOP_WORDS_LIST_SQL = "(SELECT list(word) AS stop FROM stop_words)"

# Whitespace pieces of column ``{col}``, empty pieces dropped.
WORD_PIECES_SQL = "list_filter(regexp_split_to_array({col}, '[ \\t\\n\\r]+'), lambda x: x <> '')"

# Pieces of ``{col}`` that are not stop words (needs ``sw.stop`` in scope).
DESCRIPTION_TERMS_SQL = ("list_filter(" + WORD_PIECES_SQL.format(col="{col}")
                         + ", lambda x: NOT list_contains(sw.stop, x))")

# Bracketed rendering of ``{col}`` (an array of arrays of names).
CATEGORIES_REPR_SQL = ("'[' || array_to_string(list_transform({col}, lambda p: '[' || "
                       "array_to_string(list_transform(p, lambda n: '''' || n || ''''), ', ') || ']'), ', ') || ']'")

CHARS_SQL = "regexp_extract_all({col}, '(?s).')"


def tfidf_sql(docs: str, keys: str, min_df: int | None = 2) -> str:
    """Long-form weights over ``docs`` (a query with ``keys`` and ``terms``)."""
    weight = "tf * ln((m + 1.0) / (d + 1.0))"
    if min_df is not None:
        weight = f"CASE WHEN d >= {min_df} THEN {weight} ELSE 0.0 END"
    return f"""
WITH docs AS ({docs}),
m AS (SELECT count(*) AS m FROM docs),
tf AS (SELECT {keys}, term, count(*)::BIGINT AS tf FROM (SELECT {keys}, unnest(terms) AS term FROM docs)
       GROUP BY ALL),
d AS (SELECT term, count(*) AS d FROM tf GROUP BY term)
SELECT {keys}, term, tf, {weight} AS weight FROM tf JOIN d USING (term), m
"""
