"""Text jobs: terms, frequencies and TF-IDF weights of descriptions, categories
and raw metadata lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.config import materialize, run_dir
from caudal.functions.text import STOP_COLUMN, respace_without_stop_words, with_stop_words
from caudal.operators import documents, popularity, terms
from caudal.operators.catalog import merge_item_attributes as merge_attributes
from caudal.plans import inputs
from caudal.plans.inputs import (CATEGORIES_REPR_SQL, CHARS_SQL, DESCRIPTION_TERMS_SQL,
                                 STOP_WORDS_LIST_SQL, WORD_PIECES_SQL, category_items_sql,
                                 description_items_sql, profile_sql, tfidf_sql)
from caudal.sources import tables

_T = inputs.RECOMMENDER_THRESHOLD

DESCRIPTION_DOCS_SQL = (f"SELECT item_id, {DESCRIPTION_TERMS_SQL.format(col='description')} AS terms "
                        f"FROM ({description_items_sql(_T)}) c, {STOP_WORDS_LIST_SQL} sw")
CATEGORY_DOCS_SQL = f"SELECT item_id, flatten(categories) AS terms FROM ({category_items_sql(_T)})"
CATEGORY_CHAR_DOCS_SQL = (f"SELECT item_id, {CHARS_SQL.format(col=CATEGORIES_REPR_SQL.format(col='categories'))}"
                          f" AS terms FROM ({category_items_sql(_T)})")
METADATA_DOCS_SQL = """
SELECT file_name, line_no, CASE WHEN strpos(value, ':') = 0 THEN value
       ELSE value[length(value) - strpos(reverse(value), ':') + 2:] END AS doc FROM metadata_lines
"""
METADATA_WORD_DOCS_SQL = (f"SELECT file_name, line_no, {WORD_PIECES_SQL.format(col='doc')} AS terms "
                          f"FROM ({METADATA_DOCS_SQL})")

DESCRIPTION_WITHOUT_STOP_WORDS_SQL = f"""
SELECT item_id, array_to_string({DESCRIPTION_TERMS_SQL.format(col='description')}, ' ') AS text
FROM (SELECT DISTINCT item_id, description FROM products WHERE description IS NOT NULL), {STOP_WORDS_LIST_SQL} sw
"""

DESCRIPTION_TERMS_LIST_SQL = DESCRIPTION_DOCS_SQL
CATEGORY_TERMS_SQL = CATEGORY_DOCS_SQL

CATEGORIES_CHAR_FREQUENCIES_SQL = f"""
SELECT item_id, term, count(*)::BIGINT AS tf
FROM (SELECT item_id, unnest(terms) AS term FROM ({CATEGORY_CHAR_DOCS_SQL})) GROUP BY ALL
"""

DESCRIPTION_TERM_FREQUENCIES_SQL = f"""
SELECT item_id, term, count(*)::BIGINT AS tf
FROM (SELECT item_id, unnest(terms) AS term FROM ({DESCRIPTION_DOCS_SQL})) GROUP BY ALL
"""


def _idf_sql(docs: str, key: str) -> str:
    return f"""
WITH docs AS ({docs}), m AS (SELECT count(*) AS m FROM docs),
d AS (SELECT term, count(DISTINCT {key})::BIGINT AS doc_freq
      FROM (SELECT {key}, unnest(terms) AS term FROM docs) GROUP BY term)
SELECT term, doc_freq, ln((m + 1.0) / (doc_freq + 1.0)) AS idf,
       CASE WHEN doc_freq >= 2 THEN ln((m + 1.0) / (doc_freq + 1.0)) ELSE 0.0 END AS idf_min_df
FROM d, m
"""


DESCRIPTION_IDF_SQL = _idf_sql(DESCRIPTION_DOCS_SQL, "item_id")
CATEGORY_TERM_IDF_SQL = _idf_sql(CATEGORY_DOCS_SQL, "item_id")
DESCRIPTION_TFIDF_SQL = tfidf_sql(DESCRIPTION_DOCS_SQL, "item_id")
CATEGORY_TFIDF_SQL = tfidf_sql(CATEGORY_DOCS_SQL, "item_id")
CATEGORY_CHAR_TFIDF_SQL = tfidf_sql(CATEGORY_CHAR_DOCS_SQL, "item_id")
METADATA_TFIDF_SQL = tfidf_sql(METADATA_WORD_DOCS_SQL, "file_name, line_no")

HASHED_TERM_TOTALS_SQL = f"""
SELECT item_id, count(*)::BIGINT AS n_terms
FROM (SELECT item_id, unnest(terms) AS term FROM ({DESCRIPTION_DOCS_SQL})) GROUP BY item_id
"""

DESCRIPTION_VECTOR_ENTRIES_SQL = f"""
WITH w AS ({DESCRIPTION_TFIDF_SQL}),
v AS (SELECT term, (row_number() OVER (ORDER BY term) - 1)::BIGINT AS index
      FROM (SELECT DISTINCT term FROM w))
SELECT item_id, index, weight FROM w JOIN v USING (term) WHERE weight <> 0
"""

METADATA_LAST_FIELD_SQL = METADATA_DOCS_SQL

METADATA_DOCUMENT_INDEX_SQL = """
SELECT (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS doc_index, file_name, line_no
FROM metadata_lines
"""

METADATA_CHAR_TERM_FREQUENCIES_SQL = f"""
SELECT file_name, line_no, term, count(*)::BIGINT AS tf
FROM (SELECT file_name, line_no, unnest({CHARS_SQL.format(col='doc')}) AS term FROM ({METADATA_DOCS_SQL}))
GROUP BY ALL
"""

ATTRIBUTE_DOCS_SQL = f"""
SELECT coalesce(pr.item_id, p.item_id) AS item_id,
       list_concat(CASE WHEN pr.item_id IS NULL THEN [] ELSE [pr.segment, pr.n_ratings::VARCHAR] END,
                   coalesce(flatten(p.categories), [])) AS terms
FROM ({profile_sql(inputs.REPORT_THRESHOLD)}) pr
FULL JOIN (SELECT DISTINCT item_id, categories FROM products WHERE categories IS NOT NULL) p USING (item_id)
"""

ATTRIBUTE_TFIDF_SQL = f"""
WITH docs AS ({ATTRIBUTE_DOCS_SQL}), m AS (SELECT count(*) AS m FROM docs),
tf AS (SELECT item_id, term, count(*)::BIGINT AS tf FROM (SELECT item_id, unnest(terms) AS term FROM docs)
       GROUP BY ALL),
d AS (SELECT term, count(*) AS d FROM tf GROUP BY term)
SELECT item_id, term, tf, tf * ln((m + 1.0) / (d + 1.0)) AS weight,
       CASE WHEN d >= 2 THEN tf * ln((m + 1.0) / (d + 1.0)) ELSE 0.0 END AS weight_min_df
FROM tf JOIN d USING (term), m
"""


# ---- document sets -------------------------------------------------------------------------

def _corpus(spark: SparkSession, data_dir: str, job: str, threshold: float = _T) -> DataFrame:
    """The similarity corpus ``(item_id, description)``, written once for this run."""
    corpus = inputs.description_items(spark, data_dir, threshold).select("item_id", "description")
    return materialize(corpus, f"{run_dir(spark, job)}/corpus")


def _j1(spark: SparkSession, data_dir: str, job: str, threshold: float = _T) -> DataFrame:
    """J1 items ``(item_id, categories)``, written once for this run."""
    items = inputs.category_items(spark, data_dir, threshold).select("item_id", "categories")
    return materialize(items, f"{run_dir(spark, job)}/items")


def description_documents(spark: SparkSession, data_dir: str, job: str = "description_terms",
                          threshold: float = _T) -> DataFrame:
    """``(item_id, terms)`` of the similarity corpus, terms in description order."""
    corpus = _corpus(spark, data_dir, job, threshold)
    return documents.description_terms(corpus, inputs.stop_words(spark, data_dir))


def description_counts(spark: SparkSession, data_dir: str, job: str, threshold: float = _T):
    """``(tf, m)``: term counts of the corpus descriptions and the number of documents."""
    corpus = _corpus(spark, data_dir, job, threshold)
    return documents.description_term_counts(corpus, tables.stop_words(spark, data_dir)), terms.document_count(corpus)


def category_documents(spark: SparkSession, data_dir: str, job: str = "category_terms",
                       threshold: float = _T) -> DataFrame:
    """``(item_id, terms)``: category names of J1 items."""
    return documents.category_terms(_j1(spark, data_dir, job, threshold))


def category_char_documents(spark: SparkSession, data_dir: str, job: str = "category_chars",
                            threshold: float = _T) -> DataFrame:
    """``(item_id, terms)``: code points of the bracketed categories text of J1 items."""
    return documents.categories_char_terms(_j1(spark, data_dir, job, threshold))


def _weights(docs: DataFrame, keys: list[str], min_doc_freq: int | None = 2) -> DataFrame:
    tf = terms.term_frequencies(docs, keys)
    return terms.tfidf(tf, terms.document_count(docs), min_doc_freq)


def _idf(docs: DataFrame, keys: list[str]) -> DataFrame:
    tf = terms.term_frequencies(docs, keys)
    return terms.document_frequencies(tf, terms.document_count(docs))


# ---- registered jobs ------------------------------------------------------------------------

def description_without_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each described product's text re-spaced without stop words."""
    p = inputs.products(spark, data_dir).where(F.col("description").isNotNull()).select(
        "item_id", "description").dropDuplicates(["item_id"])
    stop = inputs.stop_words(spark, data_dir)
    return with_stop_words(p, stop).select(
        "item_id", respace_without_stop_words("description", F.col(STOP_COLUMN)).alias("text"))


def description_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered word terms of each corpus description, stop words removed."""
    return description_documents(spark, data_dir)


def category_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category-name terms of each J1 item."""
    return category_documents(spark, data_dir)


def categories_char_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each code point of the bracketed categories text per J1 item."""
    return terms.term_frequencies(category_char_documents(spark, data_dir, "categories_char_frequencies"),
                                  ["item_id"])


def description_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-term counts per corpus description."""
    tf, _ = description_counts(spark, data_dir, "description_term_frequencies")
    return tf


def description_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse document frequency of every description term."""
    tf, m = description_counts(spark, data_dir, "description_idf")
    return terms.document_frequencies(tf, m)


def description_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description weights, terms in fewer than two documents zeroed."""
    tf, m = description_counts(spark, data_dir, "description_tfidf")
    return terms.tfidf(tf, m).select("item_id", "term", "tf", "weight")


def category_term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse document frequency of every category name over J1."""
    return _idf(category_documents(spark, data_dir, "category_term_idf"), ["item_id"])


def category_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category-name weights of J1 items: the vectors of category clustering."""
    return _weights(category_documents(spark, data_dir, "category_tfidf"), ["item_id"]).select(
        "item_id", "term", "tf", "weight")


def category_char_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-point weights of the bracketed categories text of J1 items."""
    return _weights(category_char_documents(spark, data_dir, "category_char_tfidf"), ["item_id"]).select(
        "item_id", "term", "tf", "weight")


def hashed_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description term counts folded into 2^20 hashed buckets."""
    docs = description_documents(spark, data_dir, "hashed_term_frequencies")
    return terms.hashed_term_frequencies(docs, ["item_id"]).select("item_id", "bucket", "tf")


def description_vector_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero entries of each description vector with 0-based vocabulary positions."""
    tf, m = description_counts(spark, data_dir, "description_vector_entries")
    w = materialize(terms.tfidf(tf, m), f"{run_dir(spark, 'description_vector_entries')}/weights")
    vocab = terms.vocabulary_index(w)
    return terms.vector_entries(w, vocab, ["item_id"])


def metadata_last_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document of each raw metadata line: text after its last ':'."""
    return documents.metadata_documents(tables.read_table(spark, data_dir, "metadata_lines"))


def metadata_document_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive 0-based index of metadata lines by (file_name, line_no)."""
    from caudal.operators.numbering import number_rows

    lines = tables.read_table(spark, data_dir, "metadata_lines").select("file_name", "line_no")
    return number_rows(lines, [F.col("file_name"), F.col("line_no")], name="doc_index").select(
        "doc_index", "file_name", "line_no")


def metadata_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-term weights of the last field of every metadata line (the topic corpus)."""
    docs = documents.metadata_word_terms(tables.read_table(spark, data_dir, "metadata_lines"))
    return _weights(docs, ["file_name", "line_no"]).select("file_name", "line_no", "term", "tf", "weight")


def metadata_char_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-point counts of the last field of every metadata line."""
    docs = documents.metadata_char_terms(tables.read_table(spark, data_dir, "metadata_lines"))
    return terms.term_frequencies(docs, ["file_name", "line_no"])


def attribute_tfidf(spark: SparkSession, data_dir: str, threshold: float = inputs.REPORT_THRESHOLD,
                    out_dir: str | None = None) -> DataFrame:
    """Weights of segment, count and category-name terms over merged items.

    Writes ``merged_attributes`` (item_id, segment, n_ratings, categories) and
    ``weights`` under ``out_dir`` and returns the weights.
    """
    out = out_dir or run_dir(spark, "attribute_tfidf")
    prof = popularity.item_profile(tables.ratings(spark, data_dir), threshold)
    merged = merge_attributes(prof, inputs.products(spark, data_dir))
    tables.write_table(merged.select("item_id", "segment", "n_ratings", "categories"),
                       f"{out}/merged_attributes")
    merged = spark.read.parquet(f"{out}/merged_attributes")
    rated = F.when(F.col("segment").isNotNull(),
                   F.array(F.col("segment"), F.col("n_ratings").cast("string"))).otherwise(
        F.array().cast("array<string>"))
    names = F.coalesce(F.flatten("categories"), F.array().cast("array<string>"))
    docs = merged.select("item_id", F.concat(rated, names).alias("terms"))
    tf = terms.term_frequencies(docs, ["item_id"])
    weights = terms.tfidf_both(tf, terms.document_count(docs))
    tables.write_table(weights.select("item_id", "term", "tf", "weight", "weight_min_df"), f"{out}/weights")
    return spark.read.parquet(f"{out}/weights")
