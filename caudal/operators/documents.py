"""Documents: which text of an item becomes which terms.

Each builder returns ``(key..., terms array<string>)``; the term statistics in
:mod:`caudal.operators.terms` work on any of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.functions.categories import categories_repr, category_names
from caudal.functions.text import (STOP_COLUMN, char_terms, last_field, remove_stop_words,
                                   respace_without_stop_words, run_lengths, run_starts, with_stop_words, word_pieces)


def description_terms(corpus: DataFrame, stop: Column) -> DataFrame:
    """``(item_id, terms)``: description words in order, stop words removed."""
    bound = with_stop_words(corpus, stop)
    return bound.select("item_id", remove_stop_words(word_pieces("description"), F.col(STOP_COLUMN))
                        .alias("terms"))


def description_term_counts(corpus: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``(item_id, term, tf)``: how often each word that is not a stop word stands in a description.

    ``corpus`` has one row per item. Words are counted inside their row, so that a task
    holds the terms of one description at a time; stop words are removed with a hash
    anti-join (broadcast when the list is proven small).
    """
    from caudal.operators.joins import small_side_join

    counted = corpus.select("item_id", F.sort_array(word_pieces("description")).alias("words")).select(
        "item_id", "words", run_starts("words").alias("starts"))
    counts = counted.select("item_id", F.inline(run_lengths("words", "starts", "term", "tf")))
    stop = stop_words.select(F.col("word").alias("term"))
    return small_side_join(counts, stop, ["term"], ["item_id"], how="left_anti").select("item_id", "term", "tf")


def category_terms(items: DataFrame) -> DataFrame:
    """``(item_id, terms)``: every category name of every path, repeats kept."""
    return items.select("item_id", category_names("categories").alias("terms"))


def categories_char_terms(items: DataFrame) -> DataFrame:
    """``(item_id, terms)``: the code points of the bracketed categories text."""
    return items.select("item_id", char_terms(categories_repr("categories")).alias("terms"))


def categories_text_char_terms(items: DataFrame, stop: Column) -> DataFrame:
    """``(item_id, terms)``: code points of the bracketed categories text after
    re-spacing it without stop-word pieces (the original recommender's text)."""
    text = respace_without_stop_words(categories_repr("categories"), F.col(STOP_COLUMN))
    return with_stop_words(items, stop).select("item_id", char_terms(text).alias("terms"))


def metadata_documents(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, doc)``: the text after the last ':' of each line."""
    return lines.select("file_name", "line_no", last_field("value").alias("doc"))


def metadata_word_terms(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, terms)``: whitespace-separated pieces of the last field."""
    return metadata_documents(lines).select("file_name", "line_no", word_pieces("doc").alias("terms"))


def metadata_char_terms(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, terms)``: code points of the last field."""
    return metadata_documents(lines).select("file_name", "line_no", char_terms("doc").alias("terms"))
