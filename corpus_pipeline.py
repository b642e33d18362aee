"""From raw documents to encoded training data, one stage after the other.

Rules reject poor texts, one text of each group of near copies stays, personal
data is replaced, sources are mixed to their target weights in training order,
and what is left is encoded. Every stage reads the table that the one before it
wrote, so a run can be looked at, or resumed, between stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.config import materialize, run_dir
from caudal.llm import mixing, near_copies, pieces, quality, surrogates
from caudal.sources.tables import read_table


def reject_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the voting rules keep."""
    return quality.weigh(quality.measure(docs)).where("kept").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return near_copies.keep_one(docs).select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with surrogates in place of personal data."""
    return surrogates.replace_entities(docs, surrogates.surrogate_key(spark)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in training order: as often as the mix reads them, or not at all.

    ``position`` keeps that order: readers of the written table may take its files in any order.
    """
    columns = [c for c in docs.columns if c != "position"]
    return mixing.training_order(mixing.curriculum(docs)).select(*columns, "position")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's piece ids; training reads them by ``position``, equal ones by ``doc_id``."""
    return pieces.encode_texts(docs, pieces.compile_vocabulary(pieces.MODEL_FILE), keep=("position",))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality rules", reject_poor_texts),
    ("near copies", keep_one_of_near_copies),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the ``documents`` table through all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), run_dir(spark, name.replace(" ", "-")))
    return docs
