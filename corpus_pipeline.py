"""Prepare the documents table for training: from raw texts to packed token sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's docs.  All but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from centrum.llm.components import stored
from centrum.llm.language_id import with_known_language
from centrum.llm.ngram_join import keep_one_per_group
from centrum.llm.packing import pack
from centrum.llm.pseudonyms import replace_personal_data
from centrum.llm.suffix_dedup import without_repeats
from centrum.sources.tables import table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that have no language: no text, or no letter in it."""
    return with_known_language(docs)


def one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return keep_one_per_group(docs)


def without_repeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long strings that occur more than once."""
    return without_repeats(docs)


def with_pseudonyms(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data with pseudonyms of the same format."""
    return replace_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document's tokens a place in a training sequence."""
    return pack(docs)


STAGES = [
    ("language", known_language),
    ("near_copies", one_per_group),
    ("repeated_text", without_repeated_text),
    ("personal_data", with_pseudonyms),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order on the documents table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, data_dir), name)
    return docs
