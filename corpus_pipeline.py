"""From raw documents to packed training sequences, one stage at a time.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with the same columns; the last returns
the packed pieces. Stage results are stored, so a lost executor repeats only its own part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.llm.language import keep_known_languages, train_language_model
from cirrus.llm.packing import pack_documents
from cirrus.llm.personal_data import redact_personal_data
from cirrus.llm.repeated_passages import drop_repeated_passages
from cirrus.llm.simhash import drop_near_duplicates
from cirrus.session import stage_table, table_path


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` set to the length of the changed texts."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in which no language of the labelled ones is recognised."""
    return keep_known_languages(docs, train_language_model(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; documents that had words and have none left go."""
    return _measured(drop_repeated_passages(docs))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data and credentials by the name of their kind."""
    return _measured(redact_personal_data(docs))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, placed in sequences of 2,048 tokens."""
    return pack_documents(docs, with_ids=True).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the packed pieces."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
