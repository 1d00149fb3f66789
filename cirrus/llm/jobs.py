"""Jobs over a data folder: each applies one operator of this package to its whole table.

Every function takes ``(spark, data_dir)`` and returns a DataFrame with one row per document, page, vector or piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.llm.alignment import align_tokens, score_links
from cirrus.llm.boilerplate import judge_quality, train_line_model
from cirrus.llm.byte_pairs import decode_ids, encode_texts
from cirrus.llm.language import predict_language, train_language_model
from cirrus.llm.licenses import find_licenses
from cirrus.llm.main_text import extract_main_text
from cirrus.llm.mixing import mix_sources
from cirrus.llm.packing import pack_documents
from cirrus.llm.personal_data import KINDS, find_personal_data
from cirrus.llm.repeated_passages import remove_repeated_passages
from cirrus.llm.simhash import near_duplicate_groups
from cirrus.llm.vectors import near_duplicate_vectors
from cirrus.session import stage_table, table_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(doc_id: Column) -> Column:
    """Marks the quarter of the documents that language models are tested on and never learn from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per kind and places of all personal data, each place as kind:start:end in code points."""
    def written(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("fixed", lambda s: s["rank"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    found = find_personal_data(_read(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(written(F.col("fixed")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    docs = _read(spark, data_dir, "documents")
    model = train_language_model(docs, ~held_out(F.col("doc_id")))
    return predict_language(docs, model).select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), F.col("language").alias("lang_pred"), "score", "bits_per_byte")


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document and whether it is worth keeping."""
    docs = _read(spark, data_dir, "documents")
    return judge_quality(docs, train_line_model(docs, _read(spark, data_dir, "labels"))).withColumnRenamed("id", "doc_id")


def token_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    decoded = decode_ids(encode_texts(_read(spark, data_dir, "documents")))
    return decoded.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def license_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence whose full text a document is, if any, with the digest of its normalised text."""
    return find_licenses(_read(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(_read(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def similar_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding among those with its label."""
    groups = near_duplicate_vectors(_read(spark, data_dir, "embeddings"))
    return groups.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _read(spark, data_dir, "pages").withColumn("page", F.struct("page_id", "url"))
    return extract_main_text(pages, id_col="page").select("id.page_id", "id.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document because an earlier one has the same passage, and the digest of the rest."""
    left = remove_repeated_passages(_read(spark, data_dir, "documents"))
    words = F.regexp_replace(F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " "), "^ | $", "")
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 2,048 tokens."""
    return pack_documents(_read(spark, data_dir, "documents"), with_ids=False).withColumnRenamed("id", "doc_id").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level tokens and the word pieces of every document line up, and how usual the tokens are that end together."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_tokens(_read(spark, data_dir, "documents")).select(F.col("id").alias("doc_id"), "n_a", "n_b", digest.alias("groups_sha256"), "links")
    return score_links(stage_table(aligned, "alignment")).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which the sources have set shares of one and a half times all words."""
    parts = mix_sources(_read(spark, data_dir, "documents"))
    return parts.groupBy(F.col("id").alias("doc_id"), "row", "size", "source_size", "target").agg(F.sum("taken").alias("taken")).drop("row")
