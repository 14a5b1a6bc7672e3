"""The operators applied to whole tables in a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kesan.llm import (
    alignment, exact_dedup, jaccard_join, line_dedup, mixing, neighbours, personal_data, quality, segmentation, sharding, vector_codes,
    word_languages,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from the labels that are not held out."""
    return quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose five-word shingles agree to 80 percent."""
    return jaccard_join.similar_sets(_table(spark, folder, "documents"))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mail and internet addresses, card and phone numbers in every document."""
    return personal_data.personal_data_report(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and slot along a curve through source, language and size."""
    return sharding.shard_documents(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows to every fiftieth vector."""
    return neighbours.nearest(_table(spark, folder, "embeddings"))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct sampled segmentations of every document."""
    return segmentation.segmentation_report(_table(spark, folder, "documents"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which one stays."""
    return exact_dedup.equal_texts(_table(spark, folder, "documents"))


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that an earlier line repeats, exactly or with up to three edits."""
    return line_dedup.repeated_lines(_table(spark, folder, "documents"), edits=3)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How every document's tokens in a byte-level and a piece vocabulary cover each other."""
    return alignment.alignment_report(_table(spark, folder, "documents"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's eight-part code and the error that it makes."""
    return vector_codes.compress(_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the documents that are not held out."""
    return word_languages.document_languages(_table(spark, folder, "documents"))
