"""Whole corpus jobs of ``(spark, data_dir)`` over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotag_analytics.llm import (
    archive,
    contamination,
    encoding,
    minhash,
    neighbours,
    pages,
    quality,
    sharding,
    similarity,
    toxicity,
    whitening,
)
from geotag_analytics.sources.tables import read_table


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return quality.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similarity.similar_groups(read_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again and sum up both."""
    ranks = encoding.read_ranks()
    return encoding.encoding_digests(encoding.encode(read_table(spark, data_dir, "documents"), ranks), ranks)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records as read back."""
    return archive.archive_pages(read_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    return toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and the place in it for every document."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract_text(read_table(spark, data_dir, "pages"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in a benchmark, and whether that spoils it."""
    return contamination.contamination_report(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest other embeddings of every hundredth one."""
    return neighbours.nearest_to_hundredths(read_table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal documents, and the one to keep of each."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading whitened components of every embedding."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))
