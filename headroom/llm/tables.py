"""Readers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from headroom.llm.texts import TEXT_SETTINGS
from headroom.session import JOB_SETTINGS, apply_default_settings
from headroom.sources.tables import get_table_location


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` (the site) and ``n_chars``."""
    return _read_table(spark, data_dir, "documents")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and the 0/1 labels ``quality`` and ``toxic`` for a subset of documents."""
    return _read_table(spark, data_dir, "labels")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings: ``vec_id`` and ``embedding`` (an array of floats)."""
    return _read_table(spark, data_dir, "embeddings")


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_default_settings(spark, JOB_SETTINGS | TEXT_SETTINGS)
    return spark.read.parquet(get_table_location(spark, data_dir, name).path)
