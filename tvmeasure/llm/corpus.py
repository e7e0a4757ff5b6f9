"""Helpers for reading corpus tables and joining filter results back to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tvmeasure.operators.skew import lookup_join
from tvmeasure.sources.scratch import stage

KEY_SCHEMA = "key struct<doc_id: long, content: long>"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the table at ``<directory>/<name>.parquet``."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes so Python workers can skip decoding."""
    return text_or_empty().cast("binary").alias("text")


def row_key(*extra_cols: str) -> Column:
    """Build a compact, non-null join key that distinguishes different rows with the same ID."""
    content_hash = F.xxhash64(
        text_or_empty(), *[F.to_json(F.array(name)) for name in extra_cols]
    )
    return F.struct(doc_id(), content_hash.alias("content")).alias("key")


def with_key(docs: DataFrame, key: Column) -> DataFrame:
    """Add ``key`` and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(F.struct("*").alias("row"), key.alias("key"))


def exclude_by_key(docs: DataFrame, exclusions: DataFrame, key: Column) -> DataFrame:
    """Anti-join documents against the ``key`` column of ``exclusions``."""
    excluded_keys = stage(exclusions.select("key").distinct())
    return lookup_join(
        with_key(docs, key), excluded_keys, "key", how="left_anti"
    ).select("row.*")
