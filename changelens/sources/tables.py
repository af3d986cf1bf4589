"""Batch readers for the feed's tables stored as Parquet under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RECORDS = "change_records"
SSE_CHUNKS = "sse_chunks"
OFFSET_COMMITS = "offset_commits"
COUNT_HISTORY = "type_count_history"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table: ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the feed as a batch DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records in the consumer's envelope (key, value, topic, partition,
    offset, timestamp, timestampType)."""
    return read_table(spark, data_dir, RECORDS)


def read_sse_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SSE_CHUNKS)


def read_offset_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OFFSET_COMMITS)


def read_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COUNT_HISTORY)
