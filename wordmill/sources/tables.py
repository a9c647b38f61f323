"""Loading the named Parquet tables of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINES = "corpus_lines"
EVENTS = "file_events"
SHARDS = "count_shards"
REQUESTS = "count_requests"
SKIP_LISTS = "skip_lists"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
