"""Words per day of file modification, counted from the line stream.

A streaming aggregation keyed by (UTC day of modified_at, word) with no
watermark: however late a file version arrives, its lines are counted in
their own day. Re-delivered lines are dropped by (path, version, offset) in
Spark's streaming state first. Each micro-batch adds only the rows it
updated; counts only grow, so the largest one of a key is the current one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from wordmill.functions.text import is_readable_path, utc_day
from wordmill.operators.tokens import tokens
from wordmill.streaming.corpus_stream import LINES_SCHEMA
from wordmill.streaming.store import TableStore, file_stream, run_available

DAILY = StructType([StructField("day", DateType()), StructField("word", StringType()), StructField("freq", LongType())])


def daily_counts(lines: DataFrame) -> DataFrame:
    """(day, word, freq) over readable, de-duplicated lines (batch or stream)."""
    unique = lines.where(is_readable_path("path")).dropDuplicates(["path", "modified_at", "offset"])
    dated = unique.select(F.col("path").alias("doc_id"), utc_day("modified_at").alias("day"), "text")
    return tokens(dated, keep=("day",)).groupBy("day", "word").agg(F.count(F.lit(1)).alias("freq"))


def _latest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day", "word").agg(F.max("freq").alias("freq"))


@dataclass
class _Upsert:
    spark: SparkSession
    root: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = TableStore(self.spark, self.root)
        if store.is_committed(batch_id):
            return
        store.append("daily", batch.select("day", "word", F.col("freq").cast("long")), batch_id)
        if store.base_due(batch_id):
            store.write_base("daily", _latest(store.changes("daily", batch_id, DAILY)), batch_id)
        store.commit(batch_id)


def run_daily_word_count_stream(spark: SparkSession, lines_dir: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Count the lines now available; returns (day, word, freq) over everything counted so far."""
    run_available(daily_counts(file_stream(spark, lines_dir, LINES_SCHEMA, files_per_batch)), _Upsert(spark, root), root)
    store = TableStore(spark, root)
    return _latest(store.changes("daily", store.last_committed(), DAILY))
