"""Answering document word-count requests as they stream in, from the folder's streamed feeds.

The line feed and the change feed first bring a small history up to date: the
word count of every file version and the time of every deletion. Each
micro-batch of requests is then joined with that history by time (as-of), so
the count is that of the version live at the request's time, and its answers
are added to the published table once. A request is answered from what the
feeds have delivered by then.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from wordmill.plans.incremental import answer_as_of, line_versions
from wordmill.streaming.corpus_stream import change_stream
from wordmill.streaming.store import TableStore, file_stream, run_available

REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("doc_name", StringType()),
        StructField("requested_at", TimestampType()),
    ]
)
ANSWERS = StructType(
    [StructField("request_id", LongType()), StructField("doc_name", StringType()), StructField("n_words", LongType())]
)
VERSIONS = StructType(
    [StructField("path", StringType()), StructField("modified_at", TimestampType()), StructField("n_words", LongType())]
)
DELETIONS = StructType([StructField("path", StringType()), StructField("seen_at", TimestampType())])


def _versions(store: TableStore, upto: int | None) -> DataFrame:
    """(path, modified_at, n_words): a version's lines may have come in several batches."""
    parts = store.changes("versions", upto, VERSIONS)
    return parts.groupBy("path", "modified_at").agg(F.sum("n_words").alias("n_words"))


@dataclass
class _History:
    spark: SparkSession
    root: str
    skip: DataFrame | None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = TableStore(self.spark, self.root)
        if store.is_committed(batch_id):
            return
        batch = batch.persist()
        try:
            store.append("versions", line_versions(batch.where("kind = 'line'"), self.skip), batch_id)
            deletions = batch.where("kind = 'event'").select("path", F.col("modified_at").alias("seen_at"))
            store.append("deletions", deletions, batch_id)
        finally:
            batch.unpersist()
        if store.base_due(batch_id):
            store.write_base("versions", _versions(store, batch_id), batch_id)
            store.write_base("deletions", store.changes("deletions", batch_id, DELETIONS).distinct(), batch_id)
        store.commit(batch_id)


@dataclass
class _Answer:
    spark: SparkSession
    root: str
    history_root: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = TableStore(self.spark, self.root)
        if store.is_committed(batch_id):
            return
        history = TableStore(self.spark, self.history_root)
        known = history.last_committed()
        answers = answer_as_of(batch, _versions(history, known), history.changes("deletions", known, DELETIONS))
        store.append("answers", answers, batch_id)
        store.commit(batch_id)


def run_request_stream(
    spark: SparkSession, requests_dir: str, lines_dir: str, events_dir: str, root: str,
    skip: DataFrame | None = None, files_per_batch: int | None = None,
) -> DataFrame:
    """Take in the feeds, then answer every request now in ``requests_dir``; returns all answers so far.

    Running again with the same ``root`` goes on where the last run stopped.
    """
    history = f"{root}/history"
    run_available(change_stream(spark, lines_dir, events_dir, files_per_batch), _History(spark, history, skip), history)
    requests = file_stream(spark, requests_dir, REQUESTS_SCHEMA, files_per_batch).dropDuplicates(["request_id"])
    run_available(requests, _Answer(spark, f"{root}/answers", history), f"{root}/answers")
    return TableStore(spark, f"{root}/answers").read_appended("answers", ANSWERS)
