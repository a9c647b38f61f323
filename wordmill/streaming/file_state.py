"""The per-path file state table, maintained from the change feed as a stream.

Events are de-duplicated by event_id in Spark's streaming state. Each
micro-batch adds its events to the stored state with an associative merge
(max of versions by (modified_at, seen_at, event_id), max of deletion and
sighting times, sum of event counts), so batches may arrive in any order and
the result equals the batch view of the whole feed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from wordmill.sources.corpus import CHANGE_ACTIONS
from wordmill.streaming.corpus_stream import EVENTS_SCHEMA
from wordmill.streaming.store import TableStore, file_stream, run_available

VERSION = StructType(
    [
        StructField("modified_at", TimestampType()),
        StructField("seen_at", TimestampType()),
        StructField("event_id", LongType()),
        StructField("size_bytes", LongType()),
        StructField("lang", StringType()),
    ]
)
STATE = StructType(
    [
        StructField("path", StringType()),
        StructField("version", VERSION),
        StructField("deleted_at", TimestampType()),
        StructField("last_seen_at", TimestampType()),
        StructField("n_events", LongType()),
    ]
)
CURRENT_FILES = StructType(
    [
        StructField("path", StringType()),
        StructField("modified_at", TimestampType()),
        StructField("size_bytes", LongType()),
        StructField("lang", StringType()),
        StructField("deleted", BooleanType()),
        StructField("last_seen_at", TimestampType()),
        StructField("n_events", LongType()),
    ]
)


def _fold(rows: DataFrame) -> DataFrame:
    """Merge partial states per path; associative and commutative."""
    return rows.groupBy("path").agg(
        F.max("version").alias("version"),
        F.max("deleted_at").alias("deleted_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.sum("n_events").cast("long").alias("n_events"),
    )


def event_states(events: DataFrame) -> DataFrame:
    """Each event as a partial state of its path."""
    is_change = F.col("action").isin(*CHANGE_ACTIONS) & F.col("modified_at").isNotNull()
    return events.select(
        "path",
        F.when(is_change, F.struct("modified_at", "seen_at", "event_id", "size_bytes", "lang")).alias("version"),
        F.when(F.col("action") == "deleted", F.col("seen_at")).alias("deleted_at"),
        F.col("seen_at").alias("last_seen_at"),
        F.lit(1).cast("long").alias("n_events"),
    )


def current_files_view(state: DataFrame) -> DataFrame:
    """(path, modified_at, size_bytes, lang, deleted, last_seen_at, n_events) from the stored state."""
    modified = F.col("version.modified_at")
    deleted = F.col("deleted_at").isNotNull() & (modified.isNull() | (F.col("deleted_at") > modified))
    return state.select(
        "path",
        modified.alias("modified_at"),
        F.col("version.size_bytes").alias("size_bytes"),
        F.col("version.lang").alias("lang"),
        deleted.alias("deleted"),
        "last_seen_at",
        "n_events",
    )


def _add_events(store: TableStore, events: DataFrame, batch: int) -> None:
    store.append("file_state", _fold(event_states(events)), batch)
    if store.base_due(batch):
        store.write_base("file_state", _fold(store.changes("file_state", batch, STATE)), batch)
    store.commit(batch)


def _stored_files(store: TableStore) -> DataFrame:
    return current_files_view(_fold(store.changes("file_state", store.last_committed(), STATE)))


@dataclass
class FileStateMaintainer:
    """``foreachBatch`` function adding new events to the state stored under ``root``."""

    spark: SparkSession
    root: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = TableStore(self.spark, self.root)
        if not store.is_committed(batch_id):
            _add_events(store, batch, batch_id)


def upsert_file_state(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Add events to the state table stored under ``root``; returns the current-files table.

    Events that the table already holds change nothing, so a repeated run leaves it as it is.
    """
    store = TableStore(spark, root)
    prev = store.last_committed()
    batch = 0 if prev is None else prev + 1
    seen = store.read_appended("event_ids", StructType([StructField("event_id", LongType())]))
    new = events.dropDuplicates(["event_id"]).join(seen, "event_id", "left_anti")
    store.append("event_ids", new.select("event_id"), batch)
    _add_events(store, new, batch)
    return _stored_files(store)


def run_file_state_stream(spark: SparkSession, events_dir: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Process the change feed now available; returns the published current-files table."""
    events = file_stream(spark, events_dir, EVENTS_SCHEMA, files_per_batch).dropDuplicates(["event_id"])
    run_available(events, FileStateMaintainer(spark, root), root)
    return _stored_files(TableStore(spark, root))
