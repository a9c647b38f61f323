"""Alerts for announced file versions whose lines don't arrive in time.

Every version has a timer in Spark's streaming state. The clock is the time at
which changes were seen: once it has passed a version's announcement by the
patience allowed, and no line of the version has been read, one alert goes out.
State and timers outlive a restart, so no alert is lost or repeated.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from wordmill.sources.corpus import CHANGE_ACTIONS
from wordmill.streaming.corpus_stream import EVENTS_SCHEMA, LINES_SCHEMA
from wordmill.streaming.store import append_available, file_stream

DEFAULT_PATIENCE_SECONDS = 24 * 3600
ALERTS = "path string, modified_at timestamp, seen_at timestamp"


def run_missing_version_stream(
    spark: SparkSession, lines_dir: str, events_dir: str, root: str, patience_seconds: float = DEFAULT_PATIENCE_SECONDS, files_per_batch: int | None = None
) -> DataFrame:
    """Take in both feeds as far as available; returns all alerts so far, (path, modified_at, seen_at).

    ``seen_at`` is when the version was first announced. Versions announced as
    empty have no lines to wait for. Lines that come after the alert don't
    withdraw it.
    """
    patience = round(patience_seconds * 1000)

    def update(key, tables, state):
        announced, settled = state.get if state.exists else (None, False)
        if not state.hasTimedOut:
            for table in tables:
                settled = settled or bool(table["arrived"].any())
                seen = table["seen"].min()
                if not pd.isna(seen):
                    announced = int(seen) if announced is None else min(announced, int(seen))
        if announced is None and not settled:
            return
        due = not settled and announced // 1000 + patience <= state.getCurrentWatermarkMs()
        state.update((announced, settled or due))
        if due:
            yield pd.DataFrame({"path": [key[0]], "modified_at": [key[1]], "seen_at": pd.to_datetime([announced], unit="us", utc=True)})
        elif not settled:
            state.setTimeoutTimestamp(announced // 1000 + patience)

    never = F.lit(None)
    lines = file_stream(spark, lines_dir, LINES_SCHEMA, files_per_batch)
    lines = lines.select("path", "modified_at", F.lit(True).alias("arrived"), never.cast("bigint").alias("seen"), never.cast("timestamp").alias("clock"))
    events = file_stream(spark, events_dir, EVENTS_SCHEMA, files_per_batch)
    expected = F.col("action").isin(*CHANGE_ACTIONS) & F.col("modified_at").isNotNull() & (F.coalesce("size_bytes", F.lit(1)) > 0)
    # Rows with a clock behind the stream's are dropped as late, so an announcement and its clock go apart.
    parts = F.array(
        F.struct(F.when(expected, F.unix_micros("seen_at")).alias("seen"), never.cast("timestamp").alias("clock")),
        F.struct(never.cast("bigint").alias("seen"), F.col("seen_at").alias("clock")),
    )
    events = events.select("path", "modified_at", F.lit(False).alias("arrived"), F.inline(parts))
    both = lines.union(events).withWatermark("clock", "0 seconds")
    alerts = both.groupBy("path", "modified_at").applyInPandasWithState(
        update, ALERTS, "announced bigint, settled boolean", "append", GroupStateTimeout.EventTimeTimeout
    )
    return append_available(alerts, root)
