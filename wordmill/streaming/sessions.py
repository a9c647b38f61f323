"""Editing sessions of each file, kept current from the change feed.

A file's edits stay in Spark's streaming state, so an edit seen months late
still joins its session. Whenever a file gets new edits, all its sessions are
appended again under a higher revision; the newest revision of a file replaces
the sessions published before. The file sink adds every micro-batch exactly
once, also after a restart.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from wordmill.sources.corpus import CHANGE_ACTIONS
from wordmill.streaming.corpus_stream import EVENTS_SCHEMA
from wordmill.streaming.store import append_available, file_stream

DEFAULT_GAP_SECONDS = 7 * 24 * 3600
PUBLISHED = "path string, revision bigint, started_at timestamp, ended_at timestamp, n_edits bigint"


def sessions_of(edits: list[int], gap: int) -> list[tuple[int, int, int]]:
    """(first, last, number) of the runs of sorted times in which no two neighbours are more than ``gap`` apart."""
    found: list[tuple[int, int, int]] = []
    for edit in edits:
        if found and edit - found[-1][1] <= gap:
            found[-1] = (found[-1][0], edit, found[-1][2] + 1)
        else:
            found.append((edit, edit, 1))
    return found


def run_editing_session_stream(
    spark: SparkSession, events_dir: str, root: str, gap_seconds: float = DEFAULT_GAP_SECONDS, files_per_batch: int | None = None
) -> DataFrame:
    """Take in the change feed now available; returns (path, started_at, ended_at, n_edits).

    ``root`` keeps the stream's progress and its published sessions; a later
    run with the same ``root`` goes on where this one stopped.
    """
    gap = round(gap_seconds * 1_000_000)

    def update(key, tables, state):
        edits, revision = state.get if state.exists else ([], 0)
        known = set(edits)
        for table in tables:
            known.update(table["edit"].tolist())
        if len(known) == len(edits):
            return
        edits = sorted(known)
        state.update((edits, revision + 1))
        first, last, n = zip(*sessions_of(edits, gap))
        yield pd.DataFrame(
            {"path": key[0], "revision": revision + 1, "started_at": pd.to_datetime(first, unit="us", utc=True), "ended_at": pd.to_datetime(last, unit="us", utc=True), "n_edits": n}
        )

    events = file_stream(spark, events_dir, EVENTS_SCHEMA, files_per_batch)
    edits = events.where(F.col("action").isin(*CHANGE_ACTIONS) & F.col("modified_at").isNotNull())
    edits = edits.select("path", F.unix_micros("modified_at").alias("edit"))
    published = edits.groupBy("path").applyInPandasWithState(
        update, PUBLISHED, "edits array<bigint>, revision bigint", "append", GroupStateTimeout.NoTimeout
    )
    rows = append_available(published, root)
    newest = rows.groupBy("path").agg(F.max("revision").alias("revision"))
    return rows.join(newest, ["path", "revision"], "left_semi").drop("revision")
