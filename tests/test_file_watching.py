"""Editing sessions and alerts for missing versions, streamed with late and repeated events and restarts."""

from collections import defaultdict

import pytest

from tests.conftest import EVENTS_DDL, LINES_DDL, ts
from wordmill.sources.tables import read_table
from wordmill.streaming.missing_versions import run_missing_version_stream
from wordmill.streaming.sessions import run_editing_session_stream


def add(spark, folder, ddl, rows):
    spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(folder)


def edit(n, path, day, seen, action="added", size=1):
    return (n, path, action, None if day is None else ts(day), ts(seen), size, None)


def test_late_edits_lengthen_and_join_sessions_after_a_restart(spark, scratch):
    feed, root = f"{scratch}/events", f"{scratch}/sessions"
    add(spark, feed, EVENTS_DDL, [edit(1, "a", 1, 1), edit(2, "a", 15, 15), edit(3, "b", 3, 3), edit(3, "b", 3, 3), edit(4, "c", None, 3, "deleted")])
    got = run_editing_session_stream(spark, feed, root).collect()
    assert sorted((r.path, r.n_edits) for r in got) == [("a", 1), ("a", 1), ("b", 1)]
    # Seen last, this edit lies exactly the gap from both others and joins them.
    add(spark, feed, EVENTS_DDL, [edit(5, "a", 8, 29, "modified"), edit(6, "b", 11, 29)])
    got = run_editing_session_stream(spark, feed, root)
    rows = sorted((r.path, r.started_at.day, r.ended_at.day, r.n_edits) for r in got.collect())
    assert rows == [("a", 1, 15, 3), ("b", 3, 3, 1), ("b", 11, 11, 1)]


def test_sessions_equal_a_batch_grouping(spark, data_root, scratch):
    events = read_table(spark, f"{data_root}/sf0.01", "file_events")
    events.repartition(5).write.parquet(f"{scratch}/events")
    got = run_editing_session_stream(spark, f"{scratch}/events", f"{scratch}/out", files_per_batch=1).collect()
    edits = defaultdict(set)
    for r in events.where("action <> 'deleted' and modified_at is not null").collect():
        edits[r.path].add(r.modified_at)
    want = []
    for path, times in edits.items():
        session = []
        for t in sorted(times):
            if session and (t - session[-1]).total_seconds() > 7 * 86400:
                want.append((path, session[0], session[-1], len(session)))
                session = []
            session.append(t)
        want.append((path, session[0], session[-1], len(session)))
    assert sorted(map(tuple, got)) == sorted(want) and any(w[3] > 1 for w in want)


@pytest.mark.parametrize("restart", [False, True])
def test_one_alert_per_version_without_lines(spark, scratch, restart):
    lines, events, root = f"{scratch}/lines", f"{scratch}/events", f"{scratch}/alerts"
    add(spark, lines, LINES_DDL, [("here", 0, "x", ts(1)), ("here", 2, "y", ts(1)), ("unannounced", 0, "z", ts(1))])
    add(spark, events, EVENTS_DDL, [edit(1, "here", 1, 1), edit(2, "gone", 1, 1), edit(2, "gone", 1, 1), edit(3, "empty", 1, 1, size=0), edit(4, "slow", 2, 2)])
    if restart:
        assert run_missing_version_stream(spark, lines, events, root).count() <= 1
    # The clock moves on; lines of "slow" come in time, those of "gone" too late after the first alert.
    add(spark, lines, LINES_DDL, [("slow", 0, "x", ts(2))])
    add(spark, events, EVENTS_DDL, [edit(5, "late", 9, 9), edit(6, "here", None, 20, "deleted")])
    got = [tuple(r)[0] for r in run_missing_version_stream(spark, lines, events, root).collect()]
    assert sorted(got) == ["gone", "late"]
    add(spark, lines, LINES_DDL, [("gone", 0, "x", ts(1))])
    add(spark, events, EVENTS_DDL, [edit(2, "gone", 1, 1), edit(7, "late", 9, 25, "modified")])
    again = run_missing_version_stream(spark, lines, events, root).collect()
    assert sorted((r.path, r.modified_at.day, r.seen_at.day) for r in again) == [("gone", 1, 1), ("late", 9, 9)]
