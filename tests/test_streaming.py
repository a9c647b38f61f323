"""Streams and incremental updates end equal to the batch view of the same changes."""

import os

import pytest

from pyspark.sql import functions as F

from tests.conftest import EVENTS_DDL, LINES_DDL, ts
from wordmill.functions.text import is_readable_path
from wordmill.operators import counts as C
from wordmill.operators import tokens as TK
from wordmill.plans import incremental as INC
from wordmill.sources import corpus as CO
from wordmill.streaming import corpus_stream as CS
from wordmill.streaming import daily as DY
from wordmill.streaming import file_state as FS

# Made-up feed: a file edited twice, a version delivered twice, a deletion seen before
# a later rewrite, lines of an old version arriving last, and a deleted file.
BATCHES = [
    ([("a.txt", 0, "one two two", ts(1)), ("b.txt", 0, "red fish", ts(1))], [(1, "a.txt", "added", ts(1), ts(1, 1), 11, "en")]),
    ([("a.txt", 0, "two three", ts(3)), ("b.txt", 0, "red fish", ts(1))], [(2, "b.txt", "deleted", None, ts(4), None, None)]),
    ([("c.txt", 0, "blue fish blue", ts(2)), ("a.txt", 5, "four", ts(3))], [(2, "b.txt", "deleted", None, ts(4), None, None)]),
    ([("a.txt", 7, "zero", ts(1)), ("_x", 0, "hidden", ts(5))], [(3, "c.txt", "modified", ts(2), ts(2, 2), 14, "fr")]),
]


def _all(spark):
    lines = spark.createDataFrame([r for b in BATCHES for r in b[0]], LINES_DDL)
    events = spark.createDataFrame([r for b in BATCHES for r in b[1]], EVENTS_DDL)
    return lines, events


def _batch_view(spark, skip=None):
    lines, events = _all(spark)
    corpus = CO.current_corpus(lines, events)
    kept = TK.remove_stop_words(TK.tokens(corpus), skip)
    return corpus, C.word_count(TK.tokens(corpus)), C.term_frequency(kept), C.document_word_counts(corpus, kept)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def _write_feeds(spark, root):
    for i, (lines, events) in enumerate(BATCHES):
        spark.createDataFrame(lines, LINES_DDL).coalesce(1).write.mode("append").parquet(f"{root}/lines")
        spark.createDataFrame(events, EVENTS_DDL).coalesce(1).write.mode("append").parquet(f"{root}/events")


@pytest.mark.parametrize("compact_every", [2, 8])
def test_apply_changes_in_batches_equals_batch_view(spark, scratch, compact_every):
    skip = spark.createDataFrame([("fish",)], "entry string")
    root = os.path.join(scratch, "state")
    for i, (lines, events) in enumerate(BATCHES + [BATCHES[1]]):
        store = CS.apply_changes(
            spark, root, spark.createDataFrame(lines, LINES_DDL), spark.createDataFrame(events, EVENTS_DDL), i, skip,
            compact_every=compact_every, threshold=1,
        )
    _, words, tf, docs = _batch_view(spark, skip)

    def check():
        assert rows(CS.published(store, "word_counts")) == rows(words)
        assert rows(CS.published(store, "term_frequency")) == rows(tf.select("word", "doc_id", "tf"))
        assert rows(CS.published(store, "document_counts")) == rows(docs)
        stop = C.rank_stop_words(C.stop_words(words, 1))
        assert rows(CS.published(store, "stop_words")) == rows(stop)

    check()
    # Replaying a committed batch id changes nothing.
    CS.apply_changes(
        spark, root, spark.createDataFrame(BATCHES[2][0], LINES_DDL), spark.createDataFrame([], EVENTS_DDL), 2, skip,
        compact_every=compact_every, threshold=1,
    )
    check()


def test_stream_with_restart_equals_batch_view(spark, scratch):
    feed = os.path.join(scratch, "feed")
    root = os.path.join(scratch, "stream")
    lines, events = BATCHES[0]
    spark.createDataFrame(lines, LINES_DDL).write.parquet(f"{feed}/lines")
    spark.createDataFrame(events, EVENTS_DDL).write.parquet(f"{feed}/events")
    CS.run_corpus_stream(spark, f"{feed}/lines", f"{feed}/events", root, files_per_batch=1)
    for lines, events in BATCHES[1:]:
        spark.createDataFrame(lines, LINES_DDL).coalesce(1).write.mode("append").parquet(f"{feed}/lines")
        spark.createDataFrame(events, EVENTS_DDL).coalesce(1).write.mode("append").parquet(f"{feed}/events")
    store = CS.run_corpus_stream(spark, f"{feed}/lines", f"{feed}/events", root, files_per_batch=1)
    _, words, _, _ = _batch_view(spark)
    assert rows(CS.published(store, "word_counts")) == rows(words)


def test_stream_of_words_alone_with_restarts(spark, scratch):
    feed, root = os.path.join(scratch, "feed"), os.path.join(scratch, "stream")
    for lines, events in BATCHES:
        spark.createDataFrame(lines, LINES_DDL).coalesce(1).write.mode("append").parquet(f"{feed}/lines")
        spark.createDataFrame(events, EVENTS_DDL).coalesce(1).write.mode("append").parquet(f"{feed}/events")
        store = CS.run_corpus_stream(spark, f"{feed}/lines", f"{feed}/events", root, threshold=1, compact_every=2, words_only=True)
    _, words, _, _ = _batch_view(spark)
    assert rows(CS.published(store, "word_counts")) == rows(words)
    assert rows(CS.published(store, "stop_words")) == rows(C.rank_stop_words(C.stop_words(words, 1)))
    # Nothing is summed or stored by word and document.
    assert {n for n in os.listdir(root) if n[0] not in "_."} == {"file_state", "live_changes", "stop_words", "version_lines", "word_counts"}


def test_file_state_stream_and_daily_counts(spark, scratch):
    feed = os.path.join(scratch, "feed")
    _write_feeds(spark, feed)
    lines, events = _all(spark)
    state = FS.run_file_state_stream(spark, f"{feed}/events", os.path.join(scratch, "fs"), files_per_batch=1)
    assert rows(state) == rows(CO.current_files(events))
    daily = DY.run_daily_word_count_stream(spark, f"{feed}/lines", os.path.join(scratch, "daily"), files_per_batch=1)
    assert rows(daily) == rows(DY.daily_counts(lines))


def test_term_ids_only_grow(spark):
    lines, _ = _all(spark)
    once = INC.extend_term_ids(None, INC.first_days(lines))
    first = INC.extend_term_ids(None, INC.first_days(INC.lines_between(lines, None, "2026-09-02 00:00:00")))
    both = INC.extend_term_ids(first, INC.first_days(INC.lines_between(lines, "2026-09-02 00:00:00", None)))
    assert rows(both) == rows(once)
    ids = sorted(r.term_id for r in once.collect())
    assert ids == list(range(len(ids)))


def test_as_of_answers_match_brute_force(spark):
    lines, events = _all(spark)
    versions = INC.line_versions(lines.where(is_readable_path("path")).dropDuplicates(["path", "modified_at", "offset"]), None)
    times = [ts(1, 12), ts(3, 0), ts(4, 12)]
    names = ["a.txt", "b.txt", "c.txt", "_x", None]
    requests = [(i, n, t) for i, (n, t) in enumerate((n, t) for n in names for t in times)]
    req = spark.createDataFrame(requests, "request_id bigint, doc_name string, requested_at timestamp")
    got = {r.request_id: r.n_words for r in INC.answer_as_of(req, versions, events.where("action = 'deleted'")).collect()}
    for rid, name, t in requests:
        corpus = CO.current_corpus(lines, events, t)
        want = TK.tokens(corpus).where(F.col("doc_id") == F.lit(name)).count()
        assert got[rid] == want, (name, t)


def test_incremental_index_equals_rebuild(spark):
    from wordmill.operators import index as IX

    lines, events = _all(spark)
    since = "2026-09-02 12:00:00"
    tf0 = C.term_frequency(TK.tokens(CO.current_corpus(lines, events, since)))
    index0 = IX.frequency_index(tf0)
    changed = INC.changed_paths(lines, events, since)
    tf1 = INC.update_term_frequency(tf0, lines, events, changed, None)
    updated = IX.numbered_index(INC.update_frequency_index(index0, tf0, tf1, changed), 0)
    rebuilt = IX.numbered_index(IX.frequency_index(C.term_frequency(TK.tokens(CO.current_corpus(lines, events)))), 0)
    assert rows(updated) == rows(rebuilt)


def test_batches_without_lines_or_changes(spark, scratch):
    # Made-up batches: one holding only a deletion, one empty, then the lines.
    root = os.path.join(scratch, "state")
    empty_lines = spark.createDataFrame([], LINES_DDL)
    empty_events = spark.createDataFrame([], EVENTS_DDL)
    deletion = spark.createDataFrame([(9, "a.txt", "deleted", None, ts(2), None, None)], EVENTS_DDL)
    CS.apply_changes(spark, root, empty_lines, deletion, 0, compact_every=2)
    CS.apply_changes(spark, root, empty_lines, empty_events, 1, compact_every=2)
    store = CS.apply_changes(spark, root, spark.createDataFrame(BATCHES[0][0], LINES_DDL), empty_events, 2, compact_every=2)
    got = rows(CS.published(store, "word_counts"))
    # a.txt's version of day 1 was deleted on day 2, so only b.txt counts.
    assert got == [("fish", 1), ("red", 1)]


def test_requests_answered_once_from_streamed_feeds(spark, scratch):
    # Made-up requests; the second run brings one more and re-delivers request 1.
    from wordmill.streaming.requests import run_request_stream

    feed, root = os.path.join(scratch, "feed"), os.path.join(scratch, "requests")
    _write_feeds(spark, feed)
    ddl = "request_id bigint, doc_name string, requested_at timestamp"
    asked = [(1, "a.txt", ts(1, 12)), (2, "b.txt", ts(5)), (3, None, ts(5)), (4, "none.txt", ts(5)), (5, "a.txt", ts(1, 12))]
    want = {1: 4, 2: 0, 3: 0, 4: 0, 5: 4}
    for new in (asked, [asked[0], (6, "a.txt", ts(9))]):
        spark.createDataFrame(new, ddl).coalesce(1).write.mode("append").parquet(f"{feed}/requests")
        got = run_request_stream(spark, f"{feed}/requests", f"{feed}/lines", f"{feed}/events", root, files_per_batch=1)
        want |= {6: 3} if len(new) == 2 else {}
        assert sorted((r.request_id, r.n_words) for r in got.collect()) == sorted(want.items())


def test_files_read_per_batch_stay_bounded(spark, scratch):
    root = os.path.join(scratch, "state")
    no_events = spark.createDataFrame([], EVENTS_DDL)
    read = []
    for i in range(6):
        # Made-up edits of one file.
        lines = spark.createDataFrame([("a.txt", 0, f"one word{i}", ts(i + 1))], LINES_DDL)
        store = CS.apply_changes(spark, root, lines, no_events, i, compact_every=2, threshold=0)
        read.append(len(store.changes("version_counts", i, CS.VERSION_COUNTS, "bucket").inputFiles()))
    # One base and the slices since then, however many batches came before.
    assert max(read) <= store.compact_every
    assert rows(CS.published(store, "word_counts")) == [("one", 1), ("word5", 1)]
    # The base keeps only the version that is live.
    assert store.changes("version_counts", 5, CS.VERSION_COUNTS, "bucket").count() == 2


def test_lines_of_one_version_in_several_batches_count_once(spark, scratch):
    root = os.path.join(scratch, "state")
    no_events = spark.createDataFrame([], EVENTS_DDL)
    # Made-up deliveries: the second batch brings the rest of the version that the first one began.
    for i, line in enumerate([("a.txt", 0, "one two", ts(1)), ("a.txt", 8, "two", ts(1))]):
        store = CS.apply_changes(spark, root, spark.createDataFrame([line], LINES_DDL), no_events, i, threshold=0)
    assert rows(CS.published(store, "term_frequency")) == [("one", "a.txt", 1), ("two", "a.txt", 2)]
    assert rows(CS.published(store, "document_counts")) == [("a.txt", 3)]
    # Only what the second batch brought is moved, not the whole version again.
    assert rows(store.read_slice("moved_counts", 1, CS.TF_DELTAS)) == [("two", "a.txt", 1)]


def test_sums_of_moved_counts_are_spread_over_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(CS, "ROWS_SUMMED", 10)
    # A made-up file of a hundred words.
    lines = spark.createDataFrame([("a.txt", 0, " ".join(f"word{i}" for i in range(100)), ts(1))], LINES_DDL)
    store = CS.apply_changes(spark, os.path.join(scratch, "state"), lines, spark.createDataFrame([], EVENTS_DDL), 0)
    found = CS.published(store, "term_frequency")
    assert found.count() == 100 and found.rdd.getNumPartitions() == 10


def test_lines_are_looked_up_in_one_state_store(spark, scratch):
    _write_feeds(spark, scratch)
    stream = CS.change_stream(spark, f"{scratch}/lines", f"{scratch}/events")
    # Deletions may come again, so only lines need a memory of what came before.
    assert stream._jdf.queryExecution().analyzed().toString().count("Deduplicate") == 1


def test_text_is_not_shuffled_for_versions_that_come_whole(spark, scratch):
    store = CS.TableStore(spark, os.path.join(scratch, "state"))
    maintainer = CS.CorpusMaintainer(spark, store.root, dedupe_stored=True)

    def new_lines(batch_id, prev, *rows):
        # Made-up deliveries.
        changes = CS.change_batch(spark.createDataFrame(list(rows), LINES_DDL), spark.createDataFrame([], EVENTS_DDL))
        found = maintainer._new_lines(store, changes, batch_id, prev, F.lit(True))
        store.commit(batch_id)
        return found

    a, b, more = ("a.txt", 0, "one", ts(1)), ("b.txt", 0, "two", ts(1)), ("a.txt", 4, "three", ts(1))
    first = new_lines(0, None, a, b)
    assert sorted(r.text for r in first.collect()) == ["one", "two"]
    assert "Exchange hashpartitioning" not in first._jdf.queryExecution().executedPlan().toString()
    # A version that comes again with one more line, twice in the same batch.
    assert [r.text for r in new_lines(1, 0, a, more, more, b).collect()] == ["three"]
