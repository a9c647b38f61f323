"""Keeping word counts, term frequencies and document counts current from the folder's feeds.

Input: the line feed and the change feed of a corpus folder as Parquet file
streams, rows in any order and batching, versions possibly delivered twice.

Plan:
1. Spark's streaming ``dropDuplicates`` (state store, saved with the query's
   checkpoint) drops re-delivered lines by (path, version, offset), so every
   line reaches step 2 once. Deletions may come again: only a path's last one
   counts.
2. Each micro-batch (``foreachBatch``) adds per-version word counts of its new
   lines and its versions and deletions to a per-path file state, and finds the
   paths it touched. For those paths only, the contribution of the previously
   live version is retracted and that of the now live version added; all other
   paths are left alone. What moved is saved once, with a mark on the words of
   the skip list, and every table takes its changes from it.
3. All tables are kept as changes: term frequencies, word counts and
   per-document word counts as signed sums (+n for versions that became live,
   -n for those retracted, +1/-1 for a document appearing or leaving). A table
   is its last base plus the changes since (see ``TableStore``). The counts of
   versions that can't become live again are left out of the next base. The
   stop words are published with every batch, and ranked when they are read.

If only word counts and stop words are wanted, the lines of the versions are
stored instead of their counts, and each batch counts the words of the lines
that moved: its sums are then by word alone, not by word and version.

Text is shuffled only by the state store. Tables of one row per path are
broadcast when they are small, so the counts of a batch are joined where they lie.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from wordmill.functions.text import is_readable_path
from wordmill.operators.counts import rank_stop_words, stop_words
from wordmill.operators.joins import join_small
from wordmill.operators.tokens import flag_skipped, tokens
from wordmill.streaming.store import COMPACT_EVERY, TableStore, file_stream, run_available

LINES_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("offset", LongType()),
        StructField("text", StringType()),
        StructField("modified_at", TimestampType()),
    ]
)
EVENTS_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("path", StringType()),
        StructField("action", StringType()),
        StructField("modified_at", TimestampType()),
        StructField("seen_at", TimestampType()),
        StructField("size_bytes", LongType()),
        StructField("lang", StringType()),
    ]
)
VERSION_COUNTS = StructType(
    [
        StructField("path", StringType()),
        StructField("modified_at", TimestampType()),
        StructField("word", StringType()),
        StructField("n", LongType()),
    ]
)
VERSION_LINES = StructType(
    [StructField("path", StringType()), StructField("modified_at", TimestampType()), StructField("text", StringType())]
)
FILE_STATE = StructType(
    [
        StructField("path", StringType()),
        StructField("latest", TimestampType()),
        StructField("deleted_at", TimestampType()),
    ]
)
LINE_KEYS = StructType(
    [StructField("path", StringType()), StructField("modified_at", TimestampType()), StructField("offset", LongType())]
)
WORD_COUNTS = StructType([StructField("word", StringType()), StructField("freq", LongType())])
TERM_FREQUENCY = StructType(
    [StructField("word", StringType()), StructField("doc_id", StringType()), StructField("tf", LongType())]
)
DOC_COUNTS = StructType([StructField("doc_id", StringType()), StructField("n_words", LongType())])
WORD_DELTAS = StructType([StructField("word", StringType()), StructField("n", LongType())])
TF_DELTAS = StructType(
    [StructField("word", StringType()), StructField("doc_id", StringType()), StructField("n", LongType())]
)
MOVED_COUNTS = StructType([*TF_DELTAS.fields, StructField("skipped", BooleanType())])
# Per path touched by a batch: its live version before or after it, and whether that appears (1), stays (0) or goes (-1).
LIVE_CHANGES = StructType(
    [StructField("path", StringType()), StructField("modified_at", TimestampType()), StructField("sign", LongType())]
)
DOC_DELTAS = StructType(
    [StructField("doc_id", StringType()), StructField("n", LongType()), StructField("present", LongType())]
)
# Each table kept as changes: their schema and its key. Term frequencies are the moved counts that are not skipped.
MAINTAINED = {
    "word_counts": (WORD_DELTAS, ["word"]),
    "moved_counts": (MOVED_COUNTS, ["word", "doc_id", "skipped"]),
    "document_counts": (DOC_DELTAS, ["doc_id"]),
}
# Moved counts that one task sums.
ROWS_SUMMED = 1_000_000
# Buckets of paths, by which a batch reads what concerns the paths it touches.
PATH_BUCKETS = 64


def path_bucket() -> Column:
    """The bucket of a path among PATH_BUCKETS."""
    return F.pmod(F.xxhash64("path"), F.lit(PATH_BUCKETS)).cast("int").alias("bucket")


def change_stream(spark: SparkSession, lines_dir: str, events_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The two feeds as one stream of unique lines and of deletions, tagged ``kind`` 'line' or 'event'."""
    lines = (
        file_stream(spark, lines_dir, LINES_SCHEMA, files_per_batch)
        .where(is_readable_path("path"))
        .dropDuplicates(["path", "modified_at", "offset"])
        .select(F.lit("line").alias("kind"), "path", "modified_at", "offset", "text")
    )
    events = (
        file_stream(spark, events_dir, EVENTS_SCHEMA, files_per_batch)
        .where(F.col("action") == "deleted")
        .select(F.lit("event").alias("kind"), "path", F.col("seen_at").alias("modified_at"))
    )
    return lines.unionByName(events, allowMissingColumns=True)


def _file_state(changes: DataFrame) -> DataFrame:
    """(path, latest, deleted_at): the last version and the last deletion of each path."""
    return changes.groupBy("path").agg(F.max("latest").alias("latest"), F.max("deleted_at").alias("deleted_at"))


def _live(state: DataFrame) -> DataFrame:
    """(path, modified_at) of paths whose latest version was not deleted afterwards."""
    alive = state.where(
        F.col("latest").isNotNull() & (F.col("deleted_at").isNull() | (F.col("deleted_at") <= F.col("latest")))
    )
    return alive.select("path", F.col("latest").alias("modified_at"))


@dataclass
class CorpusMaintainer:
    """The ``foreachBatch`` function that maintains the corpus tables under ``root``."""

    spark: SparkSession
    root: str
    skip: DataFrame | None = None
    # Drop lines already stored by earlier batches (needed when batches do not
    # come from a stream that de-duplicates them itself).
    dedupe_stored: bool = False
    # Stop-word threshold of the ranked list published with every batch.
    threshold: int = 4000
    # Batches between bases of the delta-maintained tables.
    compact_every: int = COMPACT_EVERY
    # Keep only word counts and stop words current, not the tables with documents.
    words_only: bool = False

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = TableStore(self.spark, self.root, self.compact_every)
        if store.is_committed(batch_id):
            return
        prev = store.last_committed(before=batch_id)
        batch = batch.persist()
        try:
            self._apply(store, batch, batch_id, prev)
        finally:
            batch.unpersist()
        store.commit(batch_id)

    def _apply(self, store: TableStore, batch: DataFrame, batch_id: int, prev: int | None) -> None:
        lines = batch.where(F.col("kind") == "line")
        never = F.lit(None).cast("timestamp")
        is_line, at = F.col("kind") == "line", F.col("modified_at")
        seen = batch.select("path", F.when(is_line, at).otherwise(never).alias("latest"), F.when(~is_line, at).alias("deleted_at"))
        store.append("file_state", _file_state(seen), batch_id)
        affected = store.read_slice("file_state", batch_id, FILE_STATE)
        # At most PATH_BUCKETS small integers: the buckets this batch must read.
        buckets = [r[0] for r in affected.select(path_bucket()).distinct().collect()]
        touched = F.col("bucket").isin(buckets)
        if self.dedupe_stored:
            lines = self._new_lines(store, lines, batch_id, prev, touched)

        if self.words_only:
            store.append("version_lines", lines.select(*VERSION_LINES.names, path_bucket()), batch_id, "bucket")
        else:
            new_counts = (
                tokens(lines.select(F.col("path").alias("doc_id"), "modified_at", "text"), keep=("modified_at",))
                .groupBy(F.col("doc_id").alias("path"), "modified_at", "word")
                .agg(F.count(F.lit(1)).alias("n"))
            )
            store.append("version_counts", new_counts.select("*", path_bucket()), batch_id, "bucket")

        version = ["path", "modified_at"]
        before = _file_state(store.changes("file_state", prev, FILE_STATE).join(affected.select("path"), "path", "left_semi"))
        after = _file_state(before.unionByName(affected))
        one = F.lit(1).cast("long")
        signed = _live(after).select(*version, one.alias("sign"), one.alias("live")).union(_live(before).select(*version, -one, one - 1))
        live = signed.groupBy(*version).agg(F.sum("sign").alias("sign"), F.max("live").alias("live"))
        store.append("live_changes", live, batch_id)
        live = store.read_slice("live_changes", batch_id, StructType([*LIVE_CHANGES.fields, StructField("live", LongType())]))
        name, schema, salt = ("version_lines", VERSION_LINES, "text") if self.words_only else ("version_counts", VERSION_COUNTS, "word")
        # What earlier batches brought matters only for versions that became live (1) or no longer are (-1).
        turned = live.where(F.col("sign") != 0).select(*version, "sign")
        earlier = join_small(store.changes(name, prev, schema, "bucket", touched), turned, version, "inner", salt=F.col(salt))
        new = join_small(
            store.read_slice(name, batch_id, schema), live.where("live = 1").select(*version), version, "left_semi", salt=F.col(salt)
        )
        if self.words_only:
            lines = earlier.select("sign", "text").unionByName(new.select(one.alias("sign"), "text"))
            self._publish_words(store, tokens(lines, "sign").withColumnRenamed("sign", "n"), batch_id)
        else:
            self._publish_all(store, live, earlier, new, batch_id)
        if store.base_due(batch_id):
            self._write_bases(store, batch_id)

    def _publish_words(self, store: TableStore, moved: DataFrame, batch_id: int) -> None:
        """Bring word counts and stop words up to date from (word, n)."""
        word_deltas = moved.groupBy("word").agg(F.sum("n").cast("long").alias("n")).where(F.col("n") != 0)
        store.append("word_counts", word_deltas, batch_id)
        store.append("stop_words", stop_words(maintained(store, "word_counts", batch_id), self.threshold), batch_id)

    def _publish_all(self, store: TableStore, live: DataFrame, earlier: DataFrame, new: DataFrame, batch_id: int) -> None:
        """Bring all tables up to date from the earlier and new counts that moved."""
        moved = earlier.select("word", F.col("path").alias("doc_id"), (F.col("n") * F.col("sign")).alias("n")).unionByName(
            new.select("word", F.col("path").alias("doc_id"), "n")
        )
        # Saved, since all tables are brought up to date from it.
        store.append("moved_counts", flag_skipped(moved, self.skip), batch_id)
        moved = store.read_slice("moved_counts", batch_id, MOVED_COUNTS)

        self._publish_words(store, moved, batch_id)

        none = F.lit(0).cast("long")
        doc_deltas = (
            live.select(F.col("path").alias("doc_id"), none.alias("n"), F.col("sign").alias("present"))
            .unionByName(moved.where(~F.col("skipped")).select("doc_id", "n", none.alias("present")))
            .groupBy("doc_id").agg(F.sum("n").cast("long").alias("n"), F.sum("present").cast("long").alias("present"))
            .where((F.col("n") != 0) | (F.col("present") != 0))
        )
        store.append("document_counts", doc_deltas, batch_id)

    def _new_lines(self, store: TableStore, lines: DataFrame, batch_id: int, prev: int | None, touched: Column) -> DataFrame:
        """The lines that no earlier batch brought, each once.

        Which lines are new shows in their keys. Text is shuffled only for
        versions of which some lines are new and others are copies.
        """
        keys, version = LINE_KEYS.names, ["path", "modified_at"]
        stored = store.changes("line_keys", prev, LINE_KEYS, "bucket", touched)
        new = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).join(stored, keys, "left_anti")
        store.append("line_keys", new.select("*", path_bucket()), batch_id, "bucket")
        new = store.read_slice("line_keys", batch_id, StructType([*LINE_KEYS.fields, StructField("copies", LongType())]))
        arrived = lines.groupBy(*version).agg(F.count(F.lit(1)).alias("arrived"))
        fresh = new.groupBy(*version).agg(F.count(F.lit(1)).alias("fresh")).join(arrived, version)
        store.append("new_versions", fresh.select(*version, (F.col("fresh") == F.col("arrived")).alias("whole")), batch_id)
        versions = store.read_slice("new_versions", batch_id, StructType([*LINE_KEYS.fields[:2], StructField("whole", BooleanType())]))

        def lines_of(chosen: DataFrame) -> DataFrame:
            return join_small(lines, chosen.select(*version), version, "left_semi", salt=F.col("offset"))

        mixed = versions.where(~F.col("whole"))
        whole = lines_of(versions.where("whole"))
        if mixed.isEmpty():
            return whole
        return whole.unionByName(lines_of(mixed).dropDuplicates(keys).join(new.select(*keys), keys, "left_semi").select(*lines.columns))

    def _write_bases(self, store: TableStore, batch_id: int) -> None:
        for name in ["word_counts"] if self.words_only else MAINTAINED:
            store.write_base(name, _summed(store, name, batch_id), batch_id)
        state = _file_state(store.changes("file_state", batch_id, FILE_STATE))
        store.write_base("file_state", state, batch_id)
        # A version that is deleted or followed by a later one never becomes live again.
        name, schema = ("version_lines", VERSION_LINES) if self.words_only else ("version_counts", VERSION_COUNTS)
        kept = store.changes(name, batch_id, schema)
        kept = join_small(kept, _live(state), ["path", "modified_at"], "left_semi", salt=F.col(schema.names[2]))
        if not self.words_only:
            kept = kept.groupBy("path", "modified_at", "word").agg(F.sum("n").alias("n"))
        store.write_base(name, kept.select("*", path_bucket()), batch_id, "bucket")
        if self.dedupe_stored:
            seen = store.changes("line_keys", batch_id, LINE_KEYS)
            store.write_base("line_keys", seen.select("*", path_bucket()), batch_id, "bucket")


def _summed(store: TableStore, name: str, upto: int) -> DataFrame:
    """A maintained table up to ``upto``, its changes summed by key."""
    schema, keys = MAINTAINED[name]
    rows = store.changes(name, upto, schema)
    if name == "moved_counts":
        # Nearly every row has a key of its own, so a task's share of them is bounded, not left to the size of files.
        rows = rows.repartition(max(1, -(-rows.count() // ROWS_SUMMED)), *keys)
    values = [f.name for f in schema.fields if f.name not in keys]
    return rows.groupBy(*keys).agg(*[F.sum(v).cast("long").alias(v) for v in values])


def maintained(store: TableStore, name: str, upto: int | None) -> DataFrame:
    """A maintained table as of batch ``upto``: (word, freq), (word, doc_id, tf) or (doc_id, n_words)."""
    if upto is None:
        return store.spark.createDataFrame([], {"word_counts": WORD_COUNTS, "term_frequency": TERM_FREQUENCY,
                                                "document_counts": DOC_COUNTS}[name])
    summed = _summed(store, "moved_counts" if name == "term_frequency" else name, upto)
    if name == "word_counts":
        return summed.where(F.col("n") != 0).select("word", F.col("n").alias("freq"))
    if name == "term_frequency":
        return summed.where((F.col("n") != 0) & ~F.col("skipped")).select("word", "doc_id", F.col("n").alias("tf"))
    return summed.where(F.col("present") > 0).select("doc_id", F.col("n").alias("n_words"))


def run_corpus_stream(
    spark: SparkSession,
    lines_dir: str,
    events_dir: str,
    root: str,
    skip: DataFrame | None = None,
    files_per_batch: int | None = None,
    threshold: int = 4000,
    compact_every: int = COMPACT_EVERY,
    words_only: bool = False,
) -> TableStore:
    """Process every change now in the feeds (``availableNow``), resuming from saved progress.

    ``root`` holds the query checkpoint and the maintained tables; running again
    with the same ``root`` after more files land continues where it stopped.
    With ``words_only``, which must then stay the same, there are only word counts and stop words, in less time.
    """
    maintainer = CorpusMaintainer(spark, root, skip, threshold=threshold, compact_every=compact_every, words_only=words_only)
    run_available(change_stream(spark, lines_dir, events_dir, files_per_batch), maintainer, root)
    return TableStore(spark, root, compact_every)


def published(store: TableStore, name: str) -> DataFrame:
    """The latest committed state of a maintained table or of the ranked stop words."""
    last = store.last_committed()
    if name == "stop_words":
        return rank_stop_words(store.read_slice(name, last, WORD_COUNTS))
    return maintained(store, name, last)


def change_batch(lines: DataFrame, events: DataFrame) -> DataFrame:
    """One batch of changes in the stream's shape: readable lines and deletion events."""
    line_rows = lines.where(is_readable_path("path")).select(
        F.lit("line").alias("kind"), "path", "modified_at", "offset", "text"
    )
    deletion_rows = events.where(F.col("action") == "deleted").select(
        F.lit("event").alias("kind"), "path", F.col("seen_at").alias("modified_at")
    )
    return line_rows.unionByName(deletion_rows, allowMissingColumns=True)


def apply_changes(
    spark: SparkSession,
    root: str,
    lines: DataFrame,
    events: DataFrame,
    batch_id: int,
    skip: DataFrame | None = None,
    compact_every: int = COMPACT_EVERY,
    threshold: int = 4000,
) -> TableStore:
    """Apply one batch of file versions and deletions to the tables stored under ``root``.

    Lines already applied by an earlier batch, and batches applied before, change nothing.
    """
    maintainer = CorpusMaintainer(
        spark, root, skip, dedupe_stored=True, threshold=threshold, compact_every=compact_every
    )
    maintainer(change_batch(lines, events), batch_id)
    return TableStore(spark, root, compact_every)
