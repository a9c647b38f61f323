"""The corpus as a folder's present state, rebuilt from its line feed and change feed.

``corpus_lines`` holds every line of every file version ever read, with copies
of re-delivered versions; ``file_events`` is the at-least-once change feed. The
corpus is, per readable file, the lines of its latest version, minus files
deleted after that version.

Plan shape: the latest version of each path, its deletion and whether it was
delivered more than once come from the key columns alone. This table, one row
per file, is saved and joined back to the lines, broadcast when its measured
size allows. Lines of versions delivered once go straight from the scan to the
tokenizer; only the others are shuffled to drop their copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.functions.text import is_readable_path, utc_instant
from wordmill.operators.joins import join_small
from wordmill.session import fresh_folder

CHANGE_ACTIONS = ("added", "modified")


def readable_lines(lines: DataFrame) -> DataFrame:
    """Lines of files a folder reader would read (not in subfolders, not hidden)."""
    return lines.where(is_readable_path("path"))


def _at_or_before(c: str, as_of: dt.datetime | str | None) -> Column:
    return F.lit(True) if as_of is None else (F.col(c) <= utc_instant(as_of))


def live_versions(lines: DataFrame, events: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """One row per readable path that exists: (path, modified_at of its latest version).

    With ``as_of``, versions modified and deletions seen after that instant are ignored.
    """
    latest = (
        readable_lines(lines)
        .where(_at_or_before("modified_at", as_of))
        .groupBy("path")
        .agg(F.max("modified_at").alias("modified_at"))
    )
    deletions = (
        events.where((F.col("action") == "deleted") & _at_or_before("seen_at", as_of))
        .groupBy("path")
        .agg(F.max("seen_at").alias("deleted_at"))
    )
    return (
        latest.join(deletions, "path", "left")
        .where(F.col("deleted_at").isNull() | (F.col("deleted_at") <= F.col("modified_at")))
        .select("path", "modified_at")
    )


def current_corpus(lines: DataFrame, events: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Lines of the readable documents in their latest version, each line once.

    Columns: doc_id (the path as given), offset, text (unchanged), modified_at.
    With ``as_of`` the folder is rebuilt as it stood at that instant.
    """
    candidates = readable_lines(lines).where(_at_or_before("modified_at", as_of))
    spark = lines.sparkSession
    version = ["path", "modified_at"]
    # Whether a version was delivered more than once shows in its keys alone.
    repeated = candidates.groupBy(*version, "offset").count().where("count > 1").select(*version).distinct()
    live = live_versions(lines, events, as_of).join(repeated.withColumn("copied", F.lit(True)), version, "left")
    folder = fresh_folder(spark, "live-versions")
    live.select(*version, F.coalesce("copied", F.lit(False)).alias("copied")).write.parquet(folder)
    live = spark.read.parquet(folder)

    def lines_of(versions: DataFrame) -> DataFrame:
        kept = join_small(candidates, versions.select(*version), version, "left_semi", salt=F.col("offset"))
        return kept.select(F.col("path").alias("doc_id"), "offset", "text", "modified_at")

    return lines_of(live.where("not copied")).union(lines_of(live.where("copied")).dropDuplicates(["doc_id", "offset"]))


def current_files(events: DataFrame) -> DataFrame:
    """Merge the change feed into one state row per path.

    Events are made unique by event_id. modified_at is the latest version among
    'added'/'modified' events, with that event's size and language; a path is
    deleted when a 'deleted' event was seen after that version (or at all, when
    it has no version). The result does not depend on event order or repeats.
    """
    unique = events.dropDuplicates(["event_id"])
    is_change = F.col("action").isin(*CHANGE_ACTIONS) & F.col("modified_at").isNotNull()
    version_key = F.when(is_change, F.struct("modified_at", "seen_at", "event_id"))
    state = unique.groupBy("path").agg(
        F.max(F.when(is_change, F.col("modified_at"))).alias("modified_at"),
        F.max_by(F.struct("size_bytes", "lang"), version_key).alias("_version"),
        F.max(F.when(F.col("action") == "deleted", F.col("seen_at"))).alias("_deleted_at"),
        F.max("seen_at").alias("last_seen_at"),
        F.count(F.lit(1)).alias("n_events"),
    )
    deleted = F.col("_deleted_at").isNotNull() & (
        F.col("modified_at").isNull() | (F.col("_deleted_at") > F.col("modified_at"))
    )
    return state.select(
        "path",
        "modified_at",
        F.col("_version.size_bytes").alias("size_bytes"),
        F.col("_version.lang").alias("lang"),
        deleted.alias("deleted"),
        "last_seen_at",
        F.col("n_events").cast("long").alias("n_events"),
    )


def delivery_check(lines: DataFrame, events: DataFrame) -> DataFrame:
    """(path, modified_at, size_bytes, read_bytes, status) per file version announced, delivered or both.

    ``status`` is 'unannounced' without an event, 'unknown' without a stated
    size, 'complete' if both sizes agree, 'missing' without lines, else
    'damaged'. Only the lines' keys and sizes are shuffled.
    """
    version = ["path", "modified_at"]
    announced = events.where(F.col("action").isin(*CHANGE_ACTIONS) & F.col("modified_at").isNotNull())
    announced = announced.groupBy(*version).agg(F.max("size_bytes").alias("size_bytes"), F.lit(True).alias("announced"))
    sizes = lines.select(*version, "offset", (F.octet_length("text") + 1).cast("long").alias("bytes"))
    read = sizes.groupBy(*version, "offset").agg(F.max("bytes").alias("bytes")).groupBy(*version).agg(F.sum("bytes").alias("bytes"))
    both = announced.join(read, version, "full").withColumn("read_bytes", F.coalesce("bytes", F.lit(0).cast("long")))
    status = (
        F.when(F.col("announced").isNull(), "unannounced")
        .when(F.col("size_bytes").isNull(), "unknown")
        .when(F.col("size_bytes") == F.col("read_bytes"), "complete")
        .when(F.col("bytes").isNull(), "missing")
        .otherwise("damaged")
    )
    return both.select(*version, "size_bytes", "read_bytes", status.alias("status"))
