"""Keeping ids and indexes current without rebuilding them from the whole corpus.

- Stable term ids: a stored (word, term_id, first_day) table that only grows;
  each run numbers the words first seen in the new data after the largest id.
- Incremental frequency index: after file changes, only the changed
  documents' term frequencies and the words they touch are recomputed; the
  index is then renumbered densely with the bucketed numbering.
- Vocabulary growth and point-in-time answers for document word counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.functions.text import is_readable_path, utc_day, utc_instant
from wordmill.operators import counts as C
from wordmill.operators import index as IX
from wordmill.operators.numbering import dense_number, in_ranges
from wordmill.operators.tokens import remove_stop_words, tokens
from wordmill.sources.corpus import current_corpus


def first_days(lines: DataFrame) -> DataFrame:
    """(word, first_day): the earliest UTC day of modification among the word's lines; copies of lines change nothing."""
    dated = lines.where(is_readable_path("path")).select(
        F.col("path").alias("doc_id"), utc_day("modified_at").alias("day"), "text"
    )
    return tokens(dated, keep=("day",)).groupBy("word").agg(F.min("day").alias("first_day"))


def extend_term_ids(existing: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """Add ids for candidate words not yet numbered; existing ids never change.

    New words are numbered after the largest existing id (from 0 for an empty
    table) in (first_day, word) order. Returns the whole (word, term_id, first_day) table.
    """
    if existing is None:
        new, start = candidates, 0
    else:
        new = candidates.join(existing.select("word"), "word", "left_anti")
        top = existing.agg(F.max("term_id")).first()[0]
        start = 0 if top is None else int(top) + 1
    order = [F.asc("first_day"), F.asc("word")]
    numbered = dense_number(in_ranges(new, order), order, F.col("part"), "term_id", start=start, bounded=True)
    added = numbered.select("word", "term_id", "first_day")
    return added if existing is None else existing.select("word", "term_id", "first_day").unionByName(added)


def lines_between(lines: DataFrame, after: str | None, upto: str | None) -> DataFrame:
    """Lines modified in [after, upto); None leaves a side open."""
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col("modified_at") >= utc_instant(after))
    if upto is not None:
        cond = cond & (F.col("modified_at") < utc_instant(upto))
    return lines.where(cond)


def vocabulary_growth(lines: DataFrame) -> DataFrame:
    """(day, new_words, total_words) for every day with a readable line.

    One row per day, so the running total is a window over a calendar-sized table.
    """
    readable = lines.where(is_readable_path("path"))
    days = readable.select(utc_day("modified_at").alias("day")).distinct()
    new = first_days(lines).groupBy(F.col("first_day").alias("day")).agg(F.count(F.lit(1)).alias("new_words"))
    per_day = days.join(new, "day", "left").select("day", F.coalesce("new_words", F.lit(0)).cast("long").alias("new_words"))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("total_words", F.sum("new_words").over(upto).cast("long"))


def changed_paths(lines: DataFrame, events: DataFrame, since: dt.datetime | str) -> DataFrame:
    """(path): readable paths with a version modified, or a deletion seen, after ``since``."""
    t = utc_instant(since)
    versions = lines.where(is_readable_path("path") & (F.col("modified_at") > t)).select("path")
    deletions = events.where((F.col("action") == "deleted") & (F.col("seen_at") > t)).select("path")
    return versions.unionByName(deletions).distinct()


def update_term_frequency(
    tf_before: DataFrame, lines: DataFrame, events: DataFrame, changed: DataFrame, skip: DataFrame | None
) -> DataFrame:
    """The term-frequency table after the changes: changed documents recomputed, others kept."""
    docs = changed.select(F.col("path").alias("doc_id"))
    corpus_now = current_corpus(lines.join(changed, "path", "left_semi"), events)
    fresh = C.term_frequency(remove_stop_words(tokens(corpus_now), skip))
    return tf_before.join(docs, "doc_id", "left_anti").unionByName(fresh.select("word", "doc_id", "tf"))


def update_frequency_index(index_before: DataFrame, tf_before: DataFrame, tf_after: DataFrame, changed: DataFrame) -> DataFrame:
    """(word, postings) after the changes; only words of changed documents are regrouped."""
    docs = changed.select(F.col("path").alias("doc_id"))
    touched = (
        tf_before.join(docs, "doc_id", "left_semi").select("word")
        .unionByName(tf_after.join(docs, "doc_id", "left_semi").select("word"))
        .distinct()
    )
    regrouped = IX.frequency_index(tf_after.join(touched, "word", "left_semi"))
    return index_before.join(touched, "word", "left_anti").unionByName(regrouped)


def line_versions(unique: DataFrame, skip: DataFrame | None) -> DataFrame:
    """(path, modified_at, n_words) of the file versions that these lines, each given once, belong to."""
    versions = unique.select("path", "modified_at").distinct()
    toks = tokens(unique.select(F.col("path").alias("doc_id"), "modified_at", "text"), keep=("modified_at",))
    counts = remove_stop_words(toks, skip).groupBy(F.col("doc_id").alias("path"), "modified_at").agg(
        F.count(F.lit(1)).alias("n_words")
    )
    return versions.join(counts, ["path", "modified_at"], "left").select(
        "path", "modified_at", F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words")
    )


def answer_as_of(requests: DataFrame, versions: DataFrame, deletions: DataFrame) -> DataFrame:
    """(request_id, doc_name, n_words): each request against the corpus as it stood at its time.

    ``deletions`` holds (path, seen_at). An as-of join without pairing rows:
    versions, deletions and the distinct questions (a name and a time) are put
    on one timeline per path, and a window carries the latest version and the
    latest deletion forward to each question. Requests without a name, or with
    a name that no file ever had, are answered with 0 outside the timeline.
    """
    asked = requests.where(F.col("doc_name").isNotNull()).select(F.col("doc_name").alias("path"), F.col("requested_at").alias("t"))
    asked = asked.distinct().join(versions.select("path").distinct(), "path", "left_semi")
    timeline = (
        versions.select(
            "path", F.col("modified_at").alias("t"), F.lit(0).alias("kind"),
            F.struct("modified_at", "n_words").alias("version"),
        )
        .unionByName(
            deletions.select("path", F.col("seen_at").alias("t"), F.lit(1).alias("kind"), F.col("seen_at").alias("deleted_at")),
            allowMissingColumns=True,
        )
        .unionByName(asked.select("path", "t", F.lit(2).alias("kind")), allowMissingColumns=True)
    )
    before = Window.partitionBy("path").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    carried = timeline.select(
        F.col("path").alias("doc_name"), F.col("t").alias("requested_at"), "kind",
        F.last("version", ignorenulls=True).over(before).alias("v"),
        F.last("deleted_at", ignorenulls=True).over(before).alias("d"),
    ).where("kind = 2")
    alive = F.col("v").isNotNull() & (F.col("d").isNull() | (F.col("d") <= F.col("v.modified_at")))
    answers = carried.where(alive).select("doc_name", "requested_at", F.col("v.n_words").alias("n_words"))
    answered = requests.join(answers, ["doc_name", "requested_at"], "left")
    return answered.select("request_id", "doc_name", F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"))


def update_word_counts(counts: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """(word, freq) after an update: without the words of ``before``, with those of ``after``.

    Both hold the tokens of the changed documents only. Words that no longer occur are left out.
    """
    changes = C.word_count(before).withColumn("freq", -F.col("freq")).unionByName(C.word_count(after))
    merged = counts.select("word", "freq").unionByName(changes.select("word", "freq"))
    return merged.groupBy("word").agg(F.sum("freq").alias("freq")).where("freq > 0")
