"""Per-document and whole-corpus reports: profiles, coverage, rejected runs, line quality.

Per-document figures come from one aggregation keyed by document over the
line rows, with tokens exploded in place (``posexplode_outer`` keeps lines
without tokens), so documents without tokens need no extra join. Partial
aggregation keeps a huge document from becoming one huge task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions.text import is_ascii_token, word_runs
from wordmill.operators.joins import join_small
from wordmill.operators.tokens import flag_skipped

DEFAULT_THRESHOLDS = (100, 400, 1000, 4000, 10000, 40000)
LONG_LINE = 10000


def line_tokens(corpus: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, pos, word): every token, plus one row with null pos and word per line without tokens."""
    runs = F.filter(word_runs(text_col), lambda r: is_ascii_token(r))
    return corpus.select(id_col, F.posexplode_outer(runs).alias("pos", "word"))


def document_stats(
    corpus: DataFrame, skip: DataFrame | None, distinct: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_lines, n_tokens, n_distinct, n_skipped) for every document of the corpus."""
    toks = flag_skipped(line_tokens(corpus, id_col, text_col), skip)
    aggs = [
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).cast("long").alias("n_lines"),
        F.count("word").cast("long").alias("n_tokens"),
        F.count(F.when(F.col("skipped") & F.col("word").isNotNull(), 1)).cast("long").alias("n_skipped"),
    ]
    if distinct:
        aggs.append(F.countDistinct("word").cast("long").alias("n_distinct"))
    return toks.groupBy(id_col).agg(*aggs)


def document_word_counts(corpus: DataFrame, skip: DataFrame | None) -> DataFrame:
    """(doc_id, n_words): tokens left after the skip list in every document, 0 included."""
    s = document_stats(corpus, skip, distinct=False)
    return s.select("doc_id", (F.col("n_tokens") - F.col("n_skipped")).alias("n_words"))


def corpus_profile(corpus: DataFrame, skip: DataFrame | None) -> DataFrame:
    """(doc_id, n_lines, n_tokens, n_distinct, n_after_skip) per document."""
    s = document_stats(corpus, skip)
    return s.select(
        "doc_id", "n_lines", "n_tokens", "n_distinct", (F.col("n_tokens") - F.col("n_skipped")).alias("n_after_skip")
    )


def stop_word_coverage(corpus: DataFrame, skip: DataFrame | None) -> DataFrame:
    """(doc_id, n_tokens, n_skipped, share): how much of each document the skip list removes."""
    s = document_stats(corpus, skip, distinct=False)
    share = F.when(F.col("n_tokens") > 0, F.col("n_skipped") / F.col("n_tokens"))
    return s.select("doc_id", "n_tokens", "n_skipped", share.cast("double").alias("share"))


def tokenless_documents(corpus: DataFrame) -> DataFrame:
    """(doc_id, n_lines) of documents that yield no token."""
    s = document_stats(corpus, None, distinct=False)
    return s.where(F.col("n_tokens") == 0).select("doc_id", "n_lines")


def corpus_totals(corpus: DataFrame, tf: DataFrame) -> DataFrame:
    """One row: documents, lines, tokens, distinct words, (word, doc) pairs, top word.

    Two single-row aggregates (over lines, and over the per-word totals of the
    term-frequency table) joined on a constant key.
    """
    lines = corpus.agg(
        F.countDistinct("doc_id").cast("long").alias("n_documents"), F.count(F.lit(1)).cast("long").alias("n_lines")
    )
    per_word = tf.groupBy("word").agg(F.sum("tf").alias("freq"), F.count(F.lit(1)).alias("n_docs"))
    words = per_word.agg(
        F.coalesce(F.sum("freq"), F.lit(0)).cast("long").alias("n_tokens"),
        F.count(F.lit(1)).cast("long").alias("n_words"),
        F.coalesce(F.sum("n_docs"), F.lit(0)).cast("long").alias("n_pairs"),
        F.min_by("word", F.struct(-F.col("freq"), F.col("word"))).alias("top_word"),
        F.max("freq").cast("long").alias("top_freq"),
    )
    one = F.lit(1).alias("_one")
    return lines.select("*", one).join(words.select("*", one), "_one").drop("_one")


def skip_list_hits(toks: DataFrame, entries: DataFrame) -> DataFrame:
    """(entry, hits): tokens equal to each skip entry; entries that never match give 0.

    Tokens are first cut to the listed words by a semi join, so only the
    entries' counts are aggregated and shuffled.
    """
    listed = entries.select(F.col("entry").alias("word")).distinct()
    matched = join_small(toks.select("word"), listed, ["word"], "left_semi")
    hits = matched.groupBy("word").agg(F.count(F.lit(1)).alias("hits"))
    return (
        entries.join(hits, entries["entry"] == hits["word"], "left")
        .select("entry", F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("hits"))
    )


def threshold_sweep(counts: DataFrame, thresholds: Sequence[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """(threshold, n_words, n_tokens, share) for each candidate stop-word threshold.

    One pass over the word counts with a conditional aggregate per threshold.
    """
    total = F.sum("freq")
    aggs = [total.alias("_total")]
    for i, t in enumerate(thresholds):
        above = F.col("freq") > F.lit(t)
        aggs.append(F.count(F.when(above, 1)).alias(f"_n{i}"))
        aggs.append(F.coalesce(F.sum(F.when(above, F.col("freq"))), F.lit(0)).alias(f"_s{i}"))
    one = counts.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(t).cast("long").alias("threshold"),
                F.col(f"_n{i}").cast("long").alias("n_words"),
                F.col(f"_s{i}").cast("long").alias("n_tokens"),
                F.when(F.col("_total") > 0, F.col(f"_s{i}") / F.col("_total")).cast("double").alias("share"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    return one.select(F.inline(rows))


def rejected_word_runs(pieces: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(piece, occurrences, n_documents) of the word runs the ASCII rule drops."""
    rejected = pieces.where(~is_ascii_token("piece"))
    per_doc = rejected.groupBy("piece", id_col).agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("piece").agg(
        F.sum("n").cast("long").alias("occurrences"), F.count(F.lit(1)).cast("long").alias("n_documents")
    )


def line_quality_report(lines: DataFrame, long_line: int = LONG_LINE) -> DataFrame:
    """Per path: readability, rows, repeated rows, versions, and empty/blank/CR/long lines.

    Line flags are computed where the text is read; only (path, version,
    offset) keys and four booleans are shuffled to collapse copies.
    """
    from wordmill.functions.text import is_readable_path

    flagged = lines.select(
        "path",
        "modified_at",
        "offset",
        (F.col("text") == "").alias("empty"),
        ((F.col("text") != "") & F.col("text").rlike("^[ \t]+\\z")).alias("blank"),
        F.col("text").endswith("\r").alias("cr"),
        (F.char_length("text") > F.lit(long_line)).alias("long"),
    )
    distinct_rows = flagged.groupBy("path", "modified_at", "offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("empty").alias("empty"),
        F.max("blank").alias("blank"),
        F.max("cr").alias("cr"),
        F.max("long").alias("long"),
    )

    def n(flag: str):
        return F.count(F.when(F.col(flag), 1)).cast("long").alias(f"n_{flag}")

    per_path = distinct_rows.groupBy("path").agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("_distinct"),
        F.countDistinct("modified_at").cast("long").alias("n_versions"),
        n("empty"),
        n("blank"),
        n("cr"),
        n("long"),
    )
    return per_path.select(
        "path",
        is_readable_path("path").alias("readable"),
        "n_rows",
        (F.col("n_rows") - F.col("_distinct")).alias("n_repeated"),
        "n_versions",
        "n_empty",
        "n_blank",
        "n_cr",
        "n_long",
    )


def stop_words_by_language(tf: DataFrame, files: DataFrame, threshold: int = 4000) -> DataFrame:
    """(lang, word, freq) above the threshold within each language; unknown language is null.

    The language table has one row per file; it is joined to the (word, doc)
    table, already aggregated, not to individual tokens.
    """
    langs = files.select(F.col("path").alias("doc_id"), "lang")
    tagged = join_small(tf, langs, ["doc_id"], "left", salt=F.col("word"))
    per_lang = tagged.groupBy("lang", "word").agg(F.sum("tf").cast("long").alias("freq"))
    return per_lang.where(F.col("freq") > F.lit(threshold))


def late_file_report(events: DataFrame, lateness_seconds: int = 24 * 3600) -> DataFrame:
    """Changes noticed more than ``lateness_seconds`` after they happened, with the delay."""
    unique = events.dropDuplicates(["event_id"])
    delay_us = F.unix_micros("seen_at") - F.unix_micros("modified_at")
    late = unique.where(
        F.col("action").isin("added", "modified")
        & F.col("modified_at").isNotNull()
        & (delay_us > F.lit(lateness_seconds * 1_000_000))
    )
    return late.select(
        "event_id", "path", "action", "modified_at", "seen_at", F.floor(delay_us / 1_000_000).cast("long").alias("delay_seconds")
    )


def requested_word_counts(requests: DataFrame, doc_counts: DataFrame) -> DataFrame:
    """(request_id, doc_name, n_words): each request answered from the per-document counts."""
    # Both sides are per-document or per-request tables; the counts come from the
    # whole corpus plan, so adaptive execution decides on a broadcast at run time.
    counts = doc_counts.select(F.col("doc_id").alias("doc_name"), "n_words")
    answered = requests.select("request_id", "doc_name").join(counts, "doc_name", "left")
    return answered.select("request_id", "doc_name", F.coalesce(F.col("n_words"), F.lit(0)).cast("long").alias("n_words"))


def stop_list_drift(counts: DataFrame, entries: DataFrame, threshold: int = 4000) -> DataFrame:
    """(word, in_list, freq, status): how a saved skip list compares with today's stop words.

    status is 'kept' for a listed word still above the threshold, 'stale' for a
    listed word now at or below it, and 'missing' for a stop word the list
    lacks. The counts are already partitioned by word, so the full join with
    the list shuffles only the list, and the counts are computed once.
    """
    listed = entries.select(F.col("entry").alias("word")).distinct().withColumn("in_list", F.lit(True))
    joined = counts.join(listed, "word", "full").where(
        F.col("in_list").isNotNull() | (F.col("freq") > F.lit(threshold))
    )
    in_list = F.coalesce(F.col("in_list"), F.lit(False))
    freq = F.coalesce(F.col("freq"), F.lit(0)).cast("long")
    status = F.when(in_list & (freq > F.lit(threshold)), "kept").when(in_list, "stale").otherwise("missing")
    return joined.select("word", in_list.alias("in_list"), freq.alias("freq"), status.alias("status"))
