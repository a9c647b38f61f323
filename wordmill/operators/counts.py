"""Counting words: corpus totals, stop words, per-document counts.

Every count is a hash aggregate with a partial (map-side) step, so a word as
common as 'the' leaves each task as one row, whatever the corpus size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.operators.numbering import dense_number, log_count_bucket

DEFAULT_THRESHOLD = 4000
DEFAULT_TOP_K = 10


def word_count(toks: DataFrame) -> DataFrame:
    """(word, freq): occurrences of each word over all documents together."""
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("freq"))


def stop_words(counts: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Words whose count is strictly above ``threshold``."""
    return counts.where(F.col("freq") > F.lit(threshold)).select("word", "freq")


def rank_stop_words(stop: DataFrame) -> DataFrame:
    """(rank, word, freq): rank 1 is the highest count, ties by word in code-point order.

    Ranks are dense and unique. Numbering is bucketed by count range, so the
    list is never gathered into a single task.
    """
    ranked = dense_number(
        stop, [F.desc("freq"), F.asc("word")], log_count_bucket("freq"), "rank", start=1, bounded=True
    )
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", "freq")


def top_k_stop_words(stop: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The first ``k`` rows of the ranked list; fewer when fewer words pass.

    ``orderBy().limit()`` plans as a per-task top-k merged once, so only k
    rows per task move.
    """
    top = stop.orderBy(F.desc("freq"), F.asc("word")).limit(k)
    w = Window.orderBy(F.desc("freq"), F.asc("word"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "freq")


def term_frequency(toks: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(word, doc_id, tf): occurrences of each word in each document, at least 1."""
    return toks.groupBy("word", id_col).agg(F.count(F.lit(1)).alias("tf"))


def document_frequency(toks: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(word, df, cf): documents holding the word, and its total occurrences.

    Aggregates to (word, doc) first, so each document counts once per word.
    """
    tf = term_frequency(toks, id_col)
    return tf.groupBy("word").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").cast("long").alias("cf")
    )


def document_word_count(toks: DataFrame, doc: str | None, id_col: str = "doc_id") -> DataFrame:
    """Exactly one row (doc_id, n_words): tokens of the named document; 0 if unknown or null.

    The document filter is pushed through the plan to the scan.
    """
    n = toks.where(F.col(id_col) == F.lit(doc)).agg(F.count(F.lit(1)).alias("n_words"))
    return n.select(F.lit(doc).cast("string").alias(id_col), F.col("n_words").cast("long"))


def document_word_counts(corpus: DataFrame, toks: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(doc_id, n_words) for every document of the corpus, 0 for those without tokens."""
    docs = corpus.select(id_col).distinct()
    counts = toks.groupBy(id_col).agg(F.count(F.lit(1)).alias("n_words"))
    return docs.join(counts, id_col, "left").select(
        id_col, F.coalesce(F.col("n_words"), F.lit(0)).cast("long").alias("n_words")
    )


def top_words_per_document(tf: DataFrame, k: int = 5, id_col: str = "doc_id") -> DataFrame:
    """(doc_id, rank, word, tf): each document's ``k`` most frequent words.

    Ties go to the word first in code-point order. The window is partitioned
    by document over the (word, doc) table, which holds one row per distinct
    word of a document, not per occurrence.
    """
    w = Window.partitionBy(id_col).orderBy(F.desc("tf"), F.asc("word"))
    ranked = tf.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(id_col, "rank", "word", "tf")
