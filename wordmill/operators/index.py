"""Inverted indexes built from per-document term frequencies.

Both indexes start from (word, doc_id, tf), whose partial aggregation turns a
word's occurrences in one task into one row per document. The frequency index
gathers those (doc_id, tf) pairs; the occurrence index repeats each document
tf times only in the final projection, so the repeats never cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.operators.numbering import dense_number, word_bucket


def frequency_index(tf: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(word, postings): each document holding the word once, with its count, by doc_id."""
    return tf.groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct(F.col(id_col).alias("doc_id"), F.col("tf").cast("long").alias("tf"))))
        .alias("postings")
    )


def expand_postings(postings: str = "postings") -> F.Column:
    """The document of every occurrence: each posting's doc_id repeated tf times, in order."""
    return F.flatten(F.transform(F.col(postings), lambda p: F.array_repeat(p["doc_id"], p["tf"].cast("int"))))


def inverted_index(tf: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(word, docs): one doc_id per occurrence, sorted by doc_id, repeats kept."""
    return frequency_index(tf, id_col).select("word", expand_postings().alias("docs"))


def number_terms(words: DataFrame, start: int = 1, unique: bool = False) -> DataFrame:
    """(term_id, word): distinct words numbered start, start + 1, ... in code-point order.

    Numbered per three-character prefix, with the prefixes' running sizes as
    offsets, so no task holds the whole vocabulary. ``unique`` states that
    each word is already on one row, which saves the de-duplicating shuffle.
    """
    vocab = words.select("word") if unique else words.select("word").distinct()
    numbered = dense_number(vocab, [F.asc("word")], word_bucket("word"), "term_id", start=start, bounded=True)
    return numbered.select("term_id", "word")


def numbered_index(index: DataFrame, start: int) -> DataFrame:
    """Put term ids in front of an index keyed by word (one row per word)."""
    ids = number_terms(index.select("word"), start, unique=True)
    return ids.join(index, "word").select("term_id", "word", *[c for c in index.columns if c != "word"])
