"""Estimates for quick looks at a large corpus: sketches, samples, heavy hitters.

- Distinct words: HyperLogLog++ (``approx_count_distinct``), one pass.
- Document frequency per word: a DataSketches HLL per word, compact for rare
  words and mergeable across runs.
- Document-length quantiles: ``percentile_approx`` with a rank error of 1e-4.
- Sampled counts: lines kept by a hash of (document, offset, seed), so the same
  seed keeps the same lines however the data is partitioned.
- Top k words: one frequent-items summary of bounded size per task, merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.operators.counts import word_count

# Words that the top-k summary tracks per rank, and the most that Spark's summary can hold.
TRACKED_PER_RANK = 10_000
MOST_TRACKED = 1_000_000


def approx_distinct_words(toks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: n_words_estimate, the estimated number of distinct words (0 without tokens)."""
    return toks.agg(F.approx_count_distinct("word", rsd).cast("double").alias("n_words_estimate"))


def approx_document_frequency(toks: DataFrame, lg_config_k: int = 14, id_col: str = "doc_id") -> DataFrame:
    """(word, df_estimate): estimated number of documents holding each word."""
    sketches = toks.groupBy("word").agg(F.hll_sketch_agg(F.col(id_col), lg_config_k).alias("_sketch"))
    return sketches.select("word", F.hll_sketch_estimate("_sketch").cast("double").alias("df_estimate"))


def approx_length_quantiles(
    lengths: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """(q, n_tokens): a document length at each probability, from (doc_id, n_tokens) rows."""
    probs = [float(p) for p in probabilities]
    quantiles = lengths.agg(F.percentile_approx("n_tokens", probs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("_v").alias("n_tokens"))
    return quantiles.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("n_tokens").cast("long"))


def sample_lines(corpus: DataFrame, fraction: float, seed: int, id_col: str = "doc_id") -> DataFrame:
    """Each line kept with probability ``fraction``, decided by a hash of (doc, offset, seed)."""
    unit = F.pmod(F.xxhash64(F.col(id_col), F.col("offset"), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return corpus.where(unit < F.lit(fraction))


def scaled_counts(sample_tokens: DataFrame, fraction: float) -> DataFrame:
    """(word, freq_estimate): counts in a sample divided by the sampling fraction."""
    return word_count(sample_tokens).select("word", (F.col("freq") / F.lit(fraction)).alias("freq_estimate"))


def approx_stop_words(toks: DataFrame, threshold: int = 4000) -> DataFrame:
    """(word, freq_estimate) for the words above ``threshold``.

    A partial count per task and one shuffle of (word, count) rows. A summary
    of bounded size could not separate words this close to the threshold in a
    large corpus, where the threshold is a tiny share of all tokens.
    """
    counts = word_count(toks)
    return counts.where(F.col("freq") > F.lit(threshold)).select("word", F.col("freq").cast("double").alias("freq_estimate"))


def approx_top_k_words(toks: DataFrame, k: int = 10) -> DataFrame:
    """(rank, word, freq_estimate) of the ``k`` most frequent words, from one mergeable summary per task.

    The summary tracks TRACKED_PER_RANK words for each rank asked for; rarer
    words are forgotten, so the long tail never leaves the tasks.
    """
    tracked = min(MOST_TRACKED, TRACKED_PER_RANK * k)
    top = toks.agg(F.expr(f"approx_top_k(word, {int(k)}, {tracked})").alias("top")).select(F.inline("top"))
    w = Window.orderBy(F.desc("count"), F.asc("item"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), F.col("item").alias("word"), F.col("count").cast("double").alias("freq_estimate"))
