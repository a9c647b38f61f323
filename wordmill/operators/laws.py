"""Fitting the corpus's rank-frequency (Zipf) and vocabulary-growth (Heaps) laws.

Both are ordinary least squares on logarithms, computed with Spark's
regression aggregates over points the cluster derives; no point list is
gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.operators.numbering import in_ranges, running_totals

# Ranks spelt out from one row.
STRETCH = 10_000


def ranks_of_counts(counts: DataFrame) -> DataFrame:
    """(rank, freq): one row per word, ranked by falling count.

    Which of the words with the same count comes first doesn't matter here, so
    no word is sorted: the number of words per count gives each count's ranks,
    which are spelt out in stretches of bounded length.
    """
    sizes = counts.groupBy("freq").agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct count: at most about the root of twice the number of tokens.
    upto = Window.orderBy(F.desc("freq")).rowsBetween(Window.unboundedPreceding, 0)
    last = sizes.withColumn("last", F.sum("n").over(upto)).withColumn("first", F.col("last") - F.col("n") + 1)
    starts = last.select("freq", "last", F.explode(F.sequence("first", "last", F.lit(STRETCH).cast("long"))).alias("start"))
    spread = starts.repartition("freq", "start")
    return spread.select(F.explode(F.sequence("start", F.least("last", F.col("start") + STRETCH - 1))).alias("rank"), "freq")


def zipf_fit(counts: DataFrame) -> DataFrame:
    """One row (s, a, n_words): ln(freq) = a - s ln(rank), ranks by falling count."""
    ranked = ranks_of_counts(counts)
    x, y = F.log(F.col("rank").cast("double")), F.log(F.col("freq").cast("double"))
    n = F.count(F.lit(1))
    slope = F.regr_slope(y, x)
    return ranked.agg(
        F.when(n >= 2, -slope).cast("double").alias("s"),
        F.when(n >= 2, F.regr_intercept(y, x)).cast("double").alias("a"),
        n.cast("long").alias("n_words"),
    )


def heaps_points(tf: DataFrame, docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(doc_id, n_total, v_total): tokens and distinct words after each document in doc_id order.

    A word counts toward the vocabulary from the first document (in doc_id
    order) holding it. Running sums are bucketed by the first two characters
    of the document id, so no single task holds every document.
    """
    tokens_per_doc = tf.groupBy(id_col).agg(F.sum("tf").alias("_n"))
    first_doc = tf.groupBy("word").agg(F.min(id_col).alias(id_col))
    new_per_doc = first_doc.groupBy(id_col).agg(F.count(F.lit(1)).alias("_v"))
    per_doc = (
        docs.select(id_col).distinct()
        .join(tokens_per_doc, id_col, "left")
        .join(new_per_doc, id_col, "left")
        .fillna(0, ["_n", "_v"])
    )
    order = [F.asc(id_col)]
    totals = running_totals(in_ranges(per_doc, order), order, F.col("part"), ["_n", "_v"], bounded=True)
    return totals.select(id_col, F.col("_n").alias("n_total"), F.col("_v").alias("v_total"))


def heaps_fit(points: DataFrame) -> DataFrame:
    """One row (b, k, n_points): ln V = ln k + b ln N over points with N > 0."""
    p = points.where(F.col("n_total") > 0)
    x, y = F.log(F.col("n_total").cast("double")), F.log(F.col("v_total").cast("double"))
    enough = F.countDistinct("n_total") >= 2
    return p.agg(
        F.when(enough, F.regr_slope(y, x)).cast("double").alias("b"),
        F.when(enough, F.exp(F.regr_intercept(y, x))).cast("double").alias("k"),
        F.count(F.lit(1)).cast("long").alias("n_points"),
    )
