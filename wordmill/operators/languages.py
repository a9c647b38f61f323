"""Languages of documents, learnt from those whose language is known, by naive Bayes over their words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.plans.jobs import saved
from wordmill.session import fresh_folder

# Occurrences that every word is taken to have in every language besides those seen.
SMOOTHING = 0.1


def detect_languages(words: DataFrame, documents: DataFrame) -> DataFrame:
    """(doc_id, lang) for every document whose ``lang`` is null: the language that makes its words most probable.

    ``words`` holds (doc_id, word), one row per occurrence, and ``documents``
    (doc_id, lang). A document without words, or with none to learn from, keeps null.
    """
    spark = words.sparkSession
    counts = words.groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("n"))
    counts = saved(spark, counts.join(documents, "doc_id"), fresh_folder(spark, "language-words"))
    known = counts.where("lang is not null").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    known = saved(spark, known, fresh_folder(spark, "known-words"))
    size = known.select("word").distinct().count()
    sizes = known.groupBy("lang").agg((F.sum("n") + SMOOTHING * size).alias("total"))
    # A word adds what it has more than an unseen one; unseen ones weigh the same for all words of a language.
    weights = known.select("lang", "word", F.log((F.col("n") + SMOOTHING) / SMOOTHING).alias("weight"))
    asked = counts.where("lang is null").drop("lang")
    seen = asked.join(weights, "word").groupBy("doc_id", "lang").agg(F.sum(F.col("n") * F.col("weight")).alias("seen"))
    # One row per language, joined to one row per document.
    lengths = asked.groupBy("doc_id").agg(F.sum("n").alias("length")).crossJoin(F.broadcast(sizes))
    score = F.coalesce("seen", F.lit(0.0)) + F.col("length") * F.log(SMOOTHING / F.col("total"))
    best = lengths.join(seen, ["doc_id", "lang"], "left").groupBy("doc_id").agg(F.max(F.struct(score.alias("score"), "lang")).alias("best"))
    return documents.where("lang is null").select("doc_id").distinct().join(best, "doc_id", "left").select("doc_id", F.col("best.lang").alias("lang"))
