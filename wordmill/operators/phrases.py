"""Phrases: words that follow each other in a document, also across the ends of its lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.functions.text import is_ascii_token, word_runs
from wordmill.operators.joins import join_small
from wordmill.plans.jobs import saved
from wordmill.session import fresh_folder

# Lines of a document are put in order in stretches of so many bytes, so that no task gets a whole huge document.
STRETCH_BYTES = 1 << 20
# Words of a stand-in phrase.
LONGEST = 4


def lines_with_following(corpus: DataFrame, ahead: int) -> DataFrame:
    """(doc_id, offset, n, runs): the ``n`` word runs of each line that has any, and up to ``ahead`` runs that follow it."""
    lines = corpus.select("doc_id", "offset", word_runs("text").alias("own")).where(F.size("own") > 0)
    lines = lines.withColumn("stretch", F.floor(F.col("offset") / STRETCH_BYTES)).withColumn("first", F.slice("own", 1, ahead))
    # Every line here has a run, so the next lines' first runs are enough.
    in_order = Window.partitionBy("doc_id", "stretch").orderBy("offset")
    place = F.row_number().over(in_order)
    heads = lines.select("doc_id", "stretch", "offset", "first", place.alias("place")).where(F.col("place") <= ahead)
    heads = heads.groupBy("doc_id", "stretch").agg(F.sort_array(F.collect_list(F.struct("offset", "first"))).alias("heads"))
    next_stretches = Window.partitionBy("doc_id").orderBy("stretch").rowsBetween(1, ahead)
    beyond = F.slice(F.flatten(F.flatten(F.collect_list("heads.first").over(next_stretches))), 1, ahead)
    beyond = heads.select("doc_id", "stretch", beyond.alias("beyond")).where(F.size("beyond") > 0)
    inside = F.flatten(F.collect_list("first").over(in_order.rowsBetween(1, ahead)))
    joined = lines.withColumn("inside", inside).join(beyond, ["doc_id", "stretch"], "left")
    following = F.slice(F.concat("inside", F.coalesce("beyond", F.array().cast("array<string>"))), 1, ahead)
    return joined.select("doc_id", "offset", F.size("own").alias("n"), F.concat("own", following).alias("runs"))


def opening_phrases(lines: DataFrame) -> DataFrame:
    """(phrase): per document the first ``LONGEST`` words in a row that are all tokens, and their first two, three and so on."""
    starts = F.sequence(F.lit(1), F.least(F.col("n"), F.size("runs") - LONGEST + 1))
    whole = F.filter(starts, lambda i: F.forall(F.slice("runs", i, LONGEST), is_ascii_token))
    found = lines.where(F.size("runs") >= LONGEST).select("doc_id", "offset", F.slice("runs", F.get(whole, F.lit(0)), LONGEST).alias("words")).where("words is not null")
    first = found.groupBy("doc_id").agg(F.min_by("words", "offset").alias("words"))
    phrases = F.array(*[F.array_join(F.slice("words", 1, n), " ") for n in range(2, LONGEST + 1)])
    return first.select(F.explode(phrases).alias("phrase")).distinct()


def phrase_search(lines: DataFrame, phrases: DataFrame) -> DataFrame:
    """(phrase, doc_id, n_hits, first_offset): the documents that hold a phrase, how often, and the line of the first place.

    A phrase is some lower-case words joined by single spaces; ``lines`` come
    from ``lines_with_following`` with at least as many runs ahead as the
    longest phrase has words, less one. Every run starts one stretch per phrase
    length asked for, and stretches meet phrases in an equality join, so a
    phrase of common words costs no more than others.
    """
    phrases = phrases.select("phrase").distinct()
    lengths = [r[0] for r in phrases.select(F.size(F.split("phrase", " "))).distinct().collect()]
    found = None
    for n in sorted(lengths) or [1]:
        starts = F.sequence(F.lit(1), F.least(F.col("n"), F.size("runs") - n + 1))
        stretches = F.transform(starts, lambda i: F.array_join(F.slice("runs", i, n), " "))
        here = lines.where(F.size("runs") >= n).select("doc_id", "offset", F.explode(stretches).alias("phrase"))
        asked = phrases.where(F.size(F.split("phrase", " ")) == n)
        here = join_small(here, asked, ["phrase"], "left_semi", salt=F.struct("doc_id", "offset"))
        found = here if found is None else found.union(here)
    return found.groupBy("phrase", "doc_id").agg(F.count(F.lit(1)).alias("n_hits"), F.min("offset").alias("first_offset"))


def search_opening_phrases(corpus: DataFrame) -> DataFrame:
    """``phrase_search`` for the opening phrases of all documents."""
    spark = corpus.sparkSession
    lines = saved(spark, lines_with_following(corpus, LONGEST - 1), fresh_folder(spark, "lines-in-order"))
    phrases = saved(spark, opening_phrases(lines), fresh_folder(spark, "phrases"))
    return phrase_search(lines, phrases)
