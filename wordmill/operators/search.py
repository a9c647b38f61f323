"""Questions about which words stand together: collocations, and searches for documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions.text import is_ascii_token, word_runs
from wordmill.operators.counts import term_frequency
from wordmill.operators.joins import join_small
from wordmill.operators.tokens import remove_stop_words, tokens
from wordmill.plans.jobs import saved
from wordmill.session import fresh_folder


def word_pairs(corpus: DataFrame, skip: DataFrame | None, text_col: str = "text") -> DataFrame:
    """(first_word, second_word): every two neighbouring word runs of a line that are both tokens outside the skip list.

    A run that is dropped still separates its neighbours.
    """
    runs = corpus.select(word_runs(text_col).alias("runs")).where(F.size("runs") > 1)
    following = F.slice("runs", F.lit(2), F.size("runs") - 1)
    pairs = F.zip_with("runs", following, lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")))
    whole = F.filter(pairs, lambda p: p["second_word"].isNotNull() & is_ascii_token(p["first_word"]) & is_ascii_token(p["second_word"]))
    found = runs.select(F.inline(whole))
    return remove_stop_words(remove_stop_words(found, skip, "first_word"), skip, "second_word")


def collocations(pairs: DataFrame) -> DataFrame:
    """(first_word, second_word, n_pairs, lift): how often two words are neighbours, and how much more often than by chance."""
    counts = pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n_pairs"))
    counts = saved(pairs.sparkSession, counts, fresh_folder(pairs.sparkSession, "word-pairs"))
    total = counts.agg(F.sum("n_pairs")).first()[0]
    first = counts.groupBy("first_word").agg(F.sum("n_pairs").cast("double").alias("a"))
    second = counts.groupBy("second_word").agg(F.sum("n_pairs").cast("double").alias("b"))
    joined = counts.join(first, "first_word").join(second, "second_word")
    lift = F.col("n_pairs") * F.lit(float(total or 0)) / (F.col("a") * F.col("b"))
    return joined.select("first_word", "second_word", "n_pairs", lift.alias("lift"))


def neighbouring_line_searches(lines: DataFrame) -> DataFrame:
    """(list_name, line_no, text): each line of a list joined with the next one by a space."""
    following = lines.select("list_name", (F.col("line_no") - 1).alias("line_no"), F.col("line").alias("following"))
    return lines.join(following, ["list_name", "line_no"]).select("list_name", "line_no", F.concat_ws(" ", "line", "following").alias("text"))


def search_documents(corpus: DataFrame, searches: DataFrame, skip: DataFrame | None) -> DataFrame:
    """(list_name, line_no, doc_id, n_hits, score): the documents that hold all words of a search.

    The score adds up each word's occurrences, weighted by the logarithm of how
    rare the word is among documents. A search without words finds nothing.
    """
    spark = corpus.sparkSession
    asked = remove_stop_words(tokens(searches, id_col="list_name", keep=("line_no",)), skip).distinct()
    asked = saved(spark, asked, fresh_folder(spark, "search-words"))
    # Only the words that somebody searches for are counted.
    wanted = join_small(tokens(corpus), asked.select("word").distinct(), ["word"], "left_semi", salt=F.col("offset"))
    tf = saved(spark, term_frequency(wanted), fresh_folder(spark, "search-tf"))
    n_documents = corpus.select("doc_id").distinct().count()
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    weighted = tf.join(df, "word").withColumn("weight", F.col("tf") * F.log(F.lit(float(n_documents)) / F.col("df")))
    n_words = asked.groupBy("list_name", "line_no").agg(F.count(F.lit(1)).alias("n_words"))
    hits = asked.join(weighted, "word").groupBy("list_name", "line_no", "doc_id").agg(
        F.count(F.lit(1)).alias("n_found"), F.sum("tf").alias("n_hits"), F.sum("weight").alias("score")
    )
    full = hits.join(n_words, ["list_name", "line_no"]).where("n_found = n_words")
    return full.select("list_name", "line_no", "doc_id", "n_hits", "score")
