"""Documents meant by names that were typed with mistakes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.plans.jobs import saved
from wordmill.session import fresh_folder


def shortened(name: Column, mistakes: int) -> Column:
    """All strings that are left when up to ``mistakes`` characters of a name are deleted, as hashes."""

    def one_less(text: Column) -> Column:
        places = F.sequence(F.lit(1), F.length(text))
        cut = F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))
        return F.when(F.length(text) > 0, cut).otherwise(F.array().cast("array<string>"))

    found = last = F.array(name)
    for _ in range(mistakes):
        last = F.array_distinct(F.flatten(F.transform(last, one_less)))
        found = F.concat(found, last)
    return F.array_distinct(F.transform(found, lambda text: F.xxhash64(text)))


def sharing_a_key(typed: DataFrame, names: DataFrame, mistakes: int) -> DataFrame:
    """(doc_name, typed, doc_id, known): typed names and document names, also in lower case, that share a shortened form."""

    def keyed(rows: DataFrame, column: str, lower: str) -> DataFrame:
        return rows.select(column, F.lower(column).alias(lower)).select(column, lower, F.explode(shortened(F.col(lower), mistakes)).alias("key"))

    # A name has hundreds of keys, which the size of its table doesn't show, so neither side is broadcast.
    return keyed(typed, "doc_name", "typed").hint("merge").join(keyed(names, "doc_id", "known"), "key").drop("key").distinct()


def match_names(requests: DataFrame, documents: DataFrame, mistakes: int = 2) -> DataFrame:
    """(request_id, doc_name, doc_id, distance): the documents that each request's name means.

    A name that exists means that document alone. Otherwise those at the
    smallest edit distance are meant, case aside, if it is at most ``mistakes``.
    Two names so near share a string that deletions alone make of both, so only
    names that share one are compared.
    """
    spark = requests.sparkSession
    asked = requests.where("doc_name <> ''")
    names = documents.select("doc_id").distinct()
    exact = asked.select("doc_name").distinct().join(names, F.col("doc_name") == F.col("doc_id"), "left_semi")
    exact = saved(spark, exact, fresh_folder(spark, "exact-names"))
    typed = asked.select("doc_name").distinct().join(exact, "doc_name", "left_anti")

    near = sharing_a_key(typed, names, mistakes)
    near = near.withColumn("distance", F.levenshtein("typed", "known")).where(F.col("distance") <= mistakes)
    near = saved(spark, near.select("doc_name", "doc_id", "distance"), fresh_folder(spark, "near-names"))
    least = near.groupBy("doc_name").agg(F.min("distance").alias("distance"))
    meant = near.join(least, ["doc_name", "distance"], "left_semi")
    meant = meant.unionByName(exact.select("doc_name", F.col("doc_name").alias("doc_id"), F.lit(0).alias("distance")))
    return asked.join(meant, "doc_name").select("request_id", "doc_name", "doc_id", "distance")
