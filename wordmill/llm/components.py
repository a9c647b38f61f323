"""Connected components of a table of links, by alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.saving import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b): the smallest id that can be reached.

    Ids without a link to another id have no row. In turns every id hands its
    larger neighbours, then its smaller ones, to its smallest neighbour, until
    only links to the smallest id of each component are left.
    """
    pair = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    stars = saved(links.where("a <> b").select(*pair).distinct(), "links")
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
        before = state
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        stars = saved(
            smaller.select("b", "least").union(least.select("a", "least")).toDF("a", "b").where("a <> b").distinct(), "links"
        )
