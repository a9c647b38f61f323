"""Dense, ordered numbering without sending every row to one task.

``row_number().over(Window.orderBy(...))`` numbers rows in one task. Here the
rows are grouped into buckets by a key that never decreases along the order
(a word prefix, a count, a day), each bucket is numbered by its own window,
and the buckets' sizes, a table far smaller than the rows, give the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.session import fresh_folder

def _place(keyed: DataFrame, offsets: DataFrame, bounded: bool) -> DataFrame:
    """Attach each bucket's offset to its rows."""
    return keyed.join(F.broadcast(offsets) if bounded else offsets, "_bucket")


def dense_number(
    df: DataFrame,
    order: Sequence[Column],
    bucket: Column,
    id_col: str,
    start: int = 0,
    bounded: bool = False,
) -> DataFrame:
    """Add ``id_col``: start, start + 1, ... in ``order``, unique and gap-free.

    ``bucket`` must not decrease along ``order`` when compared ascending, and
    ``order`` must be a total order of the rows (ties would be numbered
    arbitrarily). The result does not depend on how the rows are partitioned.
    ``bounded`` states that the bucket keys come from a fixed, small key space,
    so the offsets table is broadcast. Otherwise it is joined by a shuffle on
    the bucket, the same partitioning the per-bucket window needs, so the
    rows are still shuffled only once and nothing is computed twice.
    """
    keyed = df.withColumn("_bucket", bucket)
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    placed = _place(keyed, offsets, bounded)
    within = Window.partitionBy("_bucket").orderBy(*order)
    numbered = placed.withColumn(
        id_col, (F.lit(start) + F.col("_offset") + F.row_number().over(within) - 1).cast("long")
    )
    return numbered.drop("_bucket", "_offset")


def word_bucket(word: str | Column, width: int = 3) -> Column:
    """The first ``width`` characters of a word: a key that follows word order.

    For tokens of a-z and 0-9 there are at most 36 + 36^2 + 36^3 such keys.
    """
    w = F.col(word) if isinstance(word, str) else word
    return F.substring(w, 1, width)


def log_count_bucket(count: str | Column, steps_per_doubling: int = 16) -> Column:
    """A key that does not decrease as a count falls: at most 64 * steps values.

    Used to number rows ordered by a count, highest first; each key covers a
    count range of about 4% at the default resolution.
    """
    c = F.col(count) if isinstance(count, str) else count
    return -F.floor(F.log2(F.greatest(c, F.lit(1))) * steps_per_doubling).cast("long")


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    bucket: Column,
    values: Sequence[str],
    bounded: bool = False,
) -> DataFrame:
    """Replace each column of ``values`` by its running total along ``order`` (inclusive).

    As ``dense_number``: each bucket is summed by its own window, and the
    bucket totals, a small table, give each bucket's starting offsets.
    """
    keyed = df.withColumn("_bucket", bucket)
    totals = keyed.groupBy("_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values]
    )
    placed = _place(keyed, offsets, bounded)
    upto = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    for v in values:
        placed = placed.withColumn(v, F.col(f"_o_{v}") + F.sum(v).over(upto))
    return placed.drop("_bucket", *[f"_o_{v}" for v in values])


def in_ranges(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The rows with ``part``, the number of an evenly filled range of ``order``.

    ``part`` is a bucket for ``dense_number`` and ``running_totals`` whatever the
    keys are like. Range borders come from a sample, so the rows are saved with
    their part and never dealt again.
    """
    dealt = df.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    folder = fresh_folder(df.sparkSession, "ranges")
    dealt.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
