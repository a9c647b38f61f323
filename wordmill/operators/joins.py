"""Joins against a side that is usually small, with its size checked first.

A side is broadcast only after an exact measurement shows it fits the limit.
Beyond the limit the join shuffles; the large side is then salted when a salt
column is given, so one hot key (one huge document, one very common word) is
spread over many tasks instead of landing in one.

Measuring costs a pass over the small side, so it is used where that pass is
cheap: a small table, or an aggregate over a few columns of the input (one
row per file). A side that is itself the result of the whole corpus plan is
joined plainly instead; adaptive execution then measures it at run time,
after its shuffle, and broadcasts it only if it is small, without computing
the corpus twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Largest side, in bytes of its column values, that is sent to every executor;
# a session can set its own with spark.wordmill.broadcastLimitBytes.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
LIMIT_SETTING = "spark.wordmill.broadcastLimitBytes"
# Number of salt values a hot key is spread over when the join shuffles.
SALT_BUCKETS = 32


def measured_bytes(df: DataFrame) -> int:
    """Exact byte size of a DataFrame's values: string bytes plus 8 per other value."""
    parts = [F.lit(0)]
    for field in df.schema.fields:
        if isinstance(field.dataType, StringType):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        else:
            parts.append(F.lit(8))
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(sum(parts[1:], parts[0])).alias("b")).first()
    return int(row["b"] or 0) + 16 * int(row["n"] or 0)


def broadcast_limit(df: DataFrame) -> int:
    """The session's broadcast limit in bytes (the module default when unset)."""
    value = df.sparkSession.conf.get(LIMIT_SETTING, None)
    return BROADCAST_LIMIT_BYTES if value in (None, "") else int(value)


def fits_broadcast(df: DataFrame, limit_bytes: int | None = None) -> bool:
    """True when the DataFrame measures at most ``limit_bytes`` (default: the session's limit)."""
    limit = broadcast_limit(df) if limit_bytes is None else limit_bytes
    return limit > 0 and measured_bytes(df) <= limit


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str,
    salt: Column | None = None,
    limit_bytes: int | None = None,
    salt_buckets: int = SALT_BUCKETS,
    bounded: bool = False,
) -> DataFrame:
    """Join ``big`` with ``small`` on equal columns, broadcasting ``small`` when it fits.

    ``how`` is any join type that keeps the rows of ``big`` on the left
    (inner, left, left_semi, left_anti). ``salt`` is an expression over ``big``
    with many distinct values, used to split hot keys when the join shuffles.
    ``bounded`` states that ``small`` has a size bound that holds whatever the
    data (a fixed key space); it is then broadcast without being measured.
    """
    on = list(on)
    if bounded or fits_broadcast(small, limit_bytes):
        joined = big.join(F.broadcast(small), on, how)
    elif salt is None:
        joined = big.join(small, on, how)
    else:
        salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(salt), F.lit(salt_buckets)))
        salts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt_buckets - 1).cast("long")))
        joined = salted_big.join(small.withColumn("_salt", salts), on + ["_salt"], how).drop("_salt")
    # Keep the large side's column order; the small side's extra columns follow.
    extra = [c for c in joined.columns if c not in big.columns]
    return joined.select(*big.columns, *extra)
