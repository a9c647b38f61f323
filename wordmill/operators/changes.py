"""Lines that each edit of a file removed and added.

Two versions are compared by digests of their lines. The first, second, ...
line with some text meets the one of the same number in the other version,
counted from the front and from the end. Neighbouring matches form runs, and
the heaviest chain of runs that keeps both orders is what stayed. The gaps
between its runs are compared in the same way until they have no text in common.
At first lines only meet if their neighbours are equal too, which anchors empty
lines and others that a file repeats.

What one task gets of a file are its runs, whose number grows with the edits,
not with the lines. Lines are numbered over all versions at once, in evenly
filled ranges, so that a huge file is spread over many tasks.
"""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.operators.joins import join_small
from wordmill.operators.numbering import dense_number, in_ranges
from wordmill.session import fresh_folder

# Lines that are numbered or placed together; runs of matches end at its multiples.
BLOCK = 1024
VERSION = ["path", "modified_at"]
GAP = "gap bigint, old_start bigint, old_end bigint, new_start bigint, new_end bigint"


def _saved(df: DataFrame, name: str) -> DataFrame:
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def heaviest_chain(old: list[int], new: list[int], length: list[int]) -> list[int]:
    """Positions of the runs that hold most lines together, each behind the one before in both versions."""
    by_start = sorted(range(len(old)), key=lambda r: (old[r], new[r]))
    by_end = sorted(range(len(old)), key=lambda r: old[r] + length[r])
    weight, before = [0] * len(old), [-1] * len(old)
    # Chains that ended so far: where in the new version, and with how many lines; both increase.
    ends, weights, last = [-1], [0], [-1]
    ended = 0
    for r in by_start:
        while old[by_end[ended]] + length[by_end[ended]] <= old[r]:
            done = by_end[ended]
            ended += 1
            at = bisect_right(ends, new[done] + length[done])
            if weights[at - 1] >= weight[done]:
                continue
            upto = bisect_right(weights, weight[done])
            start = at - 1 if ends[at - 1] == new[done] + length[done] else at
            ends[start:upto], weights[start:upto], last[start:upto] = [new[done] + length[done]], [weight[done]], [done]
        best = bisect_right(ends, new[r]) - 1
        weight[r], before[r] = weights[best] + length[r], last[best]
    chain, r = [], max(range(len(old)), key=weight.__getitem__)
    while r >= 0:
        chain.append(r)
        r = before[r]
    return chain[::-1]


def _gaps_left(runs: pd.DataFrame) -> pd.DataFrame:
    """The gaps before, between and after the runs that stay of one gap."""
    whole = runs.iloc[0]
    kept = runs.iloc[heaviest_chain(runs.old.tolist(), runs.new.tolist(), runs.length.tolist())]
    old_ends, new_ends = (kept.old + kept.length).tolist(), (kept.new + kept.length).tolist()
    return pd.DataFrame(
        {
            "was": whole.gap,
            # No two matches end at the same line of the new version.
            "gap": [whole.gap, *new_ends],
            "old_start": [whole.old_start, *old_ends],
            "old_end": [*kept.old, whole.old_end],
            "new_start": [whole.new_start, *new_ends],
            "new_end": [*kept.new, whole.new_end],
        }
    )


def _runs(lines: DataFrame, digest: str) -> DataFrame:
    """(gap, old, new, length): stretches of lines (gap, is_old, n) that match line by line in a digest."""
    lines = lines.select("gap", "is_old", "n", F.col(digest).alias("digest"))
    same = Window.partitionBy("gap", "is_old", "digest")
    front = F.row_number().over(same.orderBy("n"))
    counted = lines.withColumn("front", front).withColumn("back", F.col("front") - F.count(F.lit(1)).over(same) - 1)
    placed = counted.select("gap", "is_old", "digest", "n", F.explode(F.array("front", "back")).alias("place"))
    olds, news = (placed.where(side).drop("is_old") for side in (F.col("is_old"), ~F.col("is_old")))
    matches = olds.withColumnRenamed("n", "old").join(news.withColumnRenamed("n", "new"), ["gap", "digest", "place"])
    matches = matches.select("gap", "old", "new").distinct().withColumn("apart", F.col("new") - F.col("old"))
    stretch = ["gap", "apart", F.floor(F.col("old") / BLOCK).alias("block")]
    first = F.col("old") - F.row_number().over(Window.partitionBy("gap", "apart", F.floor(F.col("old") / BLOCK)).orderBy("old"))
    grouped = matches.withColumn("first", first).groupBy(*stretch, "first")
    return grouped.agg(F.min("old").alias("old"), F.min("new").alias("new"), F.count(F.lit(1)).alias("length")).select("gap", "old", "new", "length")


def _blocks(start: str, end: str) -> Column:
    return F.explode(F.sequence(F.floor(F.col(start) / BLOCK), F.floor((F.col(end) - 1) / BLOCK))).alias("block")


def _in_gaps(lines: DataFrame, gaps: DataFrame) -> DataFrame:
    """The lines that lie in a new gap, with that gap; lines that stayed lie in none."""
    sides = [
        gaps.where(f"{s}_start < {s}_end").select("was", F.col("gap").alias("to"), F.lit(s == "old").alias("is_old"), f"{s}_start", f"{s}_end", _blocks(f"{s}_start", f"{s}_end"))
        for s in ("old", "new")
    ]
    stretches = sides[0].union(sides[1]).toDF("gap", "to", "is_old", "start", "end", "block")
    keyed = lines.withColumn("block", F.floor(F.col("n") / BLOCK))
    placed = keyed.join(stretches, ["gap", "is_old", "block"]).where("n >= start and n < end")
    return placed.select(F.col("to").alias("gap"), "is_old", "n", "digest", "around")


def file_version_changes(lines: DataFrame) -> DataFrame:
    """(path, modified_at, change, line_no, text): the lines that each version of a file removed and added.

    ``lines`` has (path, offset, text, modified_at); all lines with one path and
    time are a version, each offset once. Every version but the first is compared
    with the one before. Without the removed lines the older version reads like
    the newer one without the added lines. ``line_no`` counts from 1, in the older
    version for removed lines and in the newer for added ones. A moved line is
    removed and added. Missing texts are equal to each other alone.
    """
    edited = lines.groupBy("path").agg(F.min("modified_at").alias("a"), F.max("modified_at").alias("b")).where("a < b").select("path")
    several = join_small(lines.select(*VERSION, "offset", "text"), edited, ["path"], "left_semi", salt=F.col("offset"))
    order = [F.col(c) for c in (*VERSION, "offset")]
    numbered = _saved(dense_number(in_ranges(several.dropDuplicates([*VERSION, "offset"]), order), order, F.col("part"), "n").drop("part"), "numbered-lines")
    in_time = Window.partitionBy("path").orderBy("modified_at")
    versions = numbered.groupBy(*VERSION).agg(F.min("n").alias("start"), (F.max("n") + 1).alias("end"))
    after = [F.lead(c).over(in_time).alias(f"next_{c}") for c in ("start", "end", "modified_at")]
    versions = _saved(versions.select("*", *after, F.lag("start").over(in_time).isNotNull().alias("has_older")), "versions")

    # The gap that a pair of versions starts with has a number below zero, so that it differs from all later ones.
    gaps = versions.where("next_start is not null").selectExpr("-next_start as gap", "start as old_start", "end as old_end", "next_start as new_start", "next_end as new_end")
    near = Window.partitionBy(F.floor(F.col("n") / BLOCK)).orderBy("n")
    digested = numbered.withColumn("digest", F.coalesce(F.md5("text"), F.lit("")))
    digested = digested.withColumn("around", F.md5(F.concat_ws(" ", F.lag("digest").over(near), "digest", F.lead("digest").over(near))))
    placed = join_small(digested.select(*VERSION, "offset", "n", "digest", "around"), versions, VERSION, "inner", salt=F.col("offset"))
    olds = placed.where("next_start is not null").select((-F.col("next_start")).alias("gap"), F.lit(True).alias("is_old"), "n", "digest", "around")
    news = placed.where("has_older").select((-F.col("start")).alias("gap"), F.lit(False).alias("is_old"), "n", "digest", "around")
    open_lines = _saved(olds.union(news), "open-lines")
    changed, digest = open_lines.limit(0), "around"
    while not open_lines.isEmpty():
        runs = _runs(open_lines, digest).join(gaps, "gap")
        left = _saved(runs.groupBy("gap").applyInPandas(_gaps_left, f"was bigint, {GAP}"), "gaps")
        matched = left.select(F.col("was").alias("gap")).distinct()
        unmatched, inside = open_lines.join(matched, "gap", "left_anti"), _in_gaps(open_lines, left)
        if digest == "around":
            gaps, digest = left.drop("was").union(gaps.join(matched, "gap", "left_anti")), "digest"
            open_lines = _saved(inside.union(unmatched), "open-lines")
        else:
            changed, gaps = changed.union(unmatched), left.drop("was")
            open_lines = _saved(inside, "open-lines")

    # A line can be new in its own version and gone in the next.
    sides = changed.groupBy("n").agg(F.collect_set("is_old").alias("sides"))
    found = numbered.join(sides, "n").join(versions, VERSION).withColumn("removed", F.explode("sides"))
    return found.select(
        "path",
        F.when(F.col("removed"), F.col("next_modified_at")).otherwise(F.col("modified_at")).alias("modified_at"),
        F.when(F.col("removed"), "removed").otherwise("added").alias("change"),
        (F.col("n") - F.col("start") + 1).alias("line_no"),
        "text",
    )
