"""Bursts: periods in which a word was written far more often than usual.

A word is either in its usual state or in a burst, in which it is written twice
as often. The days' counts and the cost of starting a burst decide which
sequence of states is the most plausible; it is found day by day, for many
words at once.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.plans.jobs import saved
from wordmill.session import fresh_folder


def best_periods(gains: np.ndarray, cost: float) -> tuple[np.ndarray, np.ndarray]:
    """(inside, first): per word (row) and day, whether the day lies in a burst, and whether it starts one.

    The bursts are those of highest total gain, each less ``cost``; of equal ones those with fewer days.
    """
    words, days = gains.shape
    usual, burst = np.zeros(words), np.full(words, -np.inf)
    started, ended = np.zeros((2, words, days), bool)
    for day in range(days):
        started[:, day] = usual - cost >= burst
        burst = np.where(started[:, day], usual - cost, burst) + gains[:, day]
        ended[:, day] = burst > usual
        usual = np.where(ended[:, day], burst, usual)
    inside, first, within = np.zeros((words, days), bool), np.zeros((words, days), bool), np.zeros(words, bool)
    for day in reversed(range(days)):
        inside[:, day] = within | ended[:, day]
        first[:, day] = inside[:, day] & started[:, day]
        within = inside[:, day] & ~first[:, day]
    return inside, first


def word_bursts(daily: DataFrame) -> DataFrame:
    """(word, first_day, last_day, freq, weight): the bursts of every word in (day, word, freq).

    Only days on which anything was written count. ``weight`` is the burst's gain less its cost.
    """
    spark = daily.sparkSession
    daily = saved(spark, daily, fresh_folder(spark, "daily-words"))
    # One row per day of the calendar.
    totals = daily.groupBy("day").agg(F.sum("freq").alias("n")).orderBy("day").collect()
    calendar, written = [r["day"] for r in totals], np.array([r["n"] for r in totals], np.float64)
    place = {(day - dt.date(1970, 1, 1)).days: i for i, day in enumerate(calendar)}
    cost = float(np.log(max(1, len(calendar))))

    def run(batches):
        for batch in batches:
            counts = np.zeros((batch.num_rows, len(calendar)))
            for row, (days, freqs) in enumerate(zip(batch["days"], batch["freqs"])):
                counts[row, [place[d] for d in days.values.to_pylist()]] = freqs.values.to_numpy()
            usual = np.log1p(counts.sum(axis=1, keepdims=True) / written.sum())
            gains = counts * np.log(2) - written * usual
            inside, first = best_periods(gains, cost)
            words, starts = np.nonzero(first)
            # A burst lasts until the next day that is outside or starts another.
            stop = np.concatenate([~inside | first, np.ones((len(inside), 1), bool)], axis=1)
            ends = np.array([s + 1 + int(stop[w, s + 1 :].argmax()) for w, s in zip(words, starts)], np.int64)
            before = [np.concatenate([np.zeros((len(x), 1)), x.cumsum(axis=1)], axis=1) for x in (counts, gains)]
            freq, gain = (x[words, ends] - x[words, starts] if len(words) else np.zeros(0) for x in before)
            yield pa.record_batch(
                [batch["word"].take(pa.array(words)), *(pa.array([calendar[i] for i in at], pa.date32()) for at in (starts, ends - 1)), freq.astype(np.int64), gain - cost],
                names=["word", "first_day", "last_day", "freq", "weight"],
            )

    gathered = F.sort_array(F.collect_list(F.struct(F.unix_date("day").alias("day"), "freq")))
    rows = daily.groupBy("word").agg(gathered.alias("d")).select("word", F.col("d.day").alias("days"), F.col("d.freq").alias("freqs"))
    return rows.mapInArrow(run, "word string, first_day date, last_day date, freq bigint, weight double")
