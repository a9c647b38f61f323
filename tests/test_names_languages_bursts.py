"""Names typed with mistakes, languages and bursts against plain versions."""

import datetime as dt
import math
from collections import defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from wordmill import table_jobs
from wordmill.operators.bursts import word_bursts
from wordmill.operators.languages import detect_languages
from wordmill.operators.names import match_names, sharing_a_key


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_names_equal_a_comparison_with_all_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = [r.doc_id for r in table_jobs.current_corpus(spark, folder).select("doc_id").distinct().collect()]
    requests = spark.read.parquet(f"{folder}/count_requests.parquet")
    want = set()
    for name in {r.doc_name for r in requests.collect()} - {None, ""}:
        near = {d: 0 if d == name else distance(name.lower(), d.lower()) for d in docs if name not in docs or d == name}
        want |= {(name, d, n) for d, n in near.items() if n <= 2 and n == min(near.values())}
    got = table_jobs.match_requested_names(spark, folder).collect()
    assert {(r.doc_name, r.doc_id, r.distance) for r in got} == want and len(want) > 20
    assert len({(r.request_id, r.doc_id) for r in got}) == len(got)


def test_names_worked_by_hand(spark):
    # Made-up names: case only, an accent too many, a trailing space, ties, too far, and unusable ones.
    typed = ["A.txt", "a.txt", "b.txt ", "né", "bc.txt", "xyz12345", "", None, "cc"]
    requests = spark.createDataFrame(list(enumerate(typed)), "request_id bigint, doc_name string")
    docs = spark.createDataFrame([(d,) for d in ("A.txt", "a.TXT", "b.txt", "ne", "c.txt", "c.txt")], "doc_id string")
    got = {(r.request_id, r.doc_id, r.distance) for r in match_names(requests, docs).collect()}
    assert got == {(0, "A.txt", 0), (1, "A.txt", 0), (1, "a.TXT", 0), (2, "b.txt", 1), (3, "ne", 1), (4, "b.txt", 1), (4, "c.txt", 1), (8, "ne", 2)}


def test_shortened_names_are_not_broadcast(spark):
    typed, names = spark.createDataFrame([("ab.txt",)], "doc_name string"), spark.createDataFrame([("abc.txt",), ("xyz",)], "doc_id string")
    found = sharing_a_key(typed, names, 2)
    assert [tuple(r) for r in found.collect()] == [("ab.txt", "ab.txt", "abc.txt", "abc.txt")]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_hidden_languages_are_found_again(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs = table_jobs.current_corpus(spark, folder)
    known = table_jobs.current_files(spark, folder).where("lang is not null").select(F.col("path").alias("doc_id"), "lang")
    known = known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    words = table_jobs.tokenize(spark, folder).withColumnRenamed("piece", "word")
    hidden = F.when(F.crc32("doc_id") % 5 != 0, F.col("lang")).alias("lang")
    got = {r.doc_id: r.lang for r in detect_languages(words, known.select("doc_id", hidden)).collect()}
    long = {r.doc_id for r in words.groupBy("doc_id").count().where("count >= 100").collect()}
    asked = [(r.lang, got[r.doc_id]) for r in known.collect() if r.doc_id in got and r.doc_id in long]
    assert sum(a == b for a, b in asked) >= 0.95 * len(asked) > 30


def test_languages_without_words_or_known_documents(spark):
    words = spark.createDataFrame([("a", "der"), ("b", "the"), ("c", "the"), ("d", "neu")], "doc_id string, word string")
    docs = spark.createDataFrame([("a", "de"), ("b", "en"), ("c", None), ("d", None), ("e", None)], "doc_id string, lang string")
    got = {r.doc_id: r.lang for r in detect_languages(words, docs).collect()}
    assert set(got) == {"c", "d", "e"} and got["c"] == "en" and got["d"] in ("de", "en") and got["e"] is None
    assert {r.lang for r in detect_languages(words, docs.where("lang is null")).collect()} == {None}


def test_bursts_equal_the_best_of_all_choices(spark):
    rng, days = np.random.default_rng(8), [dt.date(2026, 9, d) for d in (1, 2, 3, 7, 8, 20, 21)]
    rows = [(day, "common", 200) for day in days] + [(day, "flat", 20) for day in days]
    rows += [(day, f"w{i}", int(n)) for i in range(12) for day, n in zip(days, rng.poisson(3, 7) * rng.choice([0, 1, 8], 7)) if n]
    got = defaultdict(list)
    for r in word_bursts(spark.createDataFrame(rows, "day date, word string, freq bigint")).collect():
        got[r.word].append((r.first_day, r.last_day, r.freq, round(r.weight, 6)))
    total = {day: sum(n for d, _, n in rows if d == day) for day in days}
    for word in {r[1] for r in rows}:
        n = [sum(f for d, w, f in rows if (d, w) == (day, word)) for day in days]
        usual = math.log(1 + sum(n) / sum(total.values()))
        weight = {(a, b): sum(n[t] * math.log(2) - total[days[t]] * usual for t in range(a, b)) - math.log(7) for a, b in combinations(range(8), 2)}

        def best(start):
            choices = [(0.0, 0, [])]
            for (a, b), w in weight.items():
                if a >= start and w > 0:
                    later = best(b)
                    choices.append((w + later[0], a - b + later[1], [(a, b), *later[2]]))
            return max(choices)

        want = [(days[a], days[b - 1], sum(n[a:b]), round(weight[a, b], 6)) for a, b in best(0)[2]]
        assert sorted(got[word]) == want
    assert got["flat"] == [] and sum(map(len, got.values())) > 5


def test_bursts_of_no_words(spark):
    assert word_bursts(spark.createDataFrame([], "day date, word string, freq bigint")).collect() == []
