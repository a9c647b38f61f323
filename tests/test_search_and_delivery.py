"""Hand-worked cases for collocations, searches, deliveries, folder programs and maintained counts."""

import math
import os

import pytest

from tests.conftest import EVENTS_DDL, LINES_DDL, ts
from wordmill import table_jobs
from wordmill.operators import laws as LW
from wordmill.operators import search as SE
from wordmill.plans import folder_programs
from wordmill.plans.jobs import OutputExists
from wordmill.sources.corpus import delivery_check


def test_collocations(spark):
    corpus = spark.createDataFrame([("a", 0, "King of France. New York, new york"), ("a", 9, "york café new york")], "doc_id string, offset bigint, text string")
    pairs = SE.word_pairs(corpus, spark.createDataFrame([("of",)], "entry string"))
    got = {(r.first_word, r.second_word): (r.n_pairs, r.lift) for r in SE.collocations(pairs).collect()}
    # 6 pairs: france-new, new-york three times, york-new once; 'of' and 'café' separate their neighbours.
    assert got == {("france", "new"): (1, 5 / (1 * 2)), ("new", "york"): (3, 5 * 3 / (3 * 3)), ("york", "new"): (1, 5 / (1 * 2))}


def test_search_documents(spark):
    rows = [("a", 0, "red fish, blue fish"), ("b", 0, "red"), ("b", 4, "fish red"), ("c", 0, "--")]
    corpus = spark.createDataFrame(rows, "doc_id string, offset bigint, text string")
    lists = spark.createDataFrame([("x", 1, "RED "), ("x", 2, "fish fish"), ("x", 3, "the")], "list_name string, line_no bigint, line string")
    skip = spark.createDataFrame([("the",)], "entry string")
    got = {(r.line_no, r.doc_id): (r.n_hits, round(r.score, 9)) for r in SE.search_documents(corpus, SE.neighbouring_line_searches(lists), skip).collect()}
    w = math.log(3 / 2)
    assert got == {(1, "a"): (3, round(3 * w, 9)), (1, "b"): (3, round(3 * w, 9)), (2, "a"): (2, round(2 * w, 9)), (2, "b"): (1, round(w, 9))}


def test_delivery_check(spark):
    lines = [("ok", 0, "é", ts(1)), ("ok", 0, "é", ts(1)), ("short", 0, "ab", ts(1)), ("new", 0, "", ts(1)), ("open", 0, "a", ts(1))]
    events = [
        (1, "ok", "added", ts(1), ts(1), 3, None), (1, "ok", "added", ts(1), ts(1), 3, None), (2, "short", "added", ts(1), ts(1), 9, None),
        (3, "gone", "modified", ts(1), ts(1), 5, None), (4, "empty", "added", ts(1), ts(1), 0, None), (5, "open", "added", ts(1), ts(1), None, None),
        (6, "gone", "deleted", None, ts(2), None, None),
    ]
    got = {r.path: (r.size_bytes, r.read_bytes, r.status) for r in delivery_check(spark.createDataFrame(lines, LINES_DDL), spark.createDataFrame(events, EVENTS_DDL)).collect()}
    assert got == {
        "ok": (3, 3, "complete"), "short": (9, 3, "damaged"), "gone": (5, 0, "missing"),
        "empty": (0, 0, "complete"), "open": (None, 2, "unknown"), "new": (None, 1, "unannounced"),
    }


def test_programs_from_folder_to_folder(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for name, text in {"a.txt": "The cat, the CAT\nthe dog", "b+c.txt": "The dog"}.items():
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8") as f:
            f.write(text + "\n")
    got = {}
    for r in folder_programs.run_all(spark, f"{scratch}/in", f"{scratch}/out", threshold=3, doc="a.txt").collect():
        got.setdefault(r.output, []).append(r.line)
    assert {k: sorted(v) for k, v in got.items()} == {
        "counts": ["the\t4"], "stop_list": ["the, \t4"], "top_k": ["4\tthe"], "report": ["3 words in file a.txt"],
        "inverted_index": ["1 cat\ta.txt, a.txt", "2 dog\ta.txt, b+c.txt"], "frequency_index": ["0 cat\ta.txt#2", "1 dog\ta.txt#1,b+c.txt#1"],
    }
    with pytest.raises(OutputExists):
        folder_programs.stop_words(spark, f"{scratch}/in", f"{scratch}/new", f"{scratch}/out/stop_list", f"{scratch}/new2")
    assert not os.path.exists(f"{scratch}/new")


def test_incremental_stop_words_equal_a_full_count(spark, data_root):
    folder = f"{data_root}/sf0.001"
    want = table_jobs.rank_stop_words(spark, folder, 300).collect()
    assert want and sorted(table_jobs.incremental_stop_words(spark, folder, 300).collect()) == sorted(want)


def test_ranks_of_many_equal_counts(spark):
    counts = spark.range(25_000).selectExpr("concat('w', id) word", "if(id < 2, 7L, 1L) freq")
    rows = LW.ranks_of_counts(counts).collect()
    assert sorted((r["rank"], r.freq) for r in rows) == [(i + 1, 7 if i < 2 else 1) for i in range(25_000)]


def test_running_totals_of_names_with_one_prefix(spark):
    tf = spark.range(3000).selectExpr("concat('w', id % 1000) word", "format_string('part-%05d', id) doc_id", "1L tf")
    rows = LW.heaps_points(tf, tf).orderBy("doc_id").collect()
    assert [(r.n_total, r.v_total) for r in rows] == [(i + 1, min(i + 1, 1000)) for i in range(3000)]
