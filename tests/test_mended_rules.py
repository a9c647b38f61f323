"""Hand-worked cases for sums, day cuts, Greek letters and repeated deliveries."""

from wordmill.functions.text import word_runs
from wordmill.plans import incremental as INC
from wordmill.sources.corpus import current_corpus

from tests.conftest import EVENTS_DDL, LINES_DDL, ts


def test_a_version_at_midnight_belongs_to_the_day_it_starts(spark):
    rows = [("f", 0, "zebra", ts(2)), ("g", 0, "apple", ts(2, 5)), ("h", 0, "old", ts(1))]
    lines = spark.createDataFrame(rows, LINES_DDL)
    cut = "2026-09-02 00:00:00"
    table = None
    for after, upto in ((None, cut), (cut, None)):
        table = INC.extend_term_ids(table, INC.first_days(INC.lines_between(lines, after, upto)))
    assert {r.word: r.term_id for r in table.collect()} == {"old": 0, "apple": 1, "zebra": 2}


def test_capital_sigma(spark):
    # The quotation mark between letters does not end the first word for the mapping, the space does.
    row = spark.createDataFrame([("\u0391\u03a3\u2018\u0392 \u039f\u03a3",)], "t string").select(word_runs("t").alias("w")).first()
    assert row.w == ["\u03b1\u03c3", "\u03b2", "\u03bf\u03c2"]


def test_copies_of_a_version_collapse_and_other_lines_stay(spark):
    rows = [("a", 0, "x", ts(1)), ("a", 0, "x", ts(1)), ("a", 2, "x", ts(1)), ("b", 0, "x", ts(1)), ("b", 2, "x", ts(1))]
    corpus = current_corpus(spark.createDataFrame(rows, LINES_DDL), spark.createDataFrame([], EVENTS_DDL))
    assert sorted((r.doc_id, r.offset) for r in corpus.collect()) == [("a", 0), ("a", 2), ("b", 0), ("b", 2)]
