"""Program behaviour around outputs, failures and fallbacks."""

import os

import pytest
from pyspark.sql import functions as F

from wordmill.operators import approx as AP
from wordmill.operators import counts as C
from wordmill.operators import index as IX
from wordmill.operators import tokens as TK
from wordmill.plans import jobs as J


def test_stop_word_program_refuses_existing_output(spark, scratch, small_corpus):
    toks = TK.tokens(small_corpus)
    dirs = [os.path.join(scratch, d) for d in ("counts", "list", "top")]
    os.makedirs(dirs[2])
    with pytest.raises(J.OutputExists):
        J.stop_word_program(spark, toks, *dirs, threshold=1)
    assert not os.path.exists(dirs[0]) and not os.path.exists(dirs[1])


def test_stop_word_program_outputs_agree(spark, scratch, small_corpus):
    toks = TK.tokens(small_corpus)
    dirs = [os.path.join(scratch, d) for d in ("counts", "list", "top")]
    ranked = J.stop_word_program(spark, toks, *dirs, threshold=1, k=2)
    assert [(r.rank, r.word, r.freq) for r in ranked.orderBy("rank").collect()] == [(1, "the", 4), (2, "cat", 2), (3, "dog", 2)]
    listed = [r.value for r in spark.read.text(dirs[1]).collect()]
    top = [r.value for r in spark.read.text(dirs[2]).collect()]
    assert listed == ["the, \t4", "cat, \t2", "dog, \t2"] and top == ["4\tthe", "2\tcat"]


def test_consistency_check_fails_on_disagreement(spark, small_corpus):
    toks = TK.tokens(small_corpus)
    tf = C.term_frequency(toks)
    docs = C.document_word_counts(small_corpus, toks)
    ok = J.consistency_check(toks, tf, IX.inverted_index(tf), IX.frequency_index(tf), docs)
    assert J.require_consistent(ok).first().ok
    # A made-up inconsistent input: one token dropped from the token table only.
    broken = J.consistency_check(toks.limit(toks.count() - 1), tf, IX.inverted_index(tf), IX.frequency_index(tf), docs)
    with pytest.raises(J.InconsistentIndex):
        J.require_consistent(broken)


def test_heavy_word_estimates_on_a_flat_distribution(spark):
    # 400 words once each and one word 3 times: any of the others may fill the list.
    rows = [("d", f"w{i}") for i in range(400)] + [("d", "x")] * 3
    toks = spark.createDataFrame(rows, "doc_id string, word string")
    top = AP.approx_top_k_words(toks, 3).collect()
    assert (top[0].rank, top[0].word, top[0].freq_estimate) == (1, "x", 3.0)
    assert [(r.rank, r.freq_estimate) for r in top[1:]] == [(2, 1.0), (3, 1.0)] and len({r.word for r in top}) == 3
    assert [(r.word, r.freq_estimate) for r in AP.approx_stop_words(toks, 1).collect()] == [("x", 3.0)]
    assert AP.approx_stop_words(toks.limit(0), 1).count() == 0
    assert AP.approx_top_k_words(toks.limit(0), 3).count() == 0


def lines_in(spark, folder):
    return sorted(r.value for r in spark.read.text(folder).collect())


def test_index_programs_replace_existing_output(spark, scratch, small_corpus):
    toks = TK.tokens(small_corpus)
    skip = spark.createDataFrame([("the",)], "entry string")
    options = J.WriteOptions(num_shards=3, compress=True, overwrite=True)
    for turn in range(2):
        J.inverted_index_program(spark, toks, skip, f"{scratch}/inverted", "a", options)
        J.frequency_index_program(spark, toks, skip, f"{scratch}/frequency", options)
    assert lines_in(spark, f"{scratch}/inverted/index") == ["1 42\tb", "2 bone\tb", "3 cat\ta, a", "4 dog\ta, b", "5 s\tb"]
    assert lines_in(spark, f"{scratch}/frequency/index") == ["0 42\tb#1", "1 bone\tb#1", "2 cat\ta#2", "3 dog\ta#1,b#1", "4 s\tb#1"]
    assert lines_in(spark, f"{scratch}/inverted/report") == ["3 words in file a"]
    assert all(f.endswith(".snappy") for f in os.listdir(f"{scratch}/frequency/index") if f.startswith("part-"))
    with pytest.raises(J.OutputExists):
        J.frequency_index_program(spark, toks, skip, f"{scratch}/frequency")


def test_discovered_stop_words_are_left_out(spark, scratch, small_corpus):
    index = J.discover_then_index_program(spark, TK.tokens(small_corpus), f"{scratch}/out", threshold=2)
    assert lines_in(spark, f"{scratch}/out/stopwords") == ["the, \t4"]
    assert [r.word for r in index.orderBy("term_id").collect()] == ["42", "bone", "cat", "dog", "s"]
