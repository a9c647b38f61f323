"""Estimates checked against exact counts within their stated error bounds."""

import pytest

from wordmill import table_jobs
from wordmill.operators import approx as AP


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def exact(spark, folder):
    return {r.word: r.freq for r in table_jobs.word_count(spark, folder).collect()}


def test_distinct_words_within_five_percent(spark, folder, exact):
    est = table_jobs.approx_distinct_words(spark, folder).first().n_words_estimate
    assert abs(est - len(exact)) <= 0.05 * len(exact)


def test_stop_words_include_clear_cases(spark, folder, exact):
    t = 400
    got = {r.word: r.freq_estimate for r in table_jobs.approx_stop_words(spark, folder, t).collect()}
    for w, f in exact.items():
        if f > 1.02 * t:
            assert w in got
        if f <= 0.98 * t:
            assert w not in got
    assert all(abs(got[w] - exact[w]) <= 0.02 * exact[w] for w in got)


def test_top_k_words(spark, folder, exact):
    k = 10
    ranked = sorted(exact.items(), key=lambda kv: (-kv[1], kv[0]))
    fk = ranked[k - 1][1]
    rows = table_jobs.approx_top_k_words(spark, folder, k).collect()
    assert [r.rank for r in rows] == list(range(1, k + 1))
    words = {r.word for r in rows}
    assert len(words) == k and all(exact[w] >= 0.98 * fk for w in words)
    assert all(w in words for w, f in exact.items() if f > 1.02 * fk)


def test_top_k_with_few_words(spark):
    toks = spark.createDataFrame([("d", "a"), ("d", "b"), ("d", "a")], "doc_id string, word string")
    assert [(r.rank, r.word, r.freq_estimate) for r in AP.approx_top_k_words(toks, 5).collect()] == [(1, "a", 2.0), (2, "b", 1.0)]


def test_document_frequency_estimate(spark, folder):
    est = {r.word: r.df_estimate for r in table_jobs.approx_document_frequency(spark, folder).collect()}
    exact = {r.word: r.df for r in table_jobs.document_frequency(spark, folder).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[w] - df) <= 0.05 * df + 1 for w, df in exact.items())


def test_length_quantiles_rank_error(spark, folder):
    lengths = sorted(r.n_tokens for r in table_jobs.corpus_profile(spark, folder).collect())
    d = len(lengths)
    for r in table_jobs.approx_document_length_quantiles(spark, folder).collect():
        assert r.n_tokens in lengths
        assert sum(x < r.n_tokens for x in lengths) <= (r.q + 0.01) * d
        assert sum(x <= r.n_tokens for x in lengths) >= (r.q - 0.01) * d


def test_sampled_counts_repeatable_and_close(spark, folder, exact):
    a = {r.word: r.freq_estimate for r in table_jobs.sampled_word_count(spark, folder, 0.5, seed=7).collect()}
    b = {r.word: r.freq_estimate for r in table_jobs.sampled_word_count(spark, folder, 0.5, seed=7).collect()}
    assert a == b and set(a) <= set(exact)
    for w, f in exact.items():
        if f >= 10000:
            assert abs(a[w] - f) <= 0.15 * f


def test_sampling_does_not_depend_on_partitioning(spark):
    lines = spark.createDataFrame([("d", i, "w") for i in range(2000)], "doc_id string, offset bigint, text string")
    a = AP.sample_lines(lines.repartition(1), 0.3, 5).count()
    b = AP.sample_lines(lines.repartition(9), 0.3, 5).count()
    assert a == b and 450 < a < 750


def test_zipf_and_heaps_fit_small(spark):
    counts = spark.createDataFrame([("a", 100), ("b", 50), ("c", 25)], "word string, freq bigint")
    row = table_jobs.LW.zipf_fit(counts).first()
    assert row.n_words == 3 and row.s > 0
    one = spark.createDataFrame([("a", 3)], "word string, freq bigint")
    assert table_jobs.LW.zipf_fit(one).first().s is None
