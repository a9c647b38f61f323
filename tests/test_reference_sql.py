"""Each corpus job against its reference SQL, on the smallest tables and the odd ones."""

import os

import pytest

from tests.compare import diff, duck_rows, spark_rows
from wordmill import reference_sql, table_jobs

JOBS = [
    "current_corpus", "corpus_as_of", "current_files", "tokenize", "filter_tokens", "remove_stop_words",
    "scan_skip_list", "word_count", "rank_stop_words", "term_frequency", "document_frequency",
    "document_word_counts_all", "top_words_per_document", "inverted_index", "frequency_index", "number_terms",
    "validate_word_count_lines", "merge_word_count_runs", "corpus_profile", "stop_word_coverage",
    "tokenless_documents", "corpus_totals", "skip_list_hits", "threshold_sweep", "rejected_word_runs",
    "line_quality_report", "late_file_report", "requested_document_word_counts", "zipf_fit", "heaps_fit",
    "vocabulary_growth", "stable_term_ids", "inverted_index_job", "frequency_index_job", "write_inverted_index",
    "write_frequency_index", "incremental_index_update", "discover_then_index_job", "stop_list_drift",
]


# The odd tables (nulls, repeated rows and keys) go through the jobs most exposed to them.
ODD_JOBS = [
    "current_corpus", "current_files", "filter_tokens", "word_count", "document_word_counts_all",
    "frequency_index", "merge_word_count_runs", "validate_word_count_lines", "corpus_profile",
    "line_quality_report", "requested_document_word_counts", "stable_term_ids",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.001", name)


@pytest.mark.parametrize("name", ODD_JOBS)
def test_job_on_odd_tables(spark, data_root, name):
    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    _check(spark, path, name)


def _check(spark, path, name):
    got = spark_rows(getattr(table_jobs, name)(spark, path))
    want = duck_rows(path, reference_sql.ALL[name])
    assert got == want, diff(got, want)


def test_stop_words_at_lower_threshold(spark, data_root):
    path = f"{data_root}/sf0.01"
    got = spark_rows(table_jobs.top_k_stop_words(spark, path, threshold=400))
    sql = reference_sql.TOP_K_STOP_WORDS_SQL.replace("freq > 4000", "freq > 400")
    assert got == duck_rows(path, sql)


def test_document_word_count_of_a_real_document(spark, data_root):
    path = f"{data_root}/sf0.01"
    sql = reference_sql.DOCUMENT_WORD_COUNTS_ALL_SQL
    counts = duck_rows(path, sql)
    (doc, n), _ = max(counts.items(), key=lambda kv: kv[0][1])
    rows = table_jobs.document_word_count(spark, path, doc).collect()
    assert [(r.doc_id, r.n_words) for r in rows] == [(doc, n)]
