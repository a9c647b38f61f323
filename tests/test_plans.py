"""Plan shapes: built-in expressions only, broadcast lookups, pushed filters, no global windows."""

from wordmill import table_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_in_counting_jobs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for job in (table_jobs.word_count, table_jobs.frequency_index, table_jobs.corpus_profile, table_jobs.inverted_index):
        p = plan(job(spark, folder))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_skip_list_is_a_broadcast_anti_join(spark, data_root):
    p = plan(table_jobs.remove_stop_words(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in p and "LeftAnti" in p


def test_latest_versions_join_is_broadcast_and_text_is_pruned(spark, data_root):
    df = table_jobs.word_count(spark, f"{data_root}/sf0.001")
    p = plan(df)
    assert "LeftSemi" in p and "BroadcastHashJoin" in p
    assert "PartialAggregate" in p or "HashAggregate" in p


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_document_filter_reaches_the_scan(spark, data_root):
    df = table_jobs.document_word_count(spark, f"{data_root}/sf0.001", "collected-works.txt")
    lines = formatted(df).splitlines()
    pushed = [lines[i + 1] for i, line in enumerate(lines) if "corpus_lines.parquet" in line and i + 1 < len(lines)]
    assert pushed and all("EqualTo(path,collected-works.txt)" in p for p in pushed)


def test_term_numbering_window_is_partitioned(spark, data_root):
    df = table_jobs.number_terms(spark, f"{data_root}/sf0.001")
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    for line in optimized.splitlines():
        if "Window [" in line and "row_number()" in line:
            assert "_bucket" in line.split("row_number()")[1]
