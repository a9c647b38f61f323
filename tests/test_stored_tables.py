"""Jobs that keep their result as a table in a folder the caller names."""

from wordmill import table_jobs


def rows(df):
    return sorted(map(str, df.collect()))


def test_written_tables_equal_the_returned_rows(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    merged = table_jobs.merge_word_count_runs(spark, folder, f"{scratch}/merged")
    assert rows(merged) == rows(spark.read.parquet(f"{scratch}/merged/counts"))
    assert rows(table_jobs.validate_word_count_lines(spark, folder, f"{scratch}/bad")) == rows(spark.read.parquet(f"{scratch}/merged/quarantine"))
    assert rows(table_jobs.line_quality_report(spark, folder, f"{scratch}/report")) == rows(spark.read.parquet(f"{scratch}/report"))


def test_file_state_stays_the_same_when_events_come_again(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    first = rows(table_jobs.current_files(spark, folder, f"{scratch}/state"))
    assert first and rows(table_jobs.current_files(spark, folder, f"{scratch}/state")) == first
