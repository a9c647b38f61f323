"""Days and instants are UTC whatever the session time zone."""

from tests.compare import duck_rows, spark_rows
from wordmill import reference_sql, table_jobs


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    path = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        for name in ("vocabulary_growth", "stable_term_ids", "corpus_as_of", "incremental_index_update"):
            got = spark_rows(getattr(table_jobs, name)(spark, path))
            assert got == duck_rows(path, reference_sql.ALL[name]), name
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
