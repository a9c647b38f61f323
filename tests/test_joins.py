"""The size-checked join gives the same rows whether it broadcasts or shuffles with salt."""

import pytest
from pyspark.sql import functions as F

from wordmill.operators.joins import join_small, measured_bytes
from wordmill.operators.numbering import dense_number, running_totals


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def skewed(spark):
    # One hot key holds most rows, as one huge document or one very common word would.
    big = spark.range(3000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("key"),
        F.col("id").alias("pos"),
    )
    small = spark.createDataFrame([("hot", 1), ("k3", 2), ("k7", 3), ("absent", 4)], "key string, v int")
    return big, small


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_shuffle_equals_broadcast(spark, skewed, how):
    big, small = skewed
    broadcast = join_small(big, small, ["key"], how)
    salted = join_small(big, small, ["key"], how, salt=F.col("pos"), limit_bytes=0)
    plain = join_small(big, small, ["key"], how, limit_bytes=0)
    assert _rows(broadcast) == _rows(salted) == _rows(plain)
    assert broadcast.columns == salted.columns == plain.columns


def test_measured_bytes(spark):
    df = spark.createDataFrame([("ab", 1), ("cde", 2)], "s string, n bigint")
    assert measured_bytes(df) == (2 + 3) + 8 * 2 + 16 * 2


def test_unbounded_buckets_number_the_same(spark):
    df = spark.createDataFrame([(w,) for w in ["b", "a", "ab", "zz", "z", "aa", "b1"]], "word string")
    bounded = dense_number(df, [F.asc("word")], F.substring("word", 1, 1), "id", start=5, bounded=True)
    shuffled = dense_number(df, [F.asc("word")], F.substring("word", 1, 1), "id", start=5)
    want = {w: i + 5 for i, w in enumerate(sorted(["b", "a", "ab", "zz", "z", "aa", "b1"]))}
    assert {r.word: r.id for r in bounded.collect()} == want == {r.word: r.id for r in shuffled.collect()}
    totals = running_totals(df.withColumn("n", F.length("word")), [F.asc("word")], F.substring("word", 1, 1), ["n"])
    running, acc = {}, 0
    for w in sorted(want):
        acc += len(w)
        running[w] = acc
    assert {r.word: r.n for r in totals.collect()} == running


def test_corpus_jobs_without_broadcasts(spark, data_root):
    from tests.compare import duck_rows, spark_rows
    from wordmill import reference_sql, table_jobs

    path = f"{data_root}/sf0.001"
    spark.conf.set("spark.wordmill.broadcastLimitBytes", "0")
    try:
        for name in ("current_corpus", "term_frequency", "corpus_profile", "stop_words_by_language"):
            assert spark_rows(getattr(table_jobs, name)(spark, path)) == duck_rows(path, reference_sql.ALL[name]), name
    finally:
        spark.conf.unset("spark.wordmill.broadcastLimitBytes")
