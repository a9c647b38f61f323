from pyspark.sql import functions as F

from wordmill.operators import counts as C
from wordmill.operators import index as IX
from wordmill.operators.tokens import remove_stop_words, tokens
from wordmill.sinks.text import frequency_index_line, inverted_index_line


def _tf(spark, corpus):
    skip = spark.createDataFrame([("the",)], "entry string")
    return C.term_frequency(remove_stop_words(tokens(corpus), skip))


def test_index_lines_match_the_worked_example(spark, small_corpus):
    tf = _tf(spark, small_corpus)
    inv = IX.numbered_index(IX.inverted_index(tf), 1).select(inverted_index_line().alias("l"))
    freq = IX.numbered_index(IX.frequency_index(tf), 0).select(frequency_index_line().alias("l"))
    assert sorted(r.l for r in inv.collect()) == ["1 42\tb", "2 bone\tb", "3 cat\ta, a", "4 dog\ta, b", "5 s\tb"]
    assert sorted(r.l for r in freq.collect()) == ["0 42\tb#1", "1 bone\tb#1", "2 cat\ta#2", "3 dog\ta#1,b#1", "4 s\tb#1"]


def test_postings_sorted_and_repeated(spark):
    corpus = spark.createDataFrame([("b,1#x", "w w"), ("a", "w"), ("10", "w"), ("2", "w")], "doc_id string, text string")
    tf = C.term_frequency(tokens(corpus))
    docs = IX.inverted_index(tf).first().docs
    assert docs == ["10", "2", "a", "b,1#x", "b,1#x"]
    postings = [(p.doc_id, p.tf) for p in IX.frequency_index(tf).first().postings]
    assert postings == [("10", 1), ("2", 1), ("a", 1), ("b,1#x", 2)]


def test_term_ids_dense_and_partition_independent(spark):
    words = [f"{a}{b}{n}" for a in "abcxyz09" for b in "aeiou" for n in range(7)] + ["a", "zz", "0"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    one = {r.word: r.term_id for r in IX.number_terms(df.repartition(1), 1).collect()}
    many = {r.word: r.term_id for r in IX.number_terms(df.repartition(13), 1).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(1, len(set(words)) + 1))
    assert [w for w, _ in sorted(one.items(), key=lambda kv: kv[1])] == sorted(set(words))


def test_index_invariants(spark, small_corpus):
    tf = _tf(spark, small_corpus)
    inv = IX.inverted_index(tf)
    freq = IX.frequency_index(tf)
    total = tf.agg(F.sum("tf")).first()[0]
    assert inv.agg(F.sum(F.size("docs"))).first()[0] == total
    assert freq.agg(F.sum(F.aggregate("postings", F.lit(0).cast("long"), lambda acc, p: acc + p.tf))).first()[0] == total
    assert inv.where(F.col("word") == "the").count() == 0
