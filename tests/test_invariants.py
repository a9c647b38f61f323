"""Invariants across operators, and the token rule on a table with other column names."""

from pyspark.sql import functions as F

from wordmill import table_jobs
from wordmill.operators import counts as C
from wordmill.operators import index as IX
from wordmill.operators import tokens as TK


def test_totals_agree(spark, data_root):
    path = f"{data_root}/sf0.01"
    toks = table_jobs.corpus_tokens(spark, path).cache()
    n = toks.count()
    counts = C.word_count(toks)
    tf = C.term_frequency(toks)
    assert counts.agg(F.sum("freq")).first()[0] == n
    assert tf.agg(F.sum("tf")).first()[0] == n
    assert IX.inverted_index(tf).agg(F.sum(F.size("docs"))).first()[0] == n
    toks.unpersist()


def test_line_rows_and_document_rows_give_the_same_counts(spark, data_root):
    corpus = table_jobs.corpus(spark, f"{data_root}/sf0.001")
    whole = corpus.groupBy("doc_id").agg(
        F.concat_ws("\n", F.transform(F.sort_array(F.collect_list(F.struct("offset", "text"))), lambda x: x["text"])).alias("text")
    )
    by_line = {tuple(r) for r in C.word_count(TK.tokens(corpus)).collect()}
    by_doc = {tuple(r) for r in C.word_count(TK.tokens(whole, keep=())).collect()}
    assert by_line == by_doc


def test_documents_table_with_numeric_ids(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    toks = TK.tokens(docs, id_col="doc_id", text_col="text", keep=()).cache()
    counts = {r.word: r.freq for r in C.word_count(toks).collect()}
    assert toks.count() == 69707
    assert len(counts) == 17598
    assert C.term_frequency(toks).count() == 42602
    assert counts["the"] == 3237 and max(counts.values()) == 3237
    assert sum(1 for f in counts.values() if f > 400) == 13
    toks.unpersist()


def test_other_column_names(spark, data_root):
    conv = spark.read.parquet(f"{data_root}/sf0.001/conversations.parquet")
    toks = TK.tokens(conv, id_col="conv_id", text_col="text", keep=("turn",))
    assert toks.columns == ["conv_id", "turn", "word"]
    tf = C.term_frequency(toks, id_col="conv_id")
    assert tf.agg(F.sum("tf")).first()[0] == toks.count()
