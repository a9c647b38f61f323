
from wordmill.operators import counts as C
from wordmill.operators.tokens import remove_stop_words, tokens


def test_word_count_and_ranking(spark, small_corpus):
    counts = C.word_count(tokens(small_corpus))
    got = {r.word: r.freq for r in counts.collect()}
    assert got == {"the": 4, "cat": 2, "dog": 2, "42": 1, "bone": 1, "s": 1}
    ranked = [(r.rank, r.word, r.freq) for r in C.rank_stop_words(C.stop_words(counts, 0)).orderBy("rank").collect()]
    assert ranked == [(1, "the", 4), (2, "cat", 2), (3, "dog", 2), (4, "42", 1), (5, "bone", 1), (6, "s", 1)]


def test_threshold_is_strict(spark, small_corpus):
    counts = C.word_count(tokens(small_corpus))
    assert [r.word for r in C.stop_words(counts, 2).collect()] == ["the"]
    assert C.stop_words(counts, 4).count() == 0


def test_top_k_takes_ties_in_word_order(spark, small_corpus):
    stop = C.stop_words(C.word_count(tokens(small_corpus)), 1)
    assert [(r.rank, r.word) for r in C.top_k_stop_words(stop, 2).collect()] == [(1, "the"), (2, "cat")]
    assert C.top_k_stop_words(C.stop_words(C.word_count(tokens(small_corpus)), 3), 10).count() == 1


def test_document_word_count(spark, small_corpus):
    skip = spark.createDataFrame([("the",)], "entry string")
    kept = remove_stop_words(tokens(small_corpus), skip)
    for doc, n in [("a", 3), ("b", 4), ("c", 0), ("d", 0), ("zz", 0), (None, 0), ("", 0)]:
        rows = C.document_word_count(kept, doc).collect()
        assert [(r.doc_id, r.n_words) for r in rows] == [(doc, n)]
    all_docs = {r.doc_id: r.n_words for r in C.document_word_counts(small_corpus, kept).collect()}
    assert all_docs == {"a": 3, "b": 4, "c": 0, "d": 0}


def test_term_frequency_and_document_frequency(spark, small_corpus):
    toks = tokens(small_corpus)
    tf = {(r.word, r.doc_id): r.tf for r in C.term_frequency(toks).collect()}
    assert tf[("the", "a")] == 3 and tf[("cat", "a")] == 2 and tf[("the", "b")] == 1
    assert sum(tf.values()) == toks.count()
    df = {r.word: (r.df, r.cf) for r in C.document_frequency(toks).collect()}
    assert df["the"] == (2, 4) and df["cat"] == (1, 2) and df["dog"] == (2, 2)


def test_top_words_per_document(spark, small_corpus):
    tf = C.term_frequency(tokens(small_corpus))
    got = [(r.doc_id, r.rank, r.word, r.tf) for r in C.top_words_per_document(tf, 2).orderBy("doc_id", "rank").collect()]
    assert got == [("a", 1, "the", 3), ("a", 2, "cat", 2), ("b", 1, "42", 1), ("b", 2, "bone", 1)]


def test_counts_do_not_depend_on_partitioning(spark, small_corpus):
    a = {tuple(r) for r in C.word_count(tokens(small_corpus.repartition(1))).collect()}
    b = {tuple(r) for r in C.word_count(tokens(small_corpus.repartition(7, "text"))).collect()}
    assert a == b
