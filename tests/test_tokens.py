
from wordmill.operators.tokens import filter_tokens, remove_stop_words, tokenize, tokens
from tests.conftest import DOCS_DDL


def words_of(spark, text):
    df = spark.createDataFrame([("x", text)], DOCS_DDL)
    return [r.word for r in tokens(df).collect()]


def pieces_of(spark, text):
    df = spark.createDataFrame([("x", text)], DOCS_DDL)
    return [r.piece for r in tokenize(df).collect()]


def test_punctuation_splits_words(spark):
    assert words_of(spark, "Don't stop-me now") == ["don", "t", "stop", "me", "now"]


def test_accented_and_underscored_runs_are_dropped_whole(spark):
    assert words_of(spark, "foo_bar café 3.14") == ["3", "14"]


def test_runs_keep_marks_underscores_and_other_scripts(spark):
    assert pieces_of(spark, "Don't café foo_bar 3.14") == ["don", "t", "café", "foo_bar", "3", "14"]


def test_empty_null_and_blank_lines_give_nothing(spark):
    for text in ["", None, "   ", "\t \r", "--- *** ---"]:
        assert words_of(spark, text) == []


def test_digits_are_words(spark):
    assert words_of(spark, "1 cat cat dog 007") == ["1", "cat", "cat", "dog", "007"]


def test_dotted_capital_i_lowercases_with_combining_dot(spark):
    assert pieces_of(spark, "İstanbul") == ["i̇stanbul"]
    assert words_of(spark, "İstanbul Is") == ["is"]


def test_final_sigma(spark):
    assert pieces_of(spark, "ΟΔΟΣ ΣΑΣ Σ") == ["οδος", "σας", "σ"]


def test_mark_cannot_start_a_run(spark):
    assert pieces_of(spark, "-́abc x́y") == ["abc", "x́y"]


def test_decomposed_accent_drops_word(spark):
    assert words_of(spark, "café cafe") == ["cafe"]


def test_ascii_case_does_not_matter(spark):
    assert words_of(spark, "The CAT") == words_of(spark, "the cat")


def test_small_corpus_tokens(spark, small_corpus):
    got = sorted((r.doc_id, r.word) for r in tokens(small_corpus, keep=()).collect())
    assert got == sorted(
        [("a", "the")] * 3 + [("a", "cat")] * 2 + [("a", "dog")]
        + [("b", "the"), ("b", "dog"), ("b", "s"), ("b", "bone"), ("b", "42")]
    )


def test_remove_stop_words_is_exact_and_keeps_repeats(spark, small_corpus):
    # Made-up skip entries: only 'the' can match; the others differ in case, spacing or punctuation.
    skip = spark.createDataFrame([("the",), ("AND",), (" cat",), ("d.g",)], "entry string")
    kept = remove_stop_words(tokens(small_corpus, keep=()), skip)
    assert sorted(r.word for r in kept.collect()) == ["42", "bone", "cat", "cat", "dog", "dog", "s"]
    assert kept.columns == ["doc_id", "word"]


def test_no_skip_list_keeps_everything(spark, small_corpus):
    toks = tokens(small_corpus, keep=())
    assert remove_stop_words(toks, None).count() == toks.count() == 11


def test_filter_keeps_only_ascii_runs(spark):
    df = spark.createDataFrame([("x", 0, p) for p in ["abc", "ab_c", "café", "ωμέγα", "١٢", "a1"]], "doc_id string, offset bigint, piece string")
    assert [r.word for r in filter_tokens(df).collect()] == ["abc", "a1"]
