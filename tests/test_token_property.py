"""The Spark tokenizer against a plain-Python statement of the token rule on random text."""

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wordmill.operators.tokens import tokenize, tokens

RUN = regex.compile(r"[\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*")
TOKEN = regex.compile(r"[a-z0-9]+")

# Characters that exercise every branch of the rule: ASCII letters and digits, '_', accented
# letters composed and decomposed, a lone combining mark, Greek with capital sigma, Cyrillic,
# Arabic-Indic digits, the dotted capital I, apostrophes, hyphens, dots, spaces, tabs and CR.
ALPHABET = list("abcXYZ019_éÉ") + ["é", "́", "Σ", "σ", "Δ", "ж", "Ж", "٣", "İ", "'", "-", ".", " ", "\t", "\r", "ﬁ"]


def python_runs(text: str) -> list[str]:
    return RUN.findall(text.lower())


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(ALPHABET), max_size=30).map("".join), min_size=1, max_size=12))
def test_tokenizer_matches_python_rule(spark, lines):
    df = spark.createDataFrame([("d", i, t) for i, t in enumerate(lines)], "doc_id string, offset bigint, text string")
    got_runs = sorted((r.offset, r.piece) for r in tokenize(df).collect())
    want_runs = sorted((i, p) for i, t in enumerate(lines) for p in python_runs(t))
    assert got_runs == want_runs
    got = sorted((r.offset, r.word) for r in tokens(df).collect())
    want = sorted((i, p) for i, p in want_runs if TOKEN.fullmatch(p))
    assert got == want
