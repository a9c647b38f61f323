"""Related documents, topics and phrases against plain versions."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from wordmill import table_jobs
from wordmill.functions.text import word_runs
from wordmill.operators import phrases
from wordmill.operators.topics import topic_model, topic_shares


def vectors(tf, n_documents):
    """Unit tf-idf weights per document."""
    df = Counter(r.word for r in tf)
    found = defaultdict(dict)
    for r in tf:
        found[r.doc_id][r.word] = r.tf * math.log(n_documents / df[r.word])
    for v in found.values():
        length = math.sqrt(sum(x * x for x in v.values()))
        v.update({w: x / length for w, x in v.items()} if length else {})
    return found


def cosine(a, b):
    return sum(x * b.get(w, 0.0) for w, x in a.items())


def test_related_documents_reach_nearly_all_similarity(spark, data_root):
    folder = f"{data_root}/sf0.01"
    tf = table_jobs.term_frequency(spark, folder).collect()
    found = vectors(tf, table_jobs.current_corpus(spark, folder).select("doc_id").distinct().count())
    best = sum(sum(sorted((cosine(v, w) for e, w in found.items() if e != d), reverse=True)[:10]) for d, v in found.items())
    got = table_jobs.related_documents(spark, folder).collect()
    assert 0.9 * best <= sum(r.similarity for r in got) <= best + 1e-6
    assert all(abs(r.similarity - cosine(found[r.doc_id], found[r.other_id])) < 1e-9 for r in got)
    assert max(Counter(r.doc_id for r in got).values()) == 10
    assert len({(r.doc_id, r.other_id) for r in got}) == len(got) and all(r.doc_id != r.other_id for r in got)


def test_topics_explain_the_words_better_than_one_mix(spark, scratch):
    # Three made-up subjects with words of their own, and one document with words of two.
    rng = np.random.default_rng(2)
    subjects = [[f"{s}{i}" for i in range(30)] for s in "abc"]
    rows = [(w, f"d{i}", int(n)) for i in range(45) for w, n in Counter(rng.choice(subjects[i % 3], 80).tolist()).items()]
    rows += [("a1", "mixed", 10), ("b1", "mixed", 10)]
    tf = spark.createDataFrame(rows, "word string, doc_id string, tf long")
    docs = spark.createDataFrame([(f"d{i}",) for i in range(45)] + [("mixed",), ("empty",)], "doc_id string")
    got = topic_model(tf, docs, 3, f"{scratch}/shares").collect()
    words = sorted({r[0] for r in rows})
    weights = np.zeros((len(words), 3))
    for r in got:
        weights[words.index(r.word), r.topic] = r.weight
    assert len(got) == 3 * len(words) and weights.min() >= 0 and np.allclose(weights.sum(axis=0), 1)
    total, gain = Counter(), 0.0
    for w, _, n in rows:
        total[w] += n
    for doc in {r[1] for r in rows}:
        own = {w: n for w, d, n in rows if d == doc}
        at, n = [words.index(w) for w in own], np.array(list(own.values()), float)
        mixed = weights[at] @ topic_shares(n, weights[at])
        gain += float(n @ (np.log(mixed) - np.log([total[w] / total.total() for w in own])))
    assert gain / total.total() > 0.9 * math.log(3)
    shares = spark.read.parquet(f"{scratch}/shares").collect()
    assert {r.doc_id for r in shares} == {f"d{i}" for i in range(45)} | {"mixed", "empty"}
    mixed = sorted(r.share for r in shares if r.doc_id == "mixed")
    assert mixed[0] < 0.05 and mixed[1] > 0.4


def test_topics_of_no_words(spark):
    assert topic_model(spark.createDataFrame([], "word string, doc_id string, tf long"), spark.createDataFrame([("a",)], "doc_id string")).collect() == []


@pytest.mark.parametrize("stretch", [1 << 20, 200])
def test_phrases_equal_a_scan_of_the_words(spark, data_root, monkeypatch, stretch):
    monkeypatch.setattr(phrases, "STRETCH_BYTES", stretch)
    corpus = table_jobs.current_corpus(spark, f"{data_root}/sf0.001")
    docs = defaultdict(list)
    for r in sorted(corpus.select("doc_id", "offset", word_runs("text").alias("runs")).collect()):
        docs[r.doc_id] += [(w, r.offset) for w in r.runs]
    asked = set()
    for runs in docs.values():
        words = [w for w, _ in runs]
        first = next((i for i in range(len(words) - 3) if all(re.fullmatch("[a-z0-9]+", w) for w in words[i : i + 4])), None)
        if first is not None:
            asked |= {" ".join(words[first : first + n]) for n in (2, 3, 4)}
    want = {}
    for doc, runs in docs.items():
        for i, (_, offset) in enumerate(runs):
            for phrase in {" ".join(w for w, _ in runs[i : i + n]) for n in (2, 3, 4)} & asked:
                n, first = want.get((phrase, doc), (0, offset))
                want[phrase, doc] = (n + 1, first)
    got = phrases.search_opening_phrases(corpus).collect()
    assert {(r.phrase, r.doc_id): (r.n_hits, r.first_offset) for r in got} == want and len(got) == len(want)


def test_phrases_across_lines_and_dropped_runs(spark):
    rows = [("a", 0, "The"), ("a", 4, " "), ("a", 6, "old, OLD"), ("a", 20, "old man"), ("b", 0, "the café old old")]
    lines = phrases.lines_with_following(spark.createDataFrame(rows, "doc_id string, offset bigint, text string"), 2)
    asked = spark.createDataFrame([("old old",), ("the old old",), ("man",), ("old man the",)], "phrase string")
    got = {tuple(r) for r in phrases.phrase_search(lines, asked).collect()}
    assert got == {("old old", "a", 2, 6), ("the old old", "a", 1, 0), ("man", "a", 1, 20), ("old old", "b", 1, 0)}
