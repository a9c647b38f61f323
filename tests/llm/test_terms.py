"""Language profiles, the source audit and the lexical search, against held-out labels and plain versions."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import ODD_TEXTS
from wordmill.llm import languages, lexical_search, source_divergence
from wordmill.llm.perfect_hash import perfect_hash

LETTER_RUN = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
WORD_RUN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(pattern, text):
    return [w.translate(LOWER) for w in pattern.findall(text or "")]


def test_ngram_counts_equal_plain_ones(monkeypatch):
    text = "Été à l'ÉCOLE, 12 x\n\nabcabc"
    want = Counter()
    for word in ["été", "à", "l", "école", "x", "abcabc"]:
        framed = f" {word} "
        want.update(word)
        want.update(framed[i : i + n] for n in (2, 3) for i in range(len(framed) - n + 1))

    def spelled(key):
        points = [key >> 42, key >> 21 & 0x1FFFFF, key & 0x1FFFFF]
        return "".join(chr(p) for p in points if p)

    for part in (1 << 20, 3):
        monkeypatch.setattr(languages, "PART", part)
        keys, counts = languages.ngram_counts(text)
        assert {spelled(int(k)): int(n) for k, n in zip(keys, counts)} == want


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    profiles = languages.learn(docs.where(~held_out), sample=100)
    found = languages.identify(docs.where(held_out), profiles).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found) > 100
    assert all(0 <= r.score <= 1 for r in found)


def test_languages_of_odd_texts_and_without_labels(spark, odd_documents):
    profiles = languages.learn(spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "xx"), ("x", None)], "text string, lang string"))
    assert profiles.languages == ["de", "en"]
    found = languages.identify(odd_documents, profiles).collect()
    assert len(found) == len(ODD_TEXTS) + 1
    for row in found:
        has_letter = any(c.isalpha() for c in ODD_TEXTS[row.doc_id] or "")
        assert (row.lang_pred == "und") == (not has_letter)
    empty = languages.learn(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in languages.identify(odd_documents, empty).collect()} == {"und"}


def test_perfect_hash_numbers_its_terms_and_no_others():
    keys = [b"%d" % i for i in range(5000)]
    built = perfect_hash(pa.array(keys, pa.binary()), source_divergence.hashed(keys))
    asked = keys + [b"x%d" % i for i in range(500)]
    numbers = built.numbers(pa.array(asked, pa.binary()), source_divergence.hashed(asked))
    assert sorted(numbers[:5000]) == list(range(5000)) and set(numbers[5000:]) == {-1}
    # Terms with equal hashes keep numbers of their own.
    same = np.array([1, 1, 2], np.uint64)
    numbers = perfect_hash(pa.array(keys[:3], pa.binary()), same).numbers(pa.array(keys[:3], pa.binary()), same)
    assert sorted(numbers) == [0, 1, 2]


def plain_divergence(rows, least):
    df, groups, found = defaultdict(Counter), defaultdict(Counter), []
    for _, text, lang, source in rows:
        df[lang or ""].update(set(words(LETTER_RUN, text)))
        groups[lang or "", source or ""].update(words(LETTER_RUN, text))
    for lang, seen in df.items():
        kept = [w for w, n in seen.items() if n >= least]
        own = {s: c for (g, s), c in groups.items() if g == lang}

        def shares(counts):
            total = sum(counts[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10**9 * (counts[w] + 2) // total for w in kept}

        def apart(p, q, w):
            return (p[w] - q[w]) ** 2 // (p[w] + q[w])

        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = sorted((-sum(apart(p[s], p[o], w) for w in kept), o.encode(), o) for o in own if o != s)
            terms = sorted((-apart(p[s], q, w), w.encode(), w) for w in kept if own[s][w] and p[s][w] > q[w])[:10]
            found += [(lang, s, part, item, -v, i + 1) for part, ranked in (("pair", pairs), ("term", terms)) for i, (v, _, item) in enumerate(ranked)]
    return sorted(found)


@pytest.mark.parametrize("small", [False, True])
def test_source_divergence_equals_plain_version(spark, monkeypatch, small):
    if small:
        # Many shards, portions and blocks.
        for name, value in (("SHARD_TERMS", 5), ("PASS_TERMS", 12), ("CELLS", 12), ("HELD_COUNTERS", 10), ("HELD_TERMS", 20)):
            monkeypatch.setattr(source_divergence, name, value)
    rng = np.random.default_rng(5)
    vocabulary = ["The", "the", "Éa", "éa", "a1b", "日本", "x_y", *(chr(97 + i) * 3 for i in range(26))]
    rows = [(i, " ".join(rng.choice(vocabulary, rng.integers(0, 30))), str(rng.choice(["en", "de"])), str(rng.choice(["s1", "s2", "s3"]))) for i in range(80)]
    rows += [(90, None, None, None), (91, "", "fr", "s1"), (92, "aaa", "fr", None), (92, "aaa", "fr", None), (93, "aaa " * 5000, "en", "s9")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string").withColumn("term", F.lit("x")).withColumn("n", F.lit(1))
    got = sorted(map(tuple, source_divergence.source_divergence(docs, least=3).collect()))
    assert got == plain_divergence(rows, 3) and len(got) > 50


def test_source_divergence_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id int, text string, lang string, source string")
    assert source_divergence.source_divergence(docs).collect() == []


def plain_ranking(docs, items, k):
    docs = [(i, Counter(words(WORD_RUN, t))) for i, t in docs]
    docs = [(i, sum(c.values()), c) for i, c in docs if c]
    n, length = len(docs), sum(size for _, size, _ in docs)
    df = Counter(w for _, _, c in docs for w in c)
    found = []
    for item, text in items:
        asked = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) for w in words(WORD_RUN, text)}
        scored = []
        for i, size, c in docs:
            m = 50 + 50 * size * n // length
            score = sum(weight * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w, weight in asked.items())
            if score > 0 and i is not None:
                scored.append((-score, i))
        found += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k])]
    return sorted(found)


@pytest.mark.parametrize("small", [False, True])
def test_ranked_documents_equal_plain_ranking(spark, monkeypatch, small):
    if small:
        for name, value in (("LEAF", 2), ("CELLS", 400), ("PASS_BYTES", 60)):
            monkeypatch.setattr(lexical_search, name, value)
    rng = np.random.default_rng(6)
    vocabulary = ["The", "É", "é", "7", *(chr(97 + i) for i in range(20))]
    docs = [(i, " ".join(rng.choice(vocabulary, rng.integers(1, 25), p=np.arange(24, 0, -1) / 300))) for i in range(150)]
    # Copies, repeated rows and odd texts.
    docs += [(200 + i, docs[3][1]) for i in range(40)] + docs[:2] + [(None, "the a b")] + [(300 + i, t) for i, t in enumerate(ODD_TEXTS)]
    items = [(i, " ".join(rng.choice(vocabulary, 6))) for i in range(12)] + [(20, docs[3][1]), (21, None), (22, ""), (23, "unheard"), (24, "THE the tHe")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("item_id", F.lit(1)).withColumn("score", F.lit(1))
    got = lexical_search.rank_documents(table, spark.createDataFrame(items, "item_id bigint, text string"), k=20)
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, items, 20)


def test_ranking_without_documents_or_items(spark):
    docs, items = spark.createDataFrame([], "doc_id bigint, text string"), spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert lexical_search.rank_documents(docs, items).collect() == []
    assert lexical_search.rank_documents(items.toDF("doc_id", "text"), docs.toDF("item_id", "text")).collect() == []
