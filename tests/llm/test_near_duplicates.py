import random

from tests.llm.conftest import ODD_TEXTS
from wordmill.llm.components import connected_components
from wordmill.llm.near_duplicates import near_duplicate_classes


def sets_of(text, words):
    parts = (text or "").encode().lower().split()
    size = min(words, len(parts))
    return {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if parts else set()


def classes_of(texts, words):
    """The smallest reachable id of each text, by comparing all pairs."""
    sets = {i: sets_of(t, words) for i, t in texts.items()}
    root = {i: i for i in texts}
    for i in texts:
        for j in texts:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= 80 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in texts}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}


def test_classes_equal_those_of_all_pairs(spark):
    chance = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = {}
    for i in range(0, 240, 6):
        words = chance.choices(vocabulary, k=120)
        for j in range(6):
            copy = words[:]
            for _ in range(j * 2):
                copy[chance.randrange(len(copy))] = chance.choice(vocabulary)
            texts[i + j] = " ".join(copy).upper() if j == 1 else " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    assert result(near_duplicate_classes(docs, words=2)) == classes_of(texts, 2)


def test_a_large_group_and_its_outliers(spark):
    """A base text with more variants than are compared at once, and some that only resemble single variants."""
    chance = random.Random(6)
    base = [f"w{i}" for i in range(150)]
    texts = {0: " ".join(base)}
    for i in range(1, 400):
        copy = base[:]
        for _ in range(3):
            copy[chance.randrange(150)] = f"x{i}"
        texts[i] = " ".join(copy)
    for i in range(400, 405):
        texts[i] = texts[i - 300] + " " + " ".join(f"tail{k}" for k in range(30))
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    assert result(near_duplicate_classes(docs, words=2)) == classes_of(texts, 2)


def test_odd_rows(spark, odd_documents):
    found = result(near_duplicate_classes(odd_documents))
    assert found == classes_of(dict(enumerate(ODD_TEXTS)), 5)
    assert near_duplicate_classes(odd_documents.limit(0)).count() == 0


def test_rows_without_an_id_are_kept(spark):
    rows = [(None, "only here"), (None, "one two three"), (None, None), (1, "one two three"), (2, "one two three")]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1, 1, True), (2, 1, 1, False), (None, 0, None, True), (None, 1, None, True), (None, 1, None, True)]
