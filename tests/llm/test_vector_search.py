import numpy as np
import pytest
from pyspark.sql import functions as F

from wordmill.llm import vector_blocks
from wordmill.llm.exact_search import exact_top_k
from wordmill.llm.permutation_index import nearest

SCHEMA = "vec_id bigint, embedding array<float>, vector string"


def vectors(spark, n=600, d=16):
    data = np.random.default_rng(3).normal(size=(n, d)).astype(np.float32) / 4
    data[5] = data[6] = data[7]
    data[8] = 0
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(data)]
    odd = [(900, None, "x"), (920, [], "x"), (940, [1.0] * 3, "x"), (960, [None] * d, "x"), (980, [float("nan")] * d, "x"), (None, [0.0] * d, "x")]
    return data, spark.createDataFrame(rows + rows[:3] + odd, SCHEMA)


def test_exact_search_equals_all_scores(spark):
    data, df = vectors(spark)
    whole = np.floor(1024 * data.astype(float)).astype(np.int64)
    got = {}
    for r in exact_top_k(df, F.col("id") % 20 == 0).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(got) == set(range(0, 600, 20))
    for q, found in got.items():
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(len(data)), -scores)) if i != q][:10]
        assert found == {n + 1: (i, scores[i]) for n, i in enumerate(order)}


def test_index_recall_and_exact_scores(spark):
    data, df = vectors(spark)
    got = {}
    for r in nearest(df, F.col("id") % 20 == 0).collect():
        got.setdefault(r.query_id, {})[r.vec_id] = r.score
    assert set(got) == set(range(0, 600, 20))
    hits = 0
    for q, found in got.items():
        scores = data.astype(float) @ data[q].astype(float)
        scores[[q, 8]] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(found))
        assert len(found) == 20 and all(abs(scores[i] - s) < 1e-12 for i, s in found.items())
    assert hits >= 0.9 * 20 * len(got)


def test_few_or_no_vectors(spark):
    _, df = vectors(spark)
    few = df.where("vec_id in (0, 1, 2)")
    for search in (exact_top_k, nearest):
        rows = search(few, F.col("id") == 0).collect()
        assert sorted(r.vec_id for r in rows) == [1, 2] and sorted(r["rank"] for r in rows) == [1, 2]
        assert search(df.limit(0), F.col("id") == 0).count() == 0


@pytest.mark.parametrize("size", [1e5, 1e6])
def test_exact_search_with_large_components(spark, size):
    data = np.random.default_rng(4).normal(size=(300, 8)) * size / 10
    data[::7] /= size
    data[50], data[60] = size, data[61]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id bigint, embedding array<double>")
    whole = [[int(x) for x in np.floor(1024 * v).tolist()] for v in data]
    got = sorted(map(tuple, exact_top_k(df, F.col("id") % 50 == 0, k=5).collect()))
    want = []
    for q in range(0, 300, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in enumerate(whole) if i != q)
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert got == want


def test_a_score_beyond_64_bits_is_an_error(spark):
    df = spark.createDataFrame([(0, [1e12]), (1, [1e12])], "vec_id bigint, embedding array<double>")
    with pytest.raises(Exception, match="beyond 64 bits"):
        exact_top_k(df, F.col("id") == 0).collect()


def test_queries_are_not_copied_for_every_block(spark, monkeypatch):
    _, df = vectors(spark)
    whole = sorted(map(tuple, exact_top_k(df, F.col("id") % 20 == 0).collect()))
    for name, size in (("BLOCK", 8), ("QUERY_BLOCK", 4), ("HELD", 50)):
        monkeypatch.setattr(vector_blocks, name, size)
    found = exact_top_k(df, F.col("id") % 20 == 0)
    assert "explode" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, found.collect())) == whole
