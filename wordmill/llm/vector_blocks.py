"""Blocks of vectors: searching a query set against all rows, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.llm.runs import keyed_runs
from wordmill.llm.saving import saved

BLOCK = 8192
QUERY_BLOCK = 2048
# Results that a task holds before it thins them out to the best of each query.
HELD = 2_000_000


def usable(vectors: DataFrame, id_col: str, vector_col: str, zero: bool) -> DataFrame:
    """(id, vector): the rows that can be compared.

    Left out are null ids, null vectors, vectors with null or non-finite
    components, unless ``zero`` also those of zeros alone, and vectors whose
    length isn't the table's most frequent one (the smaller of two).
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col(id_col).isNotNull() & vector.isNotNull() & finite)
    if not zero:
        kept = kept.where(F.exists(vector, lambda x: x != 0))
    kept = kept.select(F.col(id_col).cast("bigint").alias("id"), vector.cast("array<double>").alias("vector"))
    sizes = kept.where(F.size("vector") > 0).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return kept.where(F.size("vector") == (sizes.n if sizes else 0))


def packed(rows: DataFrame, size: int, name: str) -> DataFrame:
    """(name, ids binary, data binary): rows of (id, vector) dealt by id into blocks of about ``size``; an id counts once."""
    blocks = max(1, -(-rows.count() // size))
    keyed = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("key"), "id", "vector")

    def run(batches):
        for table in keyed_runs(batches, 1):
            keys = table[0].to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for start, end in zip(bounds, bounds[1:]):
                part = table.slice(start, end - start).combine_chunks()
                ids, first = np.unique(part["id"].to_numpy(), return_index=True)
                data = part["vector"].combine_chunks().flatten().to_numpy().reshape(end - start, -1)[first]
                yield pa.record_batch([pa.array([keys[start]]), pa.array([ids.tobytes()], pa.binary()), pa.array([data.tobytes()], pa.binary())], names=[name, "ids", "data"])

    sorted_rows = keyed.repartition("key").sortWithinPartitions("key", "id")
    return saved(sorted_rows.mapInArrow(run, f"{name} bigint, ids binary, data binary"), name)


# (queries, rows) -> for each query the positions and scores of its best rows in the block
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], list[tuple[np.ndarray, np.ndarray]]]


def search(rows: DataFrame, is_query: Column, best: Search, k: int, score: str) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best rows of each query over all blocks, ties to the smaller id.

    ``best`` gets ids and vectors of a block of queries and of a block of rows.
    It returns each query's best rows in the block, without the query itself.
    """
    rows = saved(rows, "vectors")
    blocks, queries = packed(rows, BLOCK, "block"), packed(rows.where(is_query), QUERY_BLOCK, "query_block")
    # Every block of queries meets every block of rows; neither is copied for it.
    pairs = blocks.select("ids", "data").crossJoin(queries.select(F.col("ids").alias("query_ids"), F.col("data").alias("query_data")))

    def run(batches):
        names, found, size = ["query_id", "vec_id", "score"], [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                ids, data, query_ids, query_data = (np.frombuffer(c[row].as_py(), t) for c, t in zip(batch.columns, ("i8", "f8", "i8", "f8")))
                for query, (at, scores) in zip(query_ids, best(query_ids, query_data.reshape(len(query_ids), -1), ids, data.reshape(len(ids), -1))):
                    found.append((np.full(len(at), query), ids[at], scores))
                    size += len(at)
            if size > HELD:
                found = [best_of_each(found, k)]
                size = len(found[0][0])
                if 2 * size > HELD:
                    yield pa.record_batch(found.pop(), names=names)
                    size = 0
        if found:
            yield pa.record_batch(best_of_each(found, k), names=names)

    found = pairs.mapInArrow(run, f"query_id bigint, vec_id bigint, score {score}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_of_each(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], k: int) -> list[np.ndarray]:
    """Query ids, ids and scores of each query's ``k`` highest scores, ties to the smaller id."""
    queries, ids, scores = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((ids, -scores, queries))
    queries = queries[order]
    kept = np.arange(len(order)) - np.searchsorted(queries, queries) < k
    return [queries[kept], ids[order][kept], scores[order][kept]]


def top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        kept = np.flatnonzero(scores >= least)
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]
