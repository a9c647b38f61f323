"""Approximate nearest neighbours by a permutation index.

A vector is represented by its nearest pivots in order. Each pivot has an
inverted file of the vectors that list it, with its place in their order. A
query adds up the places over the files of its own pivots, which gives the
footrule distance of the two orders (a pivot missing in one counts as last).
The vectors nearest by this distance are ranked again by exact inner product.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.llm.vector_blocks import search, top, usable

PIVOTS = 256
# Nearest pivots that represent a vector.
LISTED = 32
# Share of the rows that is ranked again. Vectors without any cluster
# structure need about half of them for a recall of 0.9.
RERANKED = 0.6


def pivots_of(rows: DataFrame) -> np.ndarray:
    """Up to PIVOTS different vectors of unit length, from a bounded sample by hash of the id."""
    sample = rows.orderBy(F.xxhash64("id", F.lit(5)), "id").limit(4 * PIVOTS).collect()
    if not sample:
        return np.zeros((0, 0))
    vectors = np.array([r.vector for r in sample])
    _, first = np.unique(vectors, axis=0, return_index=True)
    vectors = vectors[np.sort(first)[:PIVOTS]]
    return vectors / np.abs(vectors).max(axis=1, keepdims=True)


def orders(data: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    scaled = pivots / np.linalg.norm(pivots, axis=1, keepdims=True)
    return np.argsort(-(data @ scaled.T), axis=1, kind="stable")[:, :LISTED]


def inverted_files(order: np.ndarray, pivots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pivot the rows that list it and its place in their order."""
    flat = order.ravel()
    by_pivot = np.argsort(flat, kind="stable")
    bounds = np.searchsorted(flat[by_pivot], np.arange(pivots + 1))
    rows, places = np.divmod(by_pivot, order.shape[1])
    return [(rows[s:e], places[s:e].astype(np.int16)) for s, e in zip(bounds, bounds[1:])]


def best_by_order(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, data: np.ndarray, pivots: np.ndarray, k: int, reranked: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each query's ``k`` rows of highest inner product among those nearest by footrule distance."""
    files = inverted_files(orders(data, pivots), len(pivots))
    asking = inverted_files(orders(queries, pivots), len(pivots))
    distance = np.zeros((len(queries), len(ids)), np.int16)
    for (rows, places), (asked, wanted) in zip(files, asking):
        if len(rows) and len(asked):
            distance[np.ix_(asked, rows)] += np.abs(wanted[:, None] - places) - np.int16(LISTED)
    candidates = min(len(ids), max(10 * k, round(reranked * len(ids))))
    found = []
    for own, query, apart in zip(query_ids, queries, distance):
        near = np.argpartition(apart, candidates - 1)[:candidates]
        near = near[ids[near] != own]
        scores = data[near] @ query
        # The exact measure, summed alike for every row.
        kept = near[top(scores, ids[near], k)]
        found.append((kept, (data[kept] * query).sum(axis=1)))
    return found


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, reranked: float = RERANKED, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): about the ``k`` other rows with the highest inner product for each query.

    ``is_query`` is a condition on the column ``id``. See ``usable`` for rows
    that take no part; vectors of zeros are among them.
    """
    rows = usable(vectors, id_col, vector_col, zero=False)
    pivots = pivots_of(rows)

    def best(query_ids, queries, ids, data):
        return best_by_order(query_ids, queries, ids, data, pivots, k, reranked)

    return search(rows, is_query, best, k, "double")
