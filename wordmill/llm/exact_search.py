"""Exact top-k search with vector approximations.

Every component is stored as the number of the cell that it lies in. The cells
alone give an upper bound of each row's score; exact vectors are then read in
the order of these bounds until no unread row can still enter the top k.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from wordmill.llm.vector_blocks import search, top, usable

CELLS = 256
# Exact vectors read per step.
STEP = 64
# Scores below this are exact in 64-bit whole numbers, and their bounds in doubles are close.
LARGEST_SCORE = float(1 << 62)


def approximations(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(cells, lowest, width): per component its cell number, where cells start, and their whole width."""
    lowest = data.min(axis=0)
    width = (data.max(axis=0) - lowest) // CELLS + 1
    return ((data - lowest) // width).astype(np.uint8), lowest, width


def best_by_bounds(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, data: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each query's ``k`` rows of highest integer inner product, without the query's own."""
    cells, lowest, width = approximations(data)
    # No component exceeds the upper edge of its cell or falls below the lower one.
    slack = np.maximum(queries, 0) @ (width - 1) + queries @ lowest
    weighted = (queries * width).astype(np.float64)
    bounds = weighted @ cells.T.astype(np.float64) + slack[:, None]
    bounds += 1 + 1e-12 * (np.abs(weighted).sum(axis=1) * CELLS + np.abs(slack))[:, None]
    found = []
    for own, query, bound in zip(query_ids, queries, bounds):
        bound[ids == own] = -np.inf
        read, scores, left = np.zeros(0, np.int64), np.zeros(0, np.int64), len(ids)
        least = -np.inf
        while left:
            step = min(max(STEP, len(read)), len(ids))
            nearest = np.argpartition(-bound, step - 1)[:step]
            nearest = nearest[(bound[nearest] >= least) & (bound[nearest] > -np.inf)]
            if not len(nearest):
                break
            read = np.concatenate([read, nearest])
            scores = np.concatenate([scores, data[nearest] @ query])
            bound[nearest] = -np.inf
            if len(scores) >= k:
                least = np.partition(scores, len(scores) - k)[len(scores) - k]
            left -= len(nearest)
        kept = top(scores, ids[read], k)
        found.append((read[kept], scores[kept]))
    return found


def best_by_long_numbers(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, data: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The same as ``best_by_bounds`` for whole numbers of any size, given as doubles.

    Rows whose score in doubles could still be among the best are multiplied
    as long numbers. A score that no 64-bit number holds is an error.
    """
    found = []
    for own, query in zip(query_ids, queries):
        with np.errstate(over="ignore", invalid="ignore"):
            rough, slack = data @ query, 1e-12 * (np.abs(data) @ np.abs(query))
        rough[~np.isfinite(slack)], slack[~np.isfinite(slack)] = 0, np.inf
        others = np.flatnonzero(ids != own)
        lows = np.sort((rough - slack)[others])
        left = others[(rough + slack)[others] >= (lows[-k] if len(lows) >= k else -np.inf)]
        whole = [int(x) for x in query.tolist()]
        exact = {i: sum(int(x) * y for x, y in zip(data[i].tolist(), whole)) for i in left.tolist()}
        best = sorted(exact, key=lambda i: (-exact[i], ids[i]))[:k]
        if any(not -(1 << 63) <= exact[i] < 1 << 63 for i in best):
            raise OverflowError(f"a score of vector {own} is beyond 64 bits")
        found.append((np.array(best, np.int64), np.array([exact[i] for i in best], np.int64)))
    return found


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` other rows with the highest integer inner product.

    Components count as floor(scale * x). ``is_query`` is a condition on the
    column ``id``. See ``usable`` for rows that take no part. Components so
    large that scores could exceed 64 bits are multiplied as long numbers; the
    job fails if a score to be returned doesn't fit.
    """

    def best(query_ids, queries, ids, data):
        queries, data = np.floor(scale * queries), np.floor(scale * data)
        largest = (np.abs(queries).max(axis=0) + 1) @ (np.abs(data).max(axis=0) + 1) if len(queries) and len(data) else 0.0
        # The cells' edges lie a little further out than the components.
        if 8 * largest < LARGEST_SCORE:
            return best_by_bounds(query_ids, queries.astype(np.int64), ids, data.astype(np.int64), k)
        return best_by_long_numbers(query_ids, queries, ids, data, k)

    return search(usable(vectors, id_col, vector_col, zero=True), is_query, best, k, "bigint")
