"""Ranked lexical search over tries of documents.

Only terms that some item asks for matter, so a document is cut down to these,
from the most frequent to the rarest. Documents that start with the same terms
share a path of a trie. Every node knows the highest count of each term and
the lowest length below it, so no document below can score more than its node's
bound. Each item walks the tries depth first and leaves out every branch whose
bound is beaten by the results found so far.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.llm.saving import saved
from wordmill.llm.terms import DIGITS, LETTERS, term_table, terms

TABLE = term_table(LETTERS + DIGITS)
# Bytes of item texts that are searched for at once; more items take further passes over the documents.
PASS_BYTES = 1 << 20
# Cells of a trie's table of counts, documents times terms.
CELLS = 1 << 23
# Documents below which a branch isn't split any further.
LEAF = 32


@dataclass(frozen=True)
class Trie:
    """Documents sorted by their terms, and the nodes over them; node 0 is the root.

    A node covers the documents from ``low`` up to ``high``. ``most`` holds its
    highest count per term and ``least`` its lowest length figure.
    """

    ids: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray
    low: list[int]
    high: list[int]
    children: list[list[int]]
    most: np.ndarray
    least: np.ndarray


def shared_starts(paths: list[bytes]) -> np.ndarray:
    """How many terms each path shares with the one before it; terms take 4 bytes."""
    return np.array([0] + [len(os.path.commonprefix([a, b])) // 4 for a, b in zip(paths, paths[1:])])


def branches(shared: np.ndarray, low: int, high: int) -> list[tuple[int, int]]:
    """The parts into which the sorted documents from ``low`` to ``high`` fall after their common terms.

    Neighbouring parts are joined while they hold no more than ``LEAF`` documents together.
    """
    inner = shared[low + 1 : high]
    cuts = (np.flatnonzero(inner == inner.min()) + low + 1).tolist()
    parts = [(low, cuts[0])]
    for start, end in zip(cuts, [*cuts[1:], high]):
        if end - parts[-1][0] <= LEAF:
            parts[-1] = (parts[-1][0], end)
        else:
            parts.append((start, end))
    return parts


def build_trie(ids: np.ndarray, lengths: np.ndarray, paths: list[bytes], tfs: list[bytes], n_terms: int) -> Trie:
    """The trie of documents given by id, length figure, terms in order of frequency and the terms' counts."""
    order = sorted(range(len(ids)), key=lambda i: (paths[i], ids[i]))
    ids, lengths = ids[order], lengths[order]
    counts = np.zeros((len(order), n_terms), np.int64)
    for row, i in enumerate(order):
        counts[row, np.frombuffer(paths[i], ">u4").astype(np.int64)] = np.frombuffer(tfs[i], np.int64)
    shared = shared_starts([paths[i] for i in order])
    low, high, children = [0], [len(order)], [[]]
    node = 0
    while node < len(low):
        start, end = low[node], high[node]
        if end - start > LEAF:
            for part in branches(shared, start, end):
                children[node].append(len(low))
                low.append(part[0])
                high.append(part[1])
                children.append([])
        node += 1
    most = np.zeros((len(low), n_terms), np.int64)
    least = np.zeros(len(low), np.int64)
    # Children come after their parent.
    for node in reversed(range(len(low))):
        below = children[node]
        most[node] = most[below].max(axis=0) if below else counts[low[node] : high[node]].max(axis=0)
        least[node] = least[below].min() if below else lengths[low[node] : high[node]].min()
    return Trie(ids, lengths, counts, low, high, children, most, least)


def scores(tf: np.ndarray, length: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scores of rows of term counts; they grow with a count and fall with the length figure, which makes them bounds for nodes."""
    return (1_000_000_000 * tf // (1000 * tf + 20 * length[:, None])) @ weights


def best_of(ids: np.ndarray, found: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores above 0 with their ids, ties to the smaller id."""
    kept = np.lexsort((ids, -found))[:k]
    kept = kept[found[kept] > 0]
    return ids[kept], found[kept]


def search_trie(trie: Trie, asked: np.ndarray, weights: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``best``, (ids, scores) of an item's best documents elsewhere, brought up to date with the trie's documents."""
    bounds = scores(trie.most[:, asked], trie.least, weights)
    stack = [0]
    while stack:
        node = stack.pop()
        # A document with the same score as the last one could still have a smaller id.
        if bounds[node] <= 0 or (len(best[0]) == k and bounds[node] < best[1][-1]):
            continue
        if trie.children[node]:
            # The most promising branch is walked first.
            stack.extend(sorted(trie.children[node], key=lambda n: bounds[n]))
            continue
        rows = slice(trie.low[node], trie.high[node])
        found = scores(trie.counts[rows][:, asked], trie.lengths[rows], weights)
        best = best_of(np.concatenate([best[0], trie.ids[rows]]), np.concatenate([best[1], found]), k)
    return best


def restricted_vectors(docs: DataFrame, places: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """(id, n, terms, tfs) of every document: the number of its terms, and the asked ones among them with their counts."""
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches):
        for batch in batches:
            sizes, found, tfs = [], [], []
            for text in batch[1]:
                words = terms(text.as_py(), TABLE)
                own = sorted((places[w], n) for w, n in Counter(words).items() if w in places)
                sizes.append(len(words))
                found.append([p for p, _ in own])
                tfs.append([n for _, n in own])
            yield pa.record_batch(
                [batch[0], pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(tfs, pa.list_(pa.int64()))],
                names=["id", "n", "terms", "tfs"],
            )

    return saved(rows.mapInArrow(run, "id bigint, n bigint, terms array<int>, tfs array<bigint>"), "restricted")


def search_part(docs: DataFrame, items: list[tuple], k: int, id_col: str, text_col: str) -> DataFrame:
    """(item, doc_id, score): candidates that include the best ``k`` documents of each (id, text) of ``items``."""
    asked = [sorted(set(terms(text.encode(), TABLE))) for _, text in items]
    vocabulary = sorted({w for words in asked for w in words})
    vectors = restricted_vectors(docs, {w: i for i, w in enumerate(vocabulary)}, id_col, text_col)
    total, length = vectors.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(vocabulary), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    # From here on a term is known by its place in the order of frequency.
    order = np.argsort(-df, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    weights = weights[order]
    index = {w: int(place[i]) for i, w in enumerate(vocabulary)}
    wanted = [np.array([index[w] for w in words], np.int64) for words in asked]
    size = max(LEAF, CELLS // max(1, len(vocabulary)))

    def run(batches):
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(wanted)
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                lengths = np.array([50 + 50 * n * total // length for n in part["n"].to_pylist()], np.int64)
                paths, tfs = [], []
                for found, counts in zip(part["terms"], part["tfs"]):
                    own = place[found.values.to_numpy()]
                    by_place = np.argsort(own)
                    paths.append(own[by_place].astype(">u4").tobytes())
                    tfs.append(counts.values.to_numpy()[by_place].tobytes())
                trie = build_trie(part["id"].to_numpy(), lengths, paths, tfs, len(order))
                best = [search_trie(trie, at, weights[at], k, b) for at, b in zip(wanted, best)]
        for number, (ids, found) in enumerate(best):
            if len(ids):
                yield pa.record_batch([np.full(len(ids), number), ids, found], names=["item", "doc_id", "score"])

    return vectors.where("id is not null and size(terms) > 0").mapInArrow(run, "item bigint, doc_id bigint, score bigint")


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """(item_id, rank, doc_id, score): each item's ``k`` documents of highest score above 0, ties to the smaller id.

    Documents without an id count in the statistics but aren't returned; of
    documents with the same id each counts. An item's id counts once, with the
    first of its texts. Items and documents without terms find nothing.
    """
    spark = docs.sparkSession
    asked = items.where(F.col(item_text_col).isNotNull()).groupBy(F.col(item_col).alias("item_id")).agg(F.min(item_text_col).alias("text"))
    asked = saved(asked, "items")
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // PASS_BYTES + 1
    found = None
    for part in range(parts):
        rows = [tuple(r) for r in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()]
        names = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], f"item bigint, item_id {asked.schema[0].dataType.simpleString()}")
        candidates = search_part(docs, rows, k, id_col, text_col).join(F.broadcast(names), "item").drop("item")
        found = candidates if found is None else found.union(candidates)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
