"""Near duplicates by a chosen-path set similarity join over word shingles.

Every distinct set of shingles walks down several random trees. At each node
the path picks one or two of the set's minwise hashes and follows their
values, so that similar sets keep meeting while others part. Sets that end in
the same small node are compared exhaustively by short sketches. The trees are
independent, and their number follows from the recall asked for.

Sets that the sketches connect form a candidate group. Within it links are
confirmed on the full sets of shingles, and confirmed links make the classes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.components import connected_components
from wordmill.llm.runs import keyed_runs
from wordmill.llm.saving import saved
from wordmill.operators.joins import join_small

# Minwise hashes per set; each gives one bit of the sketch.
HASHES = 128
# Of four nodes on a path, one follows two hashes, the others one.
SECOND_CHILD = 0.25
# Sets compared together at most, in expectation.
NODE = 256
# Members of a large candidate group that are compared with all its others.
LEADERS = 16
_random = np.random.default_rng(20240229)
FACTORS = _random.integers(1 << 62, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(0, 1 << 63, HASHES, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words.

    Letters A-Z count as small ones; words are separated by space, tab, line
    feed, vertical tab, form feed and carriage return. A text with fewer words
    has one shingle of all its words, a text without words none.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    size = min(words, len(parts))
    runs = np.full(len(parts) - size + 1, size, np.uint64)
    for i in range(size):
        runs = mix(runs * np.uint64(31) + hashed[i : len(parts) - size + 1 + i])
    return np.unique(runs)


def minima(hashed: np.ndarray) -> np.ndarray:
    """The minwise hashes of a set."""
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    for start in range(0, len(hashed), 4096):
        part = hashed[start : start + 4096, None]
        least = np.minimum(least, (part * FACTORS + SHIFTS).min(axis=0))
    return mix(least)


def trees_for(recall: float, similarity: float, depth: int) -> int:
    """Trees needed for two sets of this similarity to share a node of one of them with probability ``recall``."""
    apart = 0.0
    for _ in range(depth):
        child = 1 - similarity + similarity * apart
        apart = child * (1 - SECOND_CHILD + SECOND_CHILD * child)
    return math.ceil(math.log(1 - recall) / math.log(apart))


def paths(least: np.ndarray, trees: int, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, node, deeper): the nodes that each set reaches, and a path that goes on from there for crowded nodes."""
    n = len(least)
    rows = np.tile(np.arange(n), trees)
    nodes = mix(np.repeat(np.arange(1, trees + 1, dtype=np.uint64), n))

    def child(rows: np.ndarray, nodes: np.ndarray, turn: int) -> np.ndarray:
        chosen = mix(nodes + np.uint64(turn))
        return mix(nodes * np.uint64(3) + chosen + least[rows, (chosen % np.uint64(HASHES)).astype(np.int64)])

    for _ in range(depth):
        two = mix(nodes + np.uint64(77)) < np.uint64(int(SECOND_CHILD * 2**64))
        nodes, rows = np.concatenate([child(rows, nodes, 1), child(rows[two], nodes[two], 2)]), np.concatenate([rows, rows[two]])
    deeper = nodes
    for _ in range(3):
        deeper = child(rows, deeper, 1)
    return rows, nodes, deeper


def fingerprints(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """(id, n_shingles, set_print, least): size, 128-bit digest and minwise hashes of every document's set."""

    def run(batches):
        for batch in batches:
            size, prints, least = [], [], []
            for text in batch[1]:
                found = shingles(text.as_py(), words)
                size.append(len(found))
                prints.append(xxhash.xxh3_128_digest(found.tobytes()))
                least.append(minima(found).tobytes() if len(found) else None)
            yield pa.record_batch(
                [batch[0], pa.array(size, pa.int64()), pa.array(prints, pa.binary()), pa.array(least, pa.binary())],
                names=["id", "n_shingles", "set_print", "least"],
            )

    source = docs.select(F.col(id_col).cast("bigint"), text_col)
    return source.mapInArrow(run, "id bigint, n_shingles bigint, set_print binary, least binary")


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each number below ``n`` the smallest one that it is connected with by the links a-b."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def candidate_links(sets: DataFrame, similarity: float, recall: float) -> DataFrame:
    """(a, b): links that connect all sets (id, least) which share a node and have similar sketches.

    Depth grows with the logarithm of the number of sets, so that nodes stay small.
    """
    depth = max(4, math.ceil(math.log(max(2, sets.count()), 64)))
    trees = trees_for(recall, similarity, depth)

    def walk(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                ids = part[0].to_numpy()
                least = np.frombuffer(b"".join(part[1].to_pylist()), np.uint64).reshape(-1, HASHES)
                sketch = np.packbits((least >> np.uint64(40)).astype(np.uint8) & 1, axis=1).view(np.int64)
                rows, nodes, deeper = paths(least, trees, depth)
                yield pa.record_batch(
                    [nodes.view(np.int64), deeper.view(np.int64), ids[rows], sketch[rows, 0], sketch[rows, 1]],
                    names=["node", "deeper", "id", "s0", "s1"],
                )

    placed = saved(sets.mapInArrow(walk, "node bigint, deeper bigint, id bigint, s0 bigint, s1 bigint"), "nodes")
    # Crowded nodes branch further; what is still crowded there is alike in
    # every chosen hash and is dealt into parts, anew in every tree.
    crowded = placed.groupBy("node").count().where(F.col("count") > NODE).select("node")
    below = placed.join(crowded, "node", "left_semi")
    parts = below.groupBy("node", "deeper").agg(F.ceil(F.count(F.lit(1)) / NODE).alias("parts"))
    marked = join_small(placed, saved(parts, "crowded"), ["node", "deeper"], "left", salt=F.col("id"))
    part = F.pmod(F.xxhash64("id", "deeper"), F.col("parts"))
    key = F.when(F.col("parts").isNull(), F.col("node")).otherwise(F.xxhash64("deeper", part))
    rows = marked.select(key.alias("key"), "id", "s0", "s1").repartition("key").sortWithinPartitions("key", "id")
    # A sketch bit agrees with probability (1 + similarity) / 2; four standard deviations are allowed.
    agree = (1 + similarity) / 2
    most = math.floor(HASHES * (1 - agree) + 4 * math.sqrt(HASHES * agree * (1 - agree)))

    def compare(batches):
        for table in keyed_runs(batches, 8000):
            key, ids, s0, s1 = (c.to_numpy() for c in table.columns)
            s0, s1 = s0.view(np.uint64), s1.view(np.uint64)
            found = []
            for step in range(1, len(key)):
                at = np.flatnonzero(key[step:] == key[:-step])
                if not len(at):
                    break
                apart = np.bitwise_count(s0[at] ^ s0[at + step]) + np.bitwise_count(s1[at] ^ s1[at + step]).astype(np.int64)
                at = at[apart <= most]
                found.append((at, at + step))
            if found:
                # One link per set is enough: to the first set that it is connected with in its node.
                first = smallest_reachable(len(key), *(np.concatenate(x) for x in zip(*found)))
                at = np.flatnonzero(first < np.arange(len(key)))
                links = np.unique(np.stack([ids[first[at]], ids[at]]), axis=1)
                yield pa.record_batch([links[0], links[1]], names=["a", "b"])

    return rows.mapInArrow(compare, "a bigint, b bigint")


def _confirm(rows: DataFrame, words: int, similarity: float) -> DataFrame:
    """(a, b): confirmed links that connect what is similar within each key of (key, id, text, asks).

    Rows are compared if one of them asks and they aren't yet connected.
    """
    percent = round(100 * similarity)

    def run(batches):
        for table in keyed_runs(batches, 1):
            keys = table[0].to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            links = []
            for start, end in zip(bounds, bounds[1:]):
                part = table.slice(start, end - start)
                ids, asks = part[1].to_pylist(), part[3].to_pylist()
                sets = [shingles(t.as_py(), words) for t in part[2]]
                root = list(range(len(ids)))
                for j in range(len(ids)):
                    for i in range(j):
                        if root[i] == root[j] or not (asks[i] or asks[j]):
                            continue
                        small, large = sorted((len(sets[i]), len(sets[j])))
                        if 100 * small < percent * large:
                            continue
                        common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                        if 100 * common >= percent * (small + large - common):
                            old, new = root[j], root[i]
                            root = [new if r == old else r for r in root]
                            links.append((ids[i], ids[j]))
            if links:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*links)], names=["a", "b"])

    by_key = rows.select("key", "id", "text", "asks").repartition("key").sortWithinPartitions("key", "id")
    return by_key.mapInArrow(run, "a bigint, b bigint")


def confirmed_links(texts: DataFrame, groups: DataFrame, words: int, similarity: float) -> DataFrame:
    """(a, b): links confirmed on full sets that connect the similar members of candidate groups.

    ``texts`` has (id, text), ``groups`` (id, component). A group of more than
    NODE members is compared in parts, each together with some leaders of the
    group. Members that are not in the group's largest class after that are
    compared with all its members, so no link between classes is missed.
    """
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    members = groups.join(sizes, "component").withColumn("parts", F.ceil(F.col("n") / NODE))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    leads = (F.col("parts") > 1) & (F.pmod(F.xxhash64("id", F.lit(1)), F.col("n")) < LEADERS)
    every = F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)
    members = saved(members.select("id", "component", "parts", part.alias("part"), leads.alias("leads")), "members")
    with_text = saved(join_small(texts, members, ["id"], "inner", salt=F.col("text")), "member-texts")
    dealt = with_text.withColumn("part", F.explode(F.when(F.col("leads"), every).otherwise(F.array("part"))))
    links = saved(_confirm(dealt.select(F.xxhash64("component", "part").alias("key"), "id", "text", F.lit(True).alias("asks")), words, similarity), "confirmed")
    large = members.where("parts > 1").select("id", "component")
    if large.isEmpty():
        return links
    classes = large.join(connected_components(links).withColumnRenamed("component", "class"), "id", "left")
    classes = saved(classes.select("id", "component", F.coalesce("class", "id").alias("class")), "classes")
    main = classes.groupBy("component", "class").count().groupBy("component").agg(F.max_by("class", F.struct("count", "class")).alias("class"))
    rest = classes.join(main, ["component", "class"], "left_anti").select("id", "component")
    blocks = rest.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / NODE).alias("blocks"))
    # Every block of the remaining members meets every part of their group.
    grid = with_text.where("parts > 1").join(blocks, "component").join(rest.select("id", F.lit(True).alias("asks")), "id", "left")
    block = F.pmod(F.xxhash64("id", F.lit(2)), F.col("blocks"))
    asking = grid.where("asks").select("component", "id", "text", block.alias("block"), F.explode(every).alias("part"), F.lit(True).alias("asks"))
    asked = grid.select("component", "id", "text", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"), "part", F.lit(False).alias("asks"))
    more = asking.unionByName(asked).withColumn("key", F.xxhash64("component", "block", "part"))
    return links.union(_confirm(more, words, similarity))


def near_duplicate_classes(
    docs: DataFrame, words: int = 5, similarity: float = 0.8, recall: float = 0.998, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_shingles, component_id, kept) per row of ``docs``: classes of documents linked by similar shingle sets.

    Two documents are linked if their sets of shingles have at least this
    Jaccard similarity. ``component_id`` is the smallest id of the class, whose
    row is kept. Texts without words are linked with nothing. Ids are integers;
    rows with the same id count as the same document. Rows without an id are
    linked with nothing and kept, with a null ``component_id``.
    """
    prints = saved(fingerprints(docs, words, id_col, text_col), "fingerprints")
    filled = prints.where("n_shingles > 0 and id is not null")
    # Equal sets are one set, named by its smallest id.
    sets = saved(filled.groupBy("set_print").agg(F.min("id").alias("id"), F.first("least").alias("least")), "sets")
    candidates = connected_components(candidate_links(sets.select("id", "least"), similarity, recall))
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    links = confirmed_links(texts, candidates, words, similarity)
    classes = connected_components(links)
    named = sets.select("set_print", F.col("id").alias("first")).join(classes.withColumnRenamed("id", "first"), "first", "left")
    named = named.select("set_print", F.coalesce("component", "first").alias("component_id"))
    joined = filled.select("id", "n_shingles", "set_print").join(named, "set_print").select("id", "n_shingles", "component_id")
    alone = prints.where("n_shingles = 0 or id is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    return joined.union(alone).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))).withColumnRenamed("id", id_col)
