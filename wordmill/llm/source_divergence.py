"""Audit of how the sources of a language differ in their use of words.

A first pass over the texts finds, exactly, the terms that enough documents of
a language hold. These get dense numbers from minimal perfect hashes, built in
shards and sent to all tasks in bounded portions. A second pass counts the
kept terms of every group (language and source) in arrays indexed by these
numbers. All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.llm.perfect_hash import PerfectHash, perfect_hash
from wordmill.llm.saving import saved
from wordmill.llm.terms import LETTERS, term_table, terms
from wordmill.operators.joins import join_small

TABLE = term_table(LETTERS)
# Distinct terms that a task counts before it hands them on.
HELD_TERMS = 500_000
# Terms in one perfect hash, and terms sent to all tasks at once, about 25 bytes each.
SHARD_TERMS = 16_384
PASS_TERMS = 4_000_000
# Counters that a task holds, 8 bytes each.
HELD_COUNTERS = 24_000_000
# Cells of a table of sources by terms that is compared in one go.
CELLS = 1 << 18


def labelled_texts(docs: DataFrame, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """(lang, source, text binary) with nulls read as empty strings."""
    name = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"))]
    return docs.select(*name, F.col(text_col).cast("binary").alias("text"))


def frequent_terms(texts: DataFrame, least: int) -> DataFrame:
    """(lang, term): the terms that at least ``least`` documents of a language hold."""

    def run(batches):
        held: dict[str, Counter] = {}

        def counted():
            for lang, counts in held.items():
                yield pa.record_batch([pa.repeat(lang, len(counts)), pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["lang", "term", "n"])
            held.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                held.setdefault(lang, Counter()).update(set(terms(text.as_py(), TABLE)))
            if sum(map(len, held.values())) > HELD_TERMS:
                yield from counted()
        yield from counted()

    counts = texts.select("lang", "text").mapInArrow(run, "lang string, term binary, n bigint")
    return counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("lang", "term")


def hashed(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of terms, equal to those of Spark's xxhash64."""
    return np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in words), np.uint64, len(words))


def numbered_terms(kept: DataFrame) -> DataFrame:
    """(lang, shards, shard, terms, levels): per shard of a language the perfect hash of its terms."""
    sizes = kept.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / SHARD_TERMS).alias("shards"))
    # Dealt out by shard, not by language, so that no task gets a whole language.
    dealt = join_small(kept, sizes, ["lang"], "inner", salt=F.col("term")).select("lang", "shards", F.pmod(F.xxhash64("term"), "shards").alias("shard"), "term")

    def build(table: pa.Table) -> pa.Table:
        keys = table["term"].combine_chunks()
        built = perfect_hash(keys, hashed(keys.to_pylist()))
        levels = [b.tobytes() for b in built.before]
        columns = {"terms": pa.array([built.terms.to_pylist()], pa.list_(pa.binary())), "levels": pa.array([levels], pa.list_(pa.binary()))}
        return pa.table({name: table[name][:1] for name in ("lang", "shards", "shard")} | columns)

    return dealt.groupBy("lang", "shard").applyInArrow(build, "lang string, shards bigint, shard bigint, terms array<binary>, levels array<binary>")


def portions(shards: list) -> list[list]:
    """Shards in turn, dealt into portions of at most ``PASS_TERMS`` terms."""
    dealt, size = [], PASS_TERMS
    for shard in shards:
        if size + shard["size"] > PASS_TERMS:
            dealt.append([])
            size = 0
        dealt[-1].append(shard)
        size += shard["size"]
    return dealt


def counted_terms(texts: DataFrame, hashes: DataFrame, portion: list) -> DataFrame:
    """(lang, source, slot, n): how often each group holds the terms of a portion of shards."""
    wanted = texts.sparkSession.createDataFrame([(s["lang"], s["shard"]) for s in portion], "lang string, shard bigint")
    starts = {(s["lang"], s["shard"]): s["start"] for s in portion}
    known: dict[str, tuple[int, dict[int, tuple[int, PerfectHash]]]] = {}
    for row in hashes.join(F.broadcast(wanted), ["lang", "shard"]).toArrow().to_pylist():
        perfect = PerfectHash(pa.array(row["terms"], pa.binary()), [np.frombuffer(b, np.int32) for b in row["levels"]])
        known.setdefault(row["lang"], (row["shards"], {}))[1][row["shard"]] = (starts[row["lang"], row["shard"]], perfect)
    sent = texts.sparkSession.sparkContext.broadcast(known)

    def run(batches):
        held: dict[tuple[str, str], tuple[int, np.ndarray]] = {}

        def counted():
            for (lang, source), (base, counts) in held.items():
                at = np.flatnonzero(counts)
                yield pa.record_batch([pa.repeat(lang, len(at)), pa.repeat(source, len(at)), at + base, counts[at]], names=["lang", "source", "slot", "n"])
            held.clear()

        for batch in batches:
            groups: dict[tuple[str, str], list[int]] = {}
            for row, group in enumerate(zip(batch["lang"].to_pylist(), batch["source"].to_pylist())):
                groups.setdefault(group, []).append(row)
            for (lang, source), rows in groups.items():
                if lang not in sent.value:
                    continue
                shards, own = sent.value[lang]
                base = min(start for start, _ in own.values())
                if (lang, source) not in held:
                    held[lang, source] = base, np.zeros(sum(len(p.terms) for _, p in own.values()), np.int64)
                counts = Counter(chain.from_iterable(terms(batch["text"][row].as_py(), TABLE) for row in rows))
                words, times = pa.array(list(counts), pa.binary()), np.fromiter(counts.values(), np.int64, len(counts))
                keys = hashed(list(counts))
                shard_of = keys.view(np.int64) % shards
                for shard, (start, perfect) in own.items():
                    here = np.flatnonzero(shard_of == shard)
                    slots = perfect.numbers(words.take(pa.array(here)), keys[here])
                    held[lang, source][1][slots[slots >= 0] + start - base] += times[here][slots >= 0]
                if sum(len(c) for _, c in held.values()) > HELD_COUNTERS:
                    yield from counted()
        yield from counted()

    return texts.mapInArrow(run, "lang string, source string, slot bigint, n bigint")


def share(count: np.ndarray, total: np.ndarray | int, kept: int) -> np.ndarray:
    """1 + floor(10**9 * (count + 2) / (total + 2 * kept)), by long division so that no product overflows."""
    whole = total + 2 * kept
    quotient, left = np.divmod(count + 2, whole)
    for _ in range(3):
        step, left = np.divmod(left * 1000, whole)
        quotient = quotient * 1000 + step
    return quotient + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)**2 / (p + q))"""
    return (p - q) ** 2 // (p + q)


def compare_block(table: pa.Table, most: int) -> pa.Table:
    """(lang, source, part, item, value) of one block of a language's terms.

    Rows with ``kept`` are the sources, those with ``term`` the terms, the others counts.
    """
    sources = table.filter(pc.is_valid(table["kept"]))
    words = table.filter(pc.is_valid(table["term"])).sort_by("slot")
    counts = table.filter(pc.and_(pc.is_null(table["kept"]), pc.is_null(table["term"])))
    names, kept, total = sources["source"].combine_chunks(), sources["kept"][0].as_py(), sources["total"][0].as_py()
    seen = np.zeros((len(names), words.num_rows), np.int64)
    if words.num_rows:
        first = words["slot"][0].as_py()
        seen[pc.index_in(counts["source"], names).to_numpy(), counts["slot"].to_numpy() - first] = counts["n"].to_numpy()
    p = share(seen, sources["n"].to_numpy()[:, None], kept)
    q = share(seen.sum(axis=0), total, kept)
    found = []
    for i in range(len(names) - 1):
        values = divergence(p[i], p[i + 1 :]).sum(axis=1)
        others, own = names[i + 1 :], pa.repeat(names[i], len(values))
        found += [(own, "pair", others, values), (others, "pair", own, values)]
    term = words["term"].combine_chunks()
    place = np.empty(len(term), np.int64)
    place[pc.sort_indices(term).to_numpy()] = np.arange(len(term))
    for i in range(len(names)):
        typical = np.flatnonzero((seen[i] > 0) & (p[i] > q))
        values = divergence(p[i][typical], q[typical])
        best = np.lexsort((place[typical], -values))[:most]
        found.append((pa.repeat(names[i], len(best)), "term", term.take(pa.array(typical[best])).cast(pa.string()), values[best]))
    parts = [pa.table({"source": s, "part": pa.repeat(part, len(v)), "item": item, "value": v}) for s, part, item, v in found]
    rows = pa.concat_tables(parts)
    return rows.add_column(0, "lang", pa.repeat(table["lang"][0], rows.num_rows))


def source_divergence(
    docs: DataFrame, least: int = 10, most: int = 10, text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source's use of words is from the others' and from its language's.

    Part 'pair' compares a source with every other one of its language, part
    'term' names the ``most`` terms that it uses most above the language's
    share. Terms in fewer than ``least`` documents of a language are left out.
    Null texts, languages and sources count as empty strings. The texts are
    read once to find the terms and once for every ``PASS_TERMS`` terms kept.
    The work grows with the pairs of sources of a language, as the result does.
    """
    texts = labelled_texts(docs, text_col, lang_col, source_col)
    hashes = saved(numbered_terms(saved(frequent_terms(texts, least), "terms")), "perfect-hashes")
    # One row per language and shard of its terms.
    start = F.sum("size").over(Window.partitionBy("lang").orderBy("shard")) - F.col("size")
    sized = hashes.select("lang", "shard", F.size("terms").cast("bigint").alias("size")).withColumn("start", start)
    counts = None
    for portion in portions(sized.orderBy("lang", "shard").collect()):
        part = counted_terms(texts, hashes, portion)
        counts = part if counts is None else counts.union(part)
    if counts is None:
        counts = docs.sparkSession.createDataFrame([], "lang string, source string, slot bigint, n bigint")
    counts = saved(counts.groupBy("lang", "source", "slot").agg(F.sum("n").alias("n")), "group-counts")

    groups = texts.select("lang", "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left").na.fill(0, ["n"])
    groups = saved(groups, "groups")
    languages = groups.groupBy("lang").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("sources"))
    languages = saved(languages.join(sized.groupBy("lang").agg(F.sum("size").alias("kept")), "lang", "left").na.fill(0, ["kept"]), "languages")
    width = max(1, CELLS // (languages.agg(F.max("sources")).first()[0] or 1))

    block = F.floor(F.col("slot") / width).alias("block")
    blocks = F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(F.lit(0).cast("bigint"), F.floor((F.col("kept") - 1) / width)))).alias("block")
    words = hashes.join(sized, ["lang", "shard"]).select("lang", "start", F.posexplode("terms").alias("at", "term"))
    words = words.select("lang", (F.col("start") + F.col("at")).alias("slot"), "term")
    rows = counts.select("lang", block, "source", "slot", "n")
    rows = rows.unionByName(groups.join(languages, "lang").select("lang", blocks, "source", "n", "kept", "total"), allowMissingColumns=True)
    rows = rows.unionByName(words.select("lang", block, "slot", "term"), allowMissingColumns=True)
    found = rows.groupBy("lang", "block").applyInArrow(lambda t: compare_block(t, most), "lang string, source string, part string, item string, value bigint")
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return summed.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= most))
