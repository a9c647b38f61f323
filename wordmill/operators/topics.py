"""Topics of a corpus: word weights per topic, and each document's shares of the topics.

Topics are learnt by expectation maximisation. The rounds work with the most
frequent words, whose weights are small enough to send to every task; a last
pass over all counts gives every word its weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.plans.jobs import saved
from wordmill.session import fresh_folder

ROUNDS = 15
# Words that the rounds work with; with 10 topics their weights take 2 MB.
FREQUENT_WORDS = 25_000
# Steps in which a document's shares settle, given the topics' words.
SHARE_STEPS = 8
# Share of the whole corpus's words in every starting topic, so that no word starts without a weight.
COMMON = 0.5


def topic_shares(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The mix of topics that makes a document's word ``counts`` most probable; ``weights`` has a row per word."""
    shares = np.full(weights.shape[1], 1 / weights.shape[1])
    for _ in range(SHARE_STEPS if len(counts) else 0):
        shares = shares * (weights.T @ (counts / np.maximum(weights @ shares, 1e-300)))
        shares /= shares.sum()
    return shares


def start_weights(packed: DataFrame, totals: np.ndarray, k: int) -> np.ndarray:
    """First word weights per topic: those of ``k`` documents unlike each other, blended with the corpus's."""
    common = totals / max(1, totals.sum())
    # A bounded choice of documents, the same on every run.
    sample = packed.where(F.size("ids") > 0).orderBy(F.xxhash64("doc_id"), "doc_id").limit(20 * k).select("ids", "counts").collect()
    rows = np.zeros((len(sample), len(totals)))
    for row, (ids, counts) in zip(rows, sample):
        row[ids] = counts
    roots = np.sqrt(rows / rows.sum(axis=1, keepdims=True))
    chosen, nearest = [], np.zeros(len(sample))
    for _ in range(min(k, len(sample))):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, roots @ roots[chosen[-1]])
    weights = np.tile(common[:, None], (1, k))
    for topic, at in enumerate(chosen):
        weights[:, topic] = COMMON * common + (1 - COMMON) * roots[at] ** 2
    return weights


def improved(packed: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Word weights per topic after one round over all documents."""
    k = weights.shape[1]

    def run(batches):
        total = np.zeros_like(weights)
        for batch in batches:
            for ids, counts in zip(batch["ids"], batch["counts"]):
                at, n = ids.values.to_numpy(), counts.values.to_numpy().astype(np.float64)
                shares = topic_shares(n, weights[at])
                parts = weights[at] * shares
                total[at] += parts * (n / np.maximum(parts.sum(axis=1), 1e-300))[:, None]
        seen = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch([seen, *total[seen].T], names=["id", *(f"t{i}" for i in range(k))])

    sums = packed.select("ids", "counts").mapInArrow(run, "id bigint, " + ", ".join(f"t{i} double" for i in range(k)))
    found = sums.groupBy("id").agg(*[F.sum(f"t{i}").alias(f"t{i}") for i in range(k)]).toPandas().sort_values("id").to_numpy()
    better = np.zeros_like(weights)
    better[found[:, 0].astype(np.int64)] = found[:, 1:]
    return better / np.maximum(better.sum(axis=0), 1e-300)


def topic_model(tf: DataFrame, documents: DataFrame, k: int = 10, out: str | None = None) -> DataFrame:
    """(topic, word, weight): ``k`` topics, each with the weights of all words, which add up to 1.

    ``tf`` holds (word, doc_id, tf) and ``documents`` every doc_id. Each
    document's shares of the topics are written to ``out`` as (doc_id, topic,
    share); a document without words has equal ones.
    """
    spark = tf.sparkSession
    tf = saved(spark, tf, fresh_folder(spark, "topic-counts"))
    frequent = tf.groupBy("word").agg(F.sum("tf").alias("n")).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS)
    frequent = frequent.withColumn("id", F.row_number().over(Window.orderBy(F.desc("n"), "word")) - 1)
    frequent = saved(spark, frequent, fresh_folder(spark, "frequent-words"))
    totals = np.array([r["n"] for r in frequent.orderBy("id").collect()], np.float64)

    known = tf.join(F.broadcast(frequent.select("word", "id")), "word").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("id", "tf"))).alias("c"))
    packed = documents.select("doc_id").distinct().join(known, "doc_id", "left")
    packed = packed.select("doc_id", *[F.coalesce(F.col(f"c.{c}"), F.array().cast(t)).alias(n) for c, t, n in (("id", "array<int>", "ids"), ("tf", "array<bigint>", "counts"))])
    packed = saved(spark, packed, fresh_folder(spark, "topic-documents"))
    weights = start_weights(packed, totals, k)
    for _ in range(ROUNDS if len(totals) else 0):
        weights = improved(packed, weights)

    def run(batches):
        for batch in batches:
            found = [topic_shares(n.values.to_numpy().astype(np.float64), weights[i.values.to_numpy()]).tolist() for i, n in zip(batch["ids"], batch["counts"])]
            yield pa.record_batch([batch["doc_id"], pa.array(found, pa.list_(pa.float64()))], names=["doc_id", "shares"])

    shares = saved(spark, packed.mapInArrow(run, "doc_id string, shares array<double>"), fresh_folder(spark, "shares"))
    shares.select("doc_id", F.posexplode("shares").alias("topic", "share")).write.parquet(out or fresh_folder(spark, "topic-shares"))

    # Every occurrence is dealt to the topics by the document's shares and, for frequent words, the word's weights.
    learnt = spark.createDataFrame([(i, w) for i, w in enumerate(weights.tolist())], "id int, known array<double>")
    learnt = frequent.join(learnt, "id").select("word", "known")
    joined = tf.join(shares, "doc_id").join(F.broadcast(learnt), "word", "left")
    parts = F.when(F.col("known").isNull(), F.col("shares")).otherwise(F.zip_with("shares", "known", lambda s, w: s * w))
    joined = joined.select("word", "tf", "shares", parts.alias("parts")).withColumn("whole", F.aggregate("parts", F.lit(0.0), lambda a, b: a + b))
    dealt = [F.when(F.col("whole") > 0, F.col("parts")[i] / F.col("whole")).otherwise(F.col("shares")[i]) for i in range(k)]
    sums = joined.groupBy("word").agg(*[F.sum(F.col("tf") * part).alias(f"t{i}") for i, part in enumerate(dealt)])
    sums = saved(spark, sums, fresh_folder(spark, "topic-sums"))
    whole = sums.agg(*[F.sum(f"t{i}").alias(f"t{i}") for i in range(k)]).first()
    size = max(1, sums.count()) if not all(whole) else 1
    # A topic that no document uses weighs all words alike.
    each = [F.col(f"t{i}") / whole[i] if whole[i] else F.lit(1.0 / size) for i in range(k)]
    return sums.select(F.posexplode(F.array(*each)).alias("topic", "weight"), "word").select("topic", "word", "weight")
