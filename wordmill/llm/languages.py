"""Language identification by rank-order profiles.

A language's profile ranks the most frequent runs of one to three letters of
its documents. A text is ranked the same way; its language is the one from
whose profile its ranks are least out of place.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# N-grams ranked per text and per language.
PROFILE = 400
# About so many documents of a language, chosen by a checksum of their text, build its profile.
SAMPLE = 2000
# Characters counted at once, which bounds the memory that a very long text needs.
PART = 1 << 20
# There are fewer language codes than this; more values mean that the column holds something else.
MOST_LANGUAGES = 10_000
UNKNOWN = "und"


@lru_cache
def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(keys, counts) of the runs of one to three letters of a whole text, in order of their keys.

    Case doesn't matter. A space frames every word and can start or end a run.
    A key holds its run's code points, 21 bits each.
    """
    framed = f" {unicodedata.normalize('NFC', text or '').lower()} "
    points = np.frombuffer(framed.encode("utf-32-le", "replace"), np.uint32)
    found = []
    for start in range(0, len(points), PART):
        # Two characters more complete the runs that start in this part.
        part = points[start : start + PART + 2].astype(np.int64)
        letter = letter_table()[part]
        part[~letter] = 32
        pairs = part[:-1] << 21 | part[1:]
        triples = pairs[:-1] << 21 | part[2:]
        keys = [part[:PART][letter[:PART]], pairs[:PART][(letter[:-1] | letter[1:])[:PART]], triples[letter[1:-1]]]
        found.append(np.unique(np.concatenate(keys), return_counts=True))
    if len(found) == 1:
        return found[0]
    keys, at = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([c for _, c in found])).astype(np.int64)


def ranked(keys: np.ndarray, counts: np.ndarray, size: int = PROFILE) -> tuple[np.ndarray, np.ndarray]:
    """(keys, ranks) of the ``size`` most frequent n-grams, ties in order of their keys; equal counts share their mean rank."""
    order = np.argsort(-counts, kind="stable")[:size]
    kept = counts[order]
    first, last = np.searchsorted(-kept, -kept), np.searchsorted(-kept, -kept, "right")
    return keys[order], (first + last - 1) / 2


@dataclass(frozen=True)
class Profiles:
    """The languages, all n-grams of their profiles in order, and each n-gram's rank per language."""

    languages: list[str]
    keys: np.ndarray
    ranks: np.ndarray

    def nearest(self, text: str | None) -> tuple[str, float]:
        """A text's language, and how near its ranks are to the profile: 1 minus their share of the largest distance."""
        keys, ranks = ranked(*ngram_counts(text))
        if not len(keys) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        # An n-gram outside a profile is out of place by the profile's whole length.
        known = (self.keys[at] == keys)[:, None] & (self.ranks[at] < PROFILE)
        distances = np.where(known, np.abs(self.ranks[at] - ranks[:, None]), PROFILE).sum(axis=0)
        best = int(distances.argmin())
        return self.languages[best], 1.0 - float(distances[best]) / (PROFILE * len(keys))


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> Profiles:
    """Profiles of all languages that label a text with letters.

    Languages with more than ``sample`` documents learn from about that many;
    equal texts are then all in or all out. Rows without a language are left out.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null")
    sizes = rows.groupBy("lang").count().limit(MOST_LANGUAGES + 1).collect()
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"{lang_col} holds more than {MOST_LANGUAGES} values, so it can't be a language code")
    if not sizes:
        return Profiles([], np.zeros(0, np.int64), np.zeros((0, 0)))
    shares = labelled.sparkSession.createDataFrame([(s["lang"], sample / s["count"]) for s in sizes], "lang string, share double")
    chosen = rows.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20))

    def run(batches):
        for batch in batches:
            for lang, text in zip(batch[0], batch[1]):
                keys, counts = ngram_counts(text.as_py())
                if len(keys):
                    yield pa.record_batch([pa.array([lang.as_py()] * len(keys)), keys, counts], names=["lang", "key", "n"])

    counts = chosen.select("lang", "text").mapInArrow(run, "lang string, key bigint, n bigint").groupBy("lang", "key").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "key"))
    profiles: dict[str, list] = {}
    for row in counts.withColumn("place", place).where(F.col("place") <= PROFILE).collect():
        profiles.setdefault(row["lang"], []).append((row["key"], row["n"]))
    languages = sorted(profiles)
    keys = np.unique([key for p in profiles.values() for key, _ in p]).astype(np.int64)
    ranks = np.full((len(keys), len(languages)), PROFILE, np.float64)
    for column, lang in enumerate(languages):
        own, places = ranked(*np.array(sorted(profiles[lang]), np.int64).T)
        ranks[np.searchsorted(keys, own), column] = places
    return Profiles(languages, keys, ranks)


def identify(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score): the language of every whole text; 'und' with score 0 for one without letters."""
    source = docs.select(id_col, text_col)

    def run(batches):
        for batch in batches:
            found = [profiles.nearest(t.as_py()) for t in batch[1]]
            yield pa.record_batch([batch[0], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], names=["id", "lang_pred", "score"])

    schema = f"id {source.schema[0].dataType.simpleString()}, lang_pred string, score double"
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)
