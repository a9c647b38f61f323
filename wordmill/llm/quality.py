"""Quality classifier: a regularised quadratic discriminant over document statistics.

Each class is a normal distribution over transformed statistics of a text. Its
covariance is shrunk towards the covariance that the classes share and towards
a multiple of the identity. A text's score is the probability of the good
class, from the difference of the two log densities (Mahalanobis distances
through Cholesky factors computed once).
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "log_words", "word_length", "upper", "digits", "marks", "symbols", "bars", "line_length",
    "distinct", "same_as_before", "commonest", "marked_words", "shouted_words",
)
# Characters counted per text, by UTF-8 byte.
UPPER = np.isin(np.arange(256), np.arange(65, 91))
DIGITS = np.isin(np.arange(256), np.arange(48, 58))
MARKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?'\"()-", np.uint8))
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#$%&*+/<=>@[\\]^_`{}~", np.uint8))
LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])


def share(part: float, whole: float) -> float:
    """Root of a share, damped towards 0 so that a text of a few words has no extreme ones."""
    return math.sqrt(part / (whole + 20.0))


def statistics(text: str | None) -> list[float]:
    """The statistics of one whole text; a null or empty text has those of no words."""
    text = text or ""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    count = np.zeros(256)
    for start in range(0, len(raw), 1 << 22):
        count += np.bincount(raw[start : start + (1 << 22)], minlength=256)
    words = text.split()
    n = len(words)
    seen = Counter(words)
    letters = float(count[LETTERS].sum())
    repeated = sum(map(str.__eq__, words, words[1:]))
    shouted = sum(c for w, c in seen.items() if w.isupper() and len(w) > 1)
    marked = sum(c for w, c in seen.items() if not w[-1].isalnum() and w[-1] not in ".,")
    return [
        math.log1p(n),
        math.log1p(letters / (n + 1.0)),
        share(count[UPPER].sum(), letters),
        share(count[DIGITS].sum(), letters),
        share(count[MARKS].sum(), letters),
        share(count[SYMBOLS].sum(), letters),
        share(count[ord("|")], letters),
        math.log1p(len(text) / (count[10] + 1.0)),
        math.log1p(len(seen)) / math.log1p(n + 1.0),
        share(repeated, n),
        share(max(seen.values(), default=0), n),
        share(marked, n),
        share(shouted, n),
    ]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, x array<double>): the statistics of every whole text."""
    source = docs.select(id_col, text_col)

    def run(batches):
        for batch in batches:
            rows = [statistics(t.as_py()) for t in batch[1]]
            yield pa.record_batch([batch[0], pa.array(rows, pa.list_(pa.float64()))], names=["id", "x"])

    return source.mapInArrow(run, f"id {source.schema[0].dataType.simpleString()}, x array<double>").withColumnRenamed("id", id_col)


@dataclass(frozen=True)
class Discriminant:
    """Mean, inverse Cholesky factor and log determinant per class (0: poor, 1: good), and the prior log odds."""

    means: np.ndarray
    whiteners: np.ndarray
    log_dets: np.ndarray
    log_odds: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of statistics."""
        density = [
            -0.5 * (((x - m) @ w.T) ** 2).sum(axis=1) - 0.5 * d
            for m, w, d in zip(self.means, self.whiteners, self.log_dets)
        ]
        odds = density[1] - density[0] + self.log_odds
        return 1.0 / (1.0 + np.exp(-np.clip(odds, -700, 700)))


def fit(labelled: DataFrame, to_pooled: float = 0.5, to_identity: float = 0.02) -> Discriminant:
    """Fit on all rows of (x array<double>, label int); labels other than 0 and 1 are left out.

    Only counts, sums and sums of products per class reach the driver. A class
    without rows gets the distribution of all rows; without any rows every score is 0.5.
    """
    width = len(FEATURES)
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    x = F.col("x")
    sums = labelled.where(F.col("label").isin(0, 1)).groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(x[i]) for i in range(width)]).alias("s"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("p"),
    )
    n, s, p = np.zeros(2), np.zeros((2, width)), np.zeros((2, width, width))
    for row in sums.collect():
        n[row.label], s[row.label] = row.n, row.s
        for (i, j), v in zip(pairs, row.p):
            p[row.label, i, j] = p[row.label, j, i] = v
    if not n.sum():
        return Discriminant(np.zeros((2, width)), np.stack([np.eye(width)] * 2), np.zeros(2), 0.0)
    for k in (0, 1):
        if not n[k]:
            n[k], s[k], p[k] = 1e-9, s.sum(axis=0) / n.sum() * 1e-9, p.sum(axis=0) / n.sum() * 1e-9
    means = s / n[:, None]
    covariances = p / n[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = np.tensordot(n / n.sum(), covariances, axes=1)
    whiteners, log_dets = [], []
    for covariance in covariances:
        shrunk = (1 - to_pooled) * covariance + to_pooled * pooled
        shrunk = (1 - to_identity) * shrunk + to_identity * max(np.trace(pooled) / width, 1e-6) * np.eye(width)
        factor = np.linalg.cholesky(shrunk)
        whiteners.append(np.linalg.inv(factor))
        log_dets.append(2 * np.log(np.diag(factor)).sum())
    return Discriminant(means, np.stack(whiteners), np.array(log_dets), float(np.log(n[1] / n[0])))


def one_label_per_document(labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> DataFrame:
    """(id, label): repeated labels count once; null and contradicting ones are left out."""
    kept = labels.where(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.min(label_col).alias("label"), F.max(label_col).alias("_most"))
    return kept.where(F.col("label") == F.col("_most")).drop("_most")


def score(stats: DataFrame, model: Discriminant, id_col: str = "doc_id") -> DataFrame:
    """(id, score, predicted) for every row of ``document_statistics``."""

    def run(batches):
        for batch in batches:
            x = np.array(batch[1].flatten()).reshape(-1, len(FEATURES))
            yield pa.record_batch([batch[0], pa.array(model.score(x), pa.float64())], names=["id", "score"])

    source = stats.select(id_col, "x")
    scored = source.mapInArrow(run, f"id {source.schema[0].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of the documents that are never trained on."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))
