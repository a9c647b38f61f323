"""Tokenizing a corpus and removing skip-list words.

The corpus is any DataFrame with a document id column and a text column, one
row per line or per whole document. Tokenizing never crosses rows, so line
rows and document rows give the same tokens when lines end at run boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions.text import is_ascii_token, word_runs
from wordmill.operators.joins import join_small


def tokenize(corpus: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ("offset",)) -> DataFrame:
    """One row per word run of each line: id, the ``keep`` columns, and ``piece``.

    Runs are lower-cased; punctuation, spaces and line ends separate them. Null
    or empty text gives no rows. Nothing is filtered yet.
    """
    keep = [c for c in keep if c in corpus.columns]
    return corpus.select(id_col, *keep, F.explode(word_runs(text_col)).alias("piece"))


def filter_tokens(pieces: DataFrame) -> DataFrame:
    """Keep the runs made only of a-z and 0-9, renamed ``word``; others are dropped whole."""
    return pieces.where(is_ascii_token("piece")).withColumnRenamed("piece", "word")


def tokens(corpus: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ("offset",)) -> DataFrame:
    """The tokens of a corpus: ``filter_tokens(tokenize(corpus))``."""
    return filter_tokens(tokenize(corpus, id_col, text_col, keep))


def remove_stop_words(toks: DataFrame, skip: DataFrame | None, word_col: str = "word") -> DataFrame:
    """Drop every token equal to a skip entry, keeping all other tokens and their repeats.

    ``skip`` has one string column of entries (``entry`` or ``word``). Matching
    is exact: no trimming or case folding. ``None`` means no skip list. The
    list is broadcast when its measured size allows; otherwise the shuffle is
    salted by the remaining columns so a common word does not sit in one task.
    """
    if skip is None:
        return toks
    entries = skip.select(F.col(skip.columns[0]).alias(word_col)).where(F.col(word_col).isNotNull()).distinct()
    others = [F.col(c) for c in toks.columns if c != word_col]
    salt = F.struct(*others) if others else None
    return join_small(toks, entries, [word_col], "left_anti", salt=salt)


def flag_skipped(toks: DataFrame, skip: DataFrame | None, word_col: str = "word") -> DataFrame:
    """Add boolean ``skipped``: whether the token's word is a skip entry (a left join)."""
    if skip is None:
        return toks.withColumn("skipped", F.lit(False))
    entries = (
        skip.select(F.col(skip.columns[0]).alias(word_col)).where(F.col(word_col).isNotNull()).distinct()
        .withColumn("skipped", F.lit(True))
    )
    others = [F.col(c) for c in toks.columns if c != word_col]
    joined = join_small(toks, entries, [word_col], "left", salt=F.struct(*others) if others else None)
    return joined.withColumn("skipped", F.coalesce(F.col("skipped"), F.lit(False)))
