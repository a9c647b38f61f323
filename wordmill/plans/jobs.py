"""End-to-end programs: stop words, inverted index, frequency index, and the two chained.

Each program computes its result once, writes it, and derives further outputs
from what was written (a saved table in the shared work folder), so lineage is
cut after the expensive part and a lost executor never recomputes the corpus
for a side output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.operators import counts as C
from wordmill.operators import index as IX
from wordmill.operators import tokens as TK
from wordmill.session import fresh_folder
from wordmill.sinks import text as S
from wordmill.sources import counts as SC
from wordmill.sources.skip_lists import scan_skip_list_files


class OutputExists(FileExistsError):
    """An output folder exists and the program was not asked to replace it."""


@dataclass(frozen=True)
class WriteOptions:
    """Options shared by the writers: shard count, codec, and whether to replace old output."""

    num_shards: int = 1
    compress: bool = False
    overwrite: bool = False

    @property
    def mode(self) -> str:
        return "overwrite" if self.overwrite else "errorifexists"

    @property
    def codec(self) -> str | None:
        return "snappy" if self.compress else None


def _check_free(spark: SparkSession, *folders: str) -> None:
    for folder in folders:
        if S.path_exists(spark, folder):
            raise OutputExists(folder)


def saved(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame as Parquet into a new folder and return the saved table."""
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def _numbered_once(spark: SparkSession, index: DataFrame, start: int) -> DataFrame:
    """Number an index and save it in the shared work folder, computing the index only once.

    Numbering reads the index twice (its words, then the join), so the index
    is cached for the duration of the write; lost cache blocks are recomputed
    from lineage, and the saved table is what later steps read.
    """
    index = index.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return saved(spark, IX.numbered_index(index, start), fresh_folder(spark, "numbered"))
    finally:
        index.unpersist()


def stop_word_program(
    spark: SparkSession,
    toks: DataFrame,
    counts_dir: str,
    list_dir: str,
    top_dir: str,
    threshold: int = C.DEFAULT_THRESHOLD,
    k: int = C.DEFAULT_TOP_K,
    options: WriteOptions = WriteOptions(),
) -> DataFrame:
    """Counts above ``threshold`` to ``counts_dir``; ranked list and top k from the saved counts.

    Without ``overwrite`` the program fails before writing if any output exists.
    Returns (rank, word, freq) of every stop word.
    """
    if not options.overwrite:
        _check_free(spark, counts_dir, list_dir, top_dir)
    stop = C.stop_words(C.word_count(toks), threshold)
    S.write_word_counts(stop, counts_dir, options.num_shards, options.codec, options.mode)
    counted = SC.read_count_files(spark, counts_dir)
    ranked = C.rank_stop_words(counted)
    S.write_stop_word_list(ranked, list_dir, options.mode)
    S.write_top_k(C.top_k_stop_words(counted, k), top_dir, options.mode)
    return ranked


def inverted_index_program(
    spark: SparkSession,
    toks: DataFrame,
    skip: DataFrame | None,
    out_dir: str,
    doc: str | None = None,
    options: WriteOptions = WriteOptions(),
) -> DataFrame:
    """Numbered word-to-documents index (ids from 1) to ``out_dir/index``, report to ``out_dir/report``.

    Returns (term_id, word, docs) read from the saved index table.
    """
    if not options.overwrite:
        _check_free(spark, out_dir)
    kept = TK.remove_stop_words(toks, skip)
    # Saved with compact (doc, tf) postings; each document is repeated tf times
    # only in the final projection.
    numbered = _numbered_once(spark, IX.frequency_index(C.term_frequency(kept)), 1).select(
        "term_id", "word", IX.expand_postings().alias("docs")
    )
    S.write_inverted_index(numbered, f"{out_dir}/index", options.num_shards, options.codec, options.mode)
    # The document filter reaches the scan, so the report reads one file's lines.
    S.write_word_count_report(C.document_word_count(kept, doc), f"{out_dir}/report", options.mode)
    return numbered


def frequency_index_program(
    spark: SparkSession,
    toks: DataFrame,
    skip: DataFrame | None,
    out_dir: str,
    options: WriteOptions = WriteOptions(),
) -> DataFrame:
    """Numbered (ids from 0) word-to-(document, count) index to ``out_dir/index``.

    Returns (term_id, word, postings) read from the saved index table.
    """
    if not options.overwrite:
        _check_free(spark, out_dir)
    kept = TK.remove_stop_words(toks, skip)
    numbered = _numbered_once(spark, IX.frequency_index(C.term_frequency(kept)), 0)
    S.write_frequency_index(numbered, f"{out_dir}/index", options.num_shards, options.codec, options.mode)
    return numbered


def discover_then_index_program(
    spark: SparkSession, toks: DataFrame, out_dir: str, threshold: int = C.DEFAULT_THRESHOLD
) -> DataFrame:
    """Find the corpus's stop words, save the ranked list, and index without them.

    The saved list is read back as the skip list, so the index depends only on
    what was written. Writes both indexes; returns the numbered frequency index.
    """
    _check_free(spark, out_dir)
    tf = saved(spark, C.term_frequency(toks), fresh_folder(spark, "tf"))
    counts = tf.groupBy("word").agg(F.sum("tf").alias("freq"))
    ranked = C.rank_stop_words(C.stop_words(counts, threshold))
    S.write_stop_word_list(ranked, f"{out_dir}/stopwords")
    skip = scan_skip_list_files(spark, f"{out_dir}/stopwords")
    numbered_freq = _numbered_once(spark, IX.frequency_index(TK.remove_stop_words(tf, skip)), 0)
    S.write_frequency_index(numbered_freq, f"{out_dir}/frequency_index", num_shards=None)
    as_occurrences = numbered_freq.select(
        (F.col("term_id") + 1).alias("term_id"), "word", IX.expand_postings().alias("docs")
    )
    S.write_inverted_index(as_occurrences, f"{out_dir}/inverted_index", num_shards=None)
    return numbered_freq


def consistency_check(kept: DataFrame, tf: DataFrame, index: DataFrame, freq_index: DataFrame, doc_counts: DataFrame) -> DataFrame:
    """One row comparing token, tf, posting and per-document totals; ``ok`` when all agree."""
    one = F.lit(1).alias("_one")
    parts = [
        kept.agg(F.count(F.lit(1)).cast("long").alias("n_tokens")),
        tf.agg(F.coalesce(F.sum("tf"), F.lit(0)).cast("long").alias("sum_tf")),
        index.agg(F.coalesce(F.sum(F.size("docs")), F.lit(0)).cast("long").alias("sum_postings")),
        doc_counts.agg(F.coalesce(F.sum("n_words"), F.lit(0)).cast("long").alias("sum_doc_words")),
        freq_index.agg(F.count(F.lit(1)).cast("long").alias("n_words_indexed")),
    ]
    row = parts[0].select("*", one)
    for p in parts[1:]:
        row = row.join(p.select("*", one), "_one")
    ok = (
        (F.col("n_tokens") == F.col("sum_tf"))
        & (F.col("sum_tf") == F.col("sum_postings"))
        & (F.col("sum_postings") == F.col("sum_doc_words"))
    )
    return row.drop("_one").withColumn("ok", ok)


class InconsistentIndex(RuntimeError):
    """The index totals disagree; the indexes must not be published."""


def require_consistent(check: DataFrame) -> DataFrame:
    """Raise InconsistentIndex unless the check row says ok; return the row otherwise."""
    row = check.first()
    if row is None or not row["ok"]:
        raise InconsistentIndex(str(row))
    return check.sparkSession.createDataFrame([row], check.schema)
