"""Text outputs in the project's saved formats.

Each writer renders typed rows to one string column with built-in functions
and writes plain UTF-8 text (``DataFrameWriter.text``). Options shared by all:

- ``num_shards``: hash-partition by word into that many files, each word in
  exactly one file and word order inside each (None keeps the current
  partitioning, still sorted by word within each file);
- ``compression``: a Hadoop codec name such as 'snappy' for the output files;
- ``mode``: 'errorifexists' (the default) fails on an existing folder,
  'overwrite' replaces it.

Outputs that must be a single ordered file (ranked list, top-k, report) are
bounded by construction: the thresholded list, k rows, one line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.session import fresh_folder


def _write_lines(
    lines: DataFrame, folder: str, mode: str = "errorifexists", compression: str | None = None
) -> None:
    writer = lines.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(folder)


def _by_word(df: DataFrame, num_shards: int | None, sort_col: str = "word") -> DataFrame:
    if num_shards is not None:
        df = df.repartition(num_shards, sort_col)
    return df.sortWithinPartitions(sort_col)


def count_line(word: str = "word", freq: str = "freq") -> Column:
    """'word<TAB>freq'."""
    return F.concat_ws("\t", F.col(word), F.col(freq).cast("string"))


def write_word_counts(
    counts: DataFrame,
    folder: str,
    num_shards: int | None = 1,
    compression: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write (word, freq) rows as 'word<TAB>freq' lines, word order within each file."""
    lines = _by_word(counts, num_shards).select(count_line().alias("value"))
    _write_lines(lines, folder, mode, compression)


def write_stop_word_list(ranked: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write (rank, word, freq) as one file of 'word, <TAB>freq' lines, rank order."""
    one = ranked.repartition(1).sortWithinPartitions("rank")
    lines = one.select(F.concat(F.col("word"), F.lit(", \t"), F.col("freq").cast("string")).alias("value"))
    _write_lines(lines, folder, mode)


def write_top_k(top: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write (rank, word, freq) as one file of 'freq<TAB>word' lines, rank order."""
    one = top.repartition(1).sortWithinPartitions("rank")
    lines = one.select(F.concat_ws("\t", F.col("freq").cast("string"), F.col("word")).alias("value"))
    _write_lines(lines, folder, mode)


def write_counts_csv(counts: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write one CSV file: header 'word, frequency', then 'word,freq' lines."""
    (
        counts.select("word", F.col("freq").alias(" frequency"))
        .repartition(1)
        .write.mode(mode)
        .options(header=True, quote="", escape="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(folder)
    )


def inverted_index_line() -> Column:
    """'term_id word<TAB>doc, doc, ...' from (term_id, word, docs)."""
    return F.format_string("%d %s\t%s", F.col("term_id"), F.col("word"), F.array_join("docs", ", "))


def frequency_index_line() -> Column:
    """'term_id word<TAB>doc#tf,doc#tf' from (term_id, word, postings)."""
    pairs = F.transform("postings", lambda p: F.concat(p["doc_id"], F.lit("#"), p["tf"].cast("string")))
    return F.format_string("%d %s\t%s", F.col("term_id"), F.col("word"), F.array_join(pairs, ","))


def _write_long_lines(
    numbered: DataFrame, line: Column, folder: str, num_shards: int | None, compression: str | None, mode: str
) -> None:
    """Write an index's lines by word, as ``_by_word`` orders them, without sorting a single large file in one task.

    The lines of a single file are sorted range by range in many tasks and
    saved; the task that writes the file then only passes the ranges on, one
    after the other.
    """
    if num_shards != 1:
        _write_lines(_by_word(numbered, num_shards).select(line.alias("value")), folder, mode, compression)
        return
    spark = numbered.sparkSession
    ranges = fresh_folder(spark, "sorted-lines")
    dealt = numbered.select("word", line.alias("value")).repartitionByRange("word")
    dealt.sortWithinPartitions("word").write.option("maxRecordsPerFile", 0).parquet(ranges)
    saved = spark.read.parquet(ranges)
    # The names of the files follow the order of the ranges.
    parts = [spark.read.schema(saved.schema).parquet(path) for path in sorted(saved.inputFiles())]
    _write_lines(reduce(DataFrame.union, parts).select("value").coalesce(1), folder, mode, compression)


def write_inverted_index(
    numbered: DataFrame, folder: str, num_shards: int | None = 1, compression: str | None = None, mode: str = "errorifexists"
) -> None:
    _write_long_lines(numbered, inverted_index_line(), folder, num_shards, compression, mode)


def write_frequency_index(
    numbered: DataFrame, folder: str, num_shards: int | None = 1, compression: str | None = None, mode: str = "errorifexists"
) -> None:
    _write_long_lines(numbered, frequency_index_line(), folder, num_shards, compression, mode)


def report_line(n_words: str = "n_words", doc: str = "doc_id") -> Column:
    """'N words in file DOC' (an empty name when the document is null)."""
    return F.concat(F.col(n_words).cast("string"), F.lit(" words in file "), F.coalesce(F.col(doc), F.lit("")))


def write_word_count_report(count: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write the one-line report of a (doc_id, n_words) row."""
    _write_lines(count.repartition(1).select(report_line().alias("value")), folder, mode)


# ---------------------------------------------------------------- reading back


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(line): every line of the text files in a folder (decompressed)."""
    return spark.read.text(folder).select(F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(line_no, line) of a folder holding one ordered file, numbered from 1 in file order.

    Order within the file is (block start, position within the block); the
    file is a bounded output (a ranked list or top-k), so one window suffices.
    """
    raw = spark.read.text(folder).select(
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_pos"), "value"
    )
    w = Window.orderBy("_block", "_pos")
    return raw.select(F.row_number().over(w).cast("long").alias("line_no"), F.col("value").alias("line"))


def read_shard_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(shard, line): lines of a sharded output with the 0-based part number of their file."""
    raw = spark.read.text(folder)
    part = F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).cast("int")
    return raw.select(part.alias("shard"), F.col("value").alias("line"))


def path_exists(spark: SparkSession, folder: str) -> bool:
    """Whether a path exists, on whatever file system the session's Hadoop configuration names."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
