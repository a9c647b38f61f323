"""Reading a folder of plain-text files as the corpus.

``spark.read.text`` gives one row per line with a fixed schema; a newline, a
carriage return or both end a line. Like any Hadoop or Spark listing it skips
sub-folders' files and names starting with '_' or '.'. The document id is the
file's base name: Spark exposes it percent-encoded as a URI, so it is decoded
after protecting '+' (which a URI leaves alone but a form decoder would turn
into a space).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def file_base_name() -> Column:
    """The base name of the file a row was read from, exactly as on disk."""
    encoded = F.col("_metadata.file_name")
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def scan_text_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, text): every line of every file directly in ``folder``."""
    return spark.read.text(folder).select(file_base_name().alias("doc_id"), F.col("value").alias("text"))


def tag_document_id(lines: DataFrame) -> DataFrame:
    """(doc_id, n_lines): one row per file read, with its number of lines."""
    return lines.groupBy("doc_id").agg(F.count(F.lit(1)).cast("long").alias("n_lines"))
