"""The three programs from a folder of text files to output folders that the caller names.

The stop-word program's saved ranked list is a skip file for the index programs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.operators import counts as C
from wordmill.operators.tokens import tokens
from wordmill.plans import jobs as J
from wordmill.sinks import text as S
from wordmill.sources.skip_lists import scan_skip_list_files
from wordmill.sources.text_folder import scan_text_corpus


def folder_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, word): the tokens of every file directly in the folder."""
    return tokens(scan_text_corpus(spark, folder))


def stop_words(
    spark: SparkSession, folder: str, counts: str, ranked: str, top: str,
    threshold: int = C.DEFAULT_THRESHOLD, options: J.WriteOptions = J.WriteOptions(),
) -> DataFrame:
    """Write the stop words' counts, ranked list and top ten; fails before writing if an output exists."""
    return J.stop_word_program(spark, folder_tokens(spark, folder), counts, ranked, top, threshold, options=options)


def inverted_index(
    spark: SparkSession, folder: str, out: str, skip_file: str | None = None, doc: str | None = None,
    options: J.WriteOptions = J.WriteOptions(overwrite=True),
) -> DataFrame:
    """Write ``out/index`` and one document's word count in ``out/report``; replaces existing output."""
    skip = scan_skip_list_files(spark, skip_file) if skip_file else None
    return J.inverted_index_program(spark, folder_tokens(spark, folder), skip, out, doc, options)


def frequency_index(
    spark: SparkSession, folder: str, out: str, skip_file: str | None = None,
    options: J.WriteOptions = J.WriteOptions(overwrite=True),
) -> DataFrame:
    """Write ``out/index``; replaces existing output."""
    skip = scan_skip_list_files(spark, skip_file) if skip_file else None
    return J.frequency_index_program(spark, folder_tokens(spark, folder), skip, out, options)


def run_all(
    spark: SparkSession, folder: str, out: str, threshold: int = C.DEFAULT_THRESHOLD, doc: str | None = "collected-works.txt"
) -> DataFrame:
    """All three programs into folders below ``out``; returns (output, line) of every line written."""
    stop_words(spark, folder, f"{out}/counts", f"{out}/stop_list", f"{out}/top_k", threshold)
    inverted_index(spark, folder, f"{out}/inverted", f"{out}/stop_list", doc)
    frequency_index(spark, folder, f"{out}/frequency", f"{out}/stop_list")
    outputs = {
        "counts": "counts", "stop_list": "stop_list", "top_k": "top_k",
        "inverted_index": "inverted/index", "report": "inverted/report", "frequency_index": "frequency/index",
    }
    lines = [S.read_lines(spark, f"{out}/{path}").select(F.lit(name).alias("output"), "line") for name, path in outputs.items()]
    return reduce(DataFrame.unionByName, lines)
