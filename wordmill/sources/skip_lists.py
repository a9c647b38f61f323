"""Skip lists: the literal words an index leaves out.

An entry is the text before a line's first comma, or the whole line. Nothing
is trimmed, lower-cased or treated as a header or comment, so a saved ranked
list ('word, <TAB>count') reads back as its words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.lines import skip_entry

DEFAULT_LIST = "stopwords.csv"


def _names(lists: str | Sequence[str]) -> list[str]:
    return [lists] if isinstance(lists, str) else list(lists)


def skip_entries(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(entry): distinct entries of skip-list lines."""
    return lines.select(skip_entry(line_col).alias("entry")).distinct()


def scan_skip_list_table(skip_lists: DataFrame, lists: str | Sequence[str] = DEFAULT_LIST) -> DataFrame:
    """Entries of the named lists, from a table (list_name, line_no, line)."""
    return skip_entries(skip_lists.where(F.col("list_name").isin(*_names(lists))))


def scan_skip_list_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Entries of skip-list text files; every path is read and a missing one raises."""
    return skip_entries(spark.read.text(_names(paths)), "value")
