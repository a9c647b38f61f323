"""Parsing rules for saved text outputs: word-count lines and skip-list lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and one or more ASCII digits: the only accepted count text.
_COUNT_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_word(line: str | Column) -> Column:
    """The text before a line's first tab, or the whole line when it has none."""
    return F.substring_index(_col(line), "\t", 1)


def count_text(line: str | Column) -> Column:
    """Everything after a line's first tab, or '' when it has none."""
    ln = _col(line)
    tab = F.instr(ln, "\t")
    return F.when(tab > 0, F.substring(ln, tab + 1, F.length(ln))).otherwise(F.lit(""))


def parsed_count(line: str | Column) -> Column:
    """The count as a bigint, or null when the count text is not a 64-bit integer."""
    text = count_text(line)
    # The pattern rules out the spaces and decimal points a cast would accept;
    # try_cast then gives null for values beyond the bigint range.
    return F.when(text.rlike(_COUNT_PATTERN), text.try_cast("bigint"))


def is_valid_count(line: str | Column) -> Column:
    """True when the count text is an optional sign and digits within the bigint range."""
    return parsed_count(line).isNotNull()


def skip_entry(line: str | Column) -> Column:
    """A skip-list entry: the text before the line's first comma, untrimmed."""
    return F.substring_index(_col(line), ",", 1)
