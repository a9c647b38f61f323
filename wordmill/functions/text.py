"""The token rule as Spark column expressions.

A *word run* is a maximal stretch of letters (any script), decimal digits (any
script), nonspacing marks and ``_`` that does not begin with a mark. A *token*
is a run made only of ``a-z`` and ``0-9``; any other run is dropped whole, so
``café`` gives nothing rather than ``caf``. Lines are lower-cased first with
Unicode's full, locale-independent mapping.

Everything here is a built-in expression, so it runs inside whole-stage
code generation next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of letters, decimal digits, nonspacing marks and '_', not starting with a mark.
WORD_RUN = r"[\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_runs(text: str | Column) -> Column:
    """Array of the word runs of a line, lower-cased, in order of appearance."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_RUN), 0)


def is_ascii_token(piece: str | Column) -> Column:
    """True when a word run is a token: only a-z and 0-9.

    For a lower-cased word run the only ASCII characters possible are a-z,
    0-9 and '_', so the test is "one byte per character and no '_'", two
    cheap built-ins instead of a regex per token.
    """
    p = _col(piece)
    return (F.octet_length(p) == F.length(p)) & ~p.contains("_")


def is_readable_path(path: str | Column) -> Column:
    """True for files a folder reader reads: directly in the folder, not hidden.

    Paths in subfolders and base names starting with '_' or '.' are skipped, as a
    Hadoop or Spark file listing skips them.
    """
    p = _col(path)
    return ~p.contains("/") & ~p.startswith("_") & ~p.startswith(".")


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))


def utc_instant(value) -> Column:
    """A timestamp literal; a string or naive datetime without a zone is read as UTC."""
    import datetime as dt
    import re

    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.lit(value)
    text = str(value)
    if not re.search(r"(Z|[+-]\d\d:?\d\d)$", text):
        text += "+00:00"
    return F.lit(text).cast("timestamp")
