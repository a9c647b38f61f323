"""Column expressions shared by the operators: the token rule, path rules, line parsing."""

from wordmill.functions.text import (
    WORD_RUN,
    is_ascii_token,
    is_readable_path,
    utc_day,
    utc_instant,
    word_runs,
)
from wordmill.functions.lines import count_text, is_valid_count, line_word, parsed_count, skip_entry

__all__ = [
    "WORD_RUN",
    "count_text",
    "is_ascii_token",
    "is_readable_path",
    "is_valid_count",
    "line_word",
    "parsed_count",
    "skip_entry",
    "utc_day",
    "utc_instant",
    "word_runs",
]
