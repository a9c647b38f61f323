"""Cutting texts into terms: runs of ASCII letters, of any characters beyond ASCII and, if wanted, of ASCII digits."""

from __future__ import annotations

LETTERS = bytes([*range(65, 91), *range(97, 123), *range(128, 256)])
DIGITS = bytes(range(48, 58))


def term_table(characters: bytes) -> bytes:
    """A byte table that lower-cases A-Z, keeps the other ``characters`` and turns all the rest into spaces."""
    return bytes((c | 32 if 65 <= c <= 90 else c) if c in characters else 32 for c in range(256))


def terms(text: bytes | None, table: bytes) -> list[bytes]:
    """The terms of a whole UTF-8 text in order; null has none."""
    return text.translate(table).split() if text else []
