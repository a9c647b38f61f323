"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is built from Spark's own string and array functions. Positions
are code points from 0, the end excluded.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"
# Running values are taken over stretches of so many array items, and texts are cut from parts of so many characters,
# so that the work on a text grows in proportion to its length and its spans.
STRETCH = 1024
PART = 4096
# Spans scoring less than this are not reported.
LEAST_SCORE = 0.5
# Characters before a span in which context words count.
CONTEXT_CHARS = 48


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each whole number of an array, all those before it combined; 0 for the first."""

    def scanned(items: Column) -> Column:
        start = F.array(F.lit(0))
        return F.aggregate(items, start, lambda done, item: F.concat(done, F.array(combine(F.element_at(done, -1), item))))

    def joined(stretches: Column) -> Column:
        # The last value is the whole array's, before which no stretch starts.
        bases = F.slice(scanned(F.transform(stretches, lambda s: F.element_at(s, -1))), 1, F.size(stretches))
        return F.flatten(F.zip_with(stretches, bases, lambda s, base: F.transform(F.slice(s, 1, F.greatest(F.size(s) - 1, F.lit(0))), lambda v: combine(base, v))))

    numbers = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / STRETCH).cast("int"))
    stretches = F.transform(numbers, lambda n: scanned(F.slice(values, n * STRETCH + 1, STRETCH)))
    return F.when(F.size(values) > 0, _let(stretches, joined)).otherwise(F.array().cast("array<int>"))


def _parts(text: Column) -> Column:
    """The text in parts of ``PART`` characters; the last may be shorter."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0))


def _cut(parts: Column, start: Column, end: Column) -> Column:
    """The characters of a text, given in parts, from ``start`` up to ``end``."""

    def piece(n: Column) -> Column:
        first = F.greatest(start - n * PART, F.lit(0))
        return F.substr(F.get(parts, n), first + 1, F.least(end - n * PART, F.lit(PART)) - first)

    numbers = F.sequence(F.floor(start / PART).cast("int"), F.floor((end - 1) / PART).cast("int"))
    return F.when(end > start, F.array_join(F.transform(numbers, piece), "")).otherwise("")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid_address(value: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
    return value.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _valid_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(8, 15)


def _valid_account(value: Column) -> Column:
    """Mod-97 check of an international account number: country and check digits go last, letters count 10 to 35."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        number = F.ascii(char) - F.when(char.rlike("[0-9]"), 48).otherwise(55)
        return (rest * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.aggregate(F.split(moved, "(?<=.)(?=.)"), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. ``score`` is that of a confirmed span; a context word before it adds ``bonus``."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column] | None
    score: float
    context: str
    bonus: float = 0.1


# Possessive repeats and the conditions on what precedes a match keep the
# search linear on very long runs of letters or digits; they change no match.
EMAIL = Kind(
    "email",
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    None, 0.9, "mail|contact|write",
)
ADDRESS = Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _valid_address, 0.6, r"\bip\b|address|host|server")
CARD = Kind(
    "card",
    r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    lambda value: F.call_function("luhn_check", _digits(value)), 0.8, "card|visa|credit|payment",
)
PHONE = Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _valid_phone, 0.7, "phone|call|tel|mobile|fax")
ACCOUNT = Kind(
    "iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", _valid_account, 0.9, "iban|account|bank"
)
# A number without a country code is a phone number only where the text says so.
LOCAL_PHONE = Kind(
    "local_phone",
    r"(?<![0-9+(])(?<![0-9][\x20).-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    None, 0.3, "phone|call|tel|mobile|fax", 0.4,
)
BASE_KINDS = (EMAIL, ADDRESS, CARD, PHONE)
KINDS = (*BASE_KINDS, ACCOUNT, LOCAL_PHONE)


def _spans(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind, in text order."""
    # What lies between two matches, each with the match that follows it.
    pieces = F.zip_with(
        F.split(text, kind.pattern, -1),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
        lambda gap, value: F.struct(F.length(gap).alias("gap"), F.coalesce(F.length(value), F.lit(0)).alias("size"), value.alias("value")),
    )

    def placed(found: Column) -> Column:
        before = _running(F.transform(found, lambda p: p["gap"] + p["size"]), lambda a, b: a + b)
        return F.zip_with(found, before, lambda p, at: F.struct((at + p["gap"]).alias("start"), (at + p["gap"] + p["size"]).alias("end"), p["value"].alias("value")))

    confirmed = F.filter(_let(pieces, placed), lambda s: s["value"].isNotNull() & (kind.confirm(s["value"]) if kind.confirm else F.lit(True)))

    def scored(parts: Column, span: Column) -> Column:
        before = F.lower(_cut(parts, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)), span["start"]))
        score = F.lit(kind.score) + F.when(before.rlike(kind.context), kind.bonus).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), score.alias("score"))

    both = F.struct(_parts(text).alias("parts"), confirmed.alias("spans"))
    reported = _let(both, lambda b: F.filter(F.transform(b["spans"], lambda s: scored(b["parts"], s)), lambda s: s["score"] >= LEAST_SCORE))
    return F.when(text.rlike(kind.pattern), reported.cast(SPAN)).otherwise(F.array().cast(SPAN))


def personal_data(text: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """array<struct<kind, start, end, score>>: all spans, by kind in the given order, then by start.

    Null and empty texts have no spans. Spans of different kinds may overlap.
    """
    whole = F.coalesce(text, F.lit(""))
    return F.concat(*[_spans(whole, kind) for kind in kinds])


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans count as the first one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def reached(found: Column) -> Column:
        # How far the spans before each one reach.
        ends = _running(F.transform(found, lambda s: s["end"]), F.greatest)
        return F.zip_with(found, ends, lambda s, at: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), at.alias("at")))

    def rewritten(given: Column) -> Column:
        parts, found = given["parts"], given["spans"]
        first = F.filter(found, lambda s: s["start"] >= s["at"])
        new = F.transform(first, lambda s: F.concat(_cut(parts, s["at"], s["start"]), F.lit("<"), s["kind"], F.lit(">")))
        return F.concat(F.array_join(new, ""), _cut(parts, F.array_max(F.transform(found, lambda s: s["end"])), given["length"]))

    given = F.struct(_parts(text).alias("parts"), _let(ordered, reached).alias("spans"), F.length(text).alias("length"))
    return F.when(F.size(spans) > 0, _let(given, rewritten)).otherwise(text)


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``df`` has this name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with personal data in ``text_col`` replaced by its kind; null stays null."""
    spans = unused_name(docs, "spans")
    return docs.withColumn(spans, personal_data(F.col(text_col))).withColumn(text_col, redacted(F.col(text_col), F.col(spans))).drop(spans)


def count_of(spans: Column, kind: Kind) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind.name)).cast("long")
