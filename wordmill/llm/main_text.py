"""Main text of web pages, from markup and from what a host's pages repeat.

Text inside an article element is main text, apart from menus, adverts, forms,
comments and the like within it, and apart from notices: long runs of words
that half of a host's articles share. What stands outside articles is compared
across the pages of a host: their token streams are concatenated and sorted by
suffix, and a long run of words that several different pages share is
boilerplate. Hosts with too many pages to sort together have the pages of each
run counted by hashes instead, with the same result. A page without an article
keeps what is unique to it.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.near_duplicates import mix
from wordmill.llm.runs import keyed_runs
from wordmill.llm.saving import saved
from wordmill.operators.joins import join_small

# Comments, elements whose content is no text, tags, and text. A tag or comment that never ends is dropped with the rest.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][a-z0-9-]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|<[!/?a-z][^>]*(?:>|\Z)|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
# One attribute after the other, so that a word inside a value is never taken for a name.
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that run within a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup td th time tt u var wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NO_MAIN_TEXT = frozenset("nav footer aside form head menu dialog button".split())
# Words that name something beside the main text in class, id or role.
BESIDE = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer gdpr login menu modal nav navbar navigation newsletter notice notification "
    "overlay pager pagination popup promo promotion recommended related replies reply respond search share sharing sidebar signup "
    "skip social sponsor sponsored subscribe toolbar widget".split()
)
# Words that such names add for the layout; with any other word a name speaks of the text's subject, as related-work does.
LAYOUT = frozenset(
    "area bar block body bottom box column container content element group holder inner item items left link links list outer panel "
    "posts right row section slot thread top unit wrap wrapper".split()
)
# Within an article an id often repeats the heading of its section, so there only these are signs.
COMMENTS = frozenset("comment comments disqus replies respond".split())
# A run of this many words that this many different pages share is boilerplate.
RUN = 16
PAGES = 3
# A run inside articles is a notice if this share of the host's different articles has it.
NOTICE_SHARE = 0.5
# Pages of a host that are sorted together at most.
HOST_PAGES = 500


# Classes of these speak of the page's layout.
WHOLE = frozenset("html body main".split())


def _names_beside(value: str, words: frozenset[str]) -> bool:
    """Whether one of the names in an attribute's value is made of these ``words`` and words of layout alone."""
    parts = (set(re.split(r"[^a-z]+", name)) - {""} for name in value.split())
    return any(part & words and part <= BESIDE | LAYOUT for part in parts)


def _beside(name: str, attributes: str, inside: bool) -> tuple[bool, bool]:
    """Whether an element is no main text by its kind or for being hidden, and whether its class, id or role say so.

    ``inside`` tells that it lies in an article.
    """
    if name in NO_MAIN_TEXT:
        return True, False
    named = False
    for key, value in ATTRIBUTE.findall(attributes) if attributes else ():
        key, value = key.lower(), value.strip("\"'").lower()
        if key == "hidden" or (key == "aria-hidden" and value == "true"):
            return True, False
        if key == "style" and "display:none" in value.replace(" ", ""):
            return True, False
        if key in ("class", "id", "role") and _names_beside(value, COMMENTS if inside and key == "id" else BESIDE):
            named = True
    return False, named and name not in WHOLE and name not in HEADINGS


def blocks(page: str) -> list[tuple[str, bool, bool]]:
    """(text, in_article, beside) of every block of a page, in page order.

    ``beside`` marks menus, headers, footers, adverts and the like. Elements
    that are never closed end with the element around them. If all articles lie
    in elements with names such as sidebar, the outermost ones are still main
    text, unless the page has more text outside them.
    """
    found = list(_blocks(page))
    least = min((marks for _, article, beside, marks in found if article and not beside), default=0)
    if least:
        inside = sum(len(t) for t, article, beside, marks in found if article and not beside and marks == least)
        outside = sum(len(t) for t, article, beside, marks in found if not (article or beside or marks))
        least = least if inside > outside else 0
    return [(t, article, beside or marks > (least if article else 0)) for t, article, beside, marks in found]


def _blocks(page: str) -> Iterator[tuple[str, bool, bool, int]]:
    """The blocks, with the number of elements around them, or around their article, that are named like something beside the text."""
    open_: list[tuple[str, bool, bool, bool, int]] = []  # name, in an article, beside the text, in a header, named elements
    parts: list[str] = []
    state, heading = (False, False, False, 0), False

    def flush() -> Iterator[tuple[str, bool, bool, int]]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            # Of an article's header only the headings are main text.
            yield text, state[0], state[1] or (state[2] and not (state[0] and heading)), state[3]

    for piece in MARKUP.finditer(page):
        if piece["text"]:
            parts.append(piece["text"])
            continue
        if not piece["name"]:
            continue
        name = piece["name"].lower()
        if name in VOID:
            parts.append(" ") if name in INLINE else (yield from flush())
            continue
        beside, named = (False, False) if piece["end"] else _beside(name, piece["attributes"], bool(open_) and open_[-1][1])
        if name in INLINE and not (beside or named) and not any(o[0] == name for o in open_[-1:]):
            if name in ("td", "th"):
                parts.append(" ")
            continue
        yield from flush()
        if piece["end"]:
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] == name:
                    del open_[i:]
                    break
        else:
            # A paragraph ends where the next block begins, a list item where the next one does.
            if open_ and open_[-1][0] in ("p", *HEADINGS) or (name == "li" and open_ and open_[-1][0] == "li"):
                open_.pop()
            above = open_[-1][1:] if open_ else (False, False, False, 0)
            # An outermost article's own names don't count, and a main element is never beside the text.
            named = named and (above[0] or name != "article")
            marks = 0 if name == "main" and not above[0] else above[3] + (named and not above[0])
            open_.append((name, above[0] or name == "article", above[1] or beside or (named and above[0]), above[2] or name == "header", marks))
        state = open_[-1][1:] if open_ else (False, False, False, 0)
        heading = any(o[0] in HEADINGS for o in open_[-2:])
    yield from flush()


def shared_runs(streams: list[list[str]], share: float = 0, least: int = PAGES) -> list[np.ndarray]:
    """For each stream at which of its words a run of RUN words begins that ``share`` of the different streams have, and ``least``.

    The concatenated streams' suffixes are sorted by their first RUN words, by
    doubling; equal ones are neighbours. Equal streams count as one.
    """
    sizes = [len(s) for s in streams]
    if not sum(sizes):
        return [np.zeros(0, bool) for _ in streams]
    words = np.fromiter((xxhash.xxh3_64_intdigest(w) for s in streams for w in s), np.uint64, sum(sizes))
    _, rank = np.unique(words, return_inverse=True)
    # Every stream ends with a mark of its own, which no other suffix shares.
    starts = np.cumsum([0, *[n + 1 for n in sizes]])
    text = np.zeros(starts[-1], np.int64)
    ends = starts[1:] - 1
    text[ends] = rank.max() + 1 + np.arange(len(sizes))
    inside = np.ones(len(text), bool)
    inside[ends] = False
    text[inside] = rank
    order, width = text, 1
    while width < RUN:
        later = np.concatenate([order[width:], np.full(min(width, len(order)), -1)])[: len(order)]
        _, order = np.unique(order * (order.max() + 2) + later + 1, return_inverse=True)
        width *= 2
    _, page = np.unique([xxhash.xxh3_64_intdigest("\n".join(s)) for s in streams], return_inverse=True)
    of_page = np.repeat(page, [n + 1 for n in sizes])
    seen = np.unique(np.stack([order, of_page]), axis=1)[0]
    shared = np.bincount(seen, minlength=order.max() + 1)[order] >= max(least, share * (page.max() + 1))
    # With few pages the marks themselves could pass.
    shared &= np.arange(len(text)) + RUN <= np.repeat(ends, [n + 1 for n in sizes])
    return [shared[s : s + n] for s, n in zip(starts, sizes)]


def covered(begins: np.ndarray) -> np.ndarray:
    """Which words lie in a run of RUN words, from where these begin."""
    change = np.zeros(len(begins) + RUN, np.int64)
    change[: len(begins)] += begins
    change[RUN:] -= begins
    return np.cumsum(change)[: len(begins)] > 0


def repeated_words(streams: list[list[str]]) -> list[np.ndarray]:
    """For each stream which of its words lie in a run of RUN words that PAGES different streams share."""
    return [covered(begins) for begins in shared_runs(streams)]


def run_hashes(host: str, words: list[str]) -> np.ndarray:
    """Hashes of a host's runs of RUN words, by the place of their first word."""
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(0, len(words) - RUN + 1)
    runs = np.full(n, xxhash.xxh3_64_intdigest(host), np.uint64)
    for i in range(RUN if n else 0):
        runs = mix(runs * np.uint64(31) + hashed[i : n + i])
    return runs.view(np.int64)


def _unique_text(page: list[dict], repeated: np.ndarray) -> str:
    """The blocks of which less than half the words are repeated, without those beside the text."""
    at, kept = 0, []
    for block in page:
        size = len(block["text"].split())
        if not block["beside"] and 2 * repeated[at : at + size].sum() < size:
            kept.append(block["text"])
        at += size
    return "\n\n".join(kept)


def _words(page: list[dict]) -> list[str]:
    return [w for b in page for w in b["text"].split()]


def _unique_on_large_hosts(around: DataFrame, kind: str) -> DataFrame:
    """(id, url, text) of the rows that ask, with the pages of every run counted over the whole host."""

    def number(batches):
        for batch in batches:
            streams = [(h or "") + "\n" + "\n".join(_words(page)) for h, page in zip(batch["host"].to_pylist(), batch["others"].to_pylist())]
            prints = np.fromiter(map(xxhash.xxh3_64_intdigest, streams), np.uint64, len(streams)).view(np.int64)
            yield pa.record_batch([*batch.columns, pa.array(prints)], names=[*batch.schema.names, "page"])

    def list_runs(batches):
        for batch in batches:
            for host, asks, others, page in zip(*(batch[c].to_pylist() for c in ("host", "asks", "others", "page"))):
                runs = run_hashes(host, _words(others))
                n = len(runs)
                yield pa.record_batch([pa.array(np.full(n, page)), pa.array(np.full(n, asks)), pa.array(runs), pa.array(np.arange(n))], names=["page", "asks", "run", "place"])

    def cut(batches):
        for batch in batches:
            texts = []
            for others, places in zip(batch["others"].to_pylist(), batch["places"].to_pylist()):
                repeated = np.zeros(len(_words(others)), bool)
                for place in (places or "").split(",") if places else ():
                    repeated[int(place) : int(place) + RUN] = True
                texts.append(_unique_text(others, repeated))
            yield pa.record_batch([batch["id"], batch["url"], pa.array(texts, pa.string())], names=["id", "url", "text"])

    others = "others array<struct<text:string,beside:boolean>>"
    # Equal streams have the same number and count as one page.
    numbered = saved(around.select("id", "url", "host", "asks", "others").mapInArrow(number, f"{kind}, host string, asks boolean, {others}, page bigint"), "numbered-pages")
    runs = numbered.select("host", "asks", "others", "page").mapInArrow(list_runs, "page bigint, asks boolean, run bigint, place bigint")
    shared = runs.select("run", "page").distinct().groupBy("run").count().where(F.col("count") >= PAGES).select("run")
    found = join_small(runs.where("asks"), saved(shared, "shared-runs"), ["run"], "inner", salt=F.col("page"))
    places = found.groupBy("page").agg(F.array_join(F.collect_set("place"), ",").alias("places"))
    asking = join_small(numbered.where("asks"), saved(places, "repeated-places"), ["page"], "left", salt=F.col("id"))
    return asking.select("id", "url", "others", "places").mapInArrow(cut, f"{kind}, text string")


def unpacked(main: bytes) -> str:
    """The text of an article, which is compressed while it is stored and compared."""
    return zlib.decompress(main).decode()


def without_notices(text: str, host: str, notices: np.ndarray) -> str:
    """An article's text without the blocks of which half the words lie in runs that are ``notices`` of the host.

    An article that would lose half its words is a copy of others and stays whole.
    """
    main = text.split("\n\n")
    words = [b.split() for b in main]
    runs = run_hashes(host, [w for b in words for w in b])
    repeated = np.zeros(sum(map(len, words)), bool)
    repeated[: len(runs)] = np.isin(runs, notices)
    ends = np.cumsum([len(b) for b in words])
    inside = np.diff(np.cumsum(covered(repeated))[ends - 1], prepend=0)
    dropped = [2 * n >= len(b) for n, b in zip(inside, words)]
    if 2 * sum(len(b) for b, d in zip(words, dropped) if d) >= len(repeated):
        return text
    return "\n\n".join(b for b, d in zip(main, dropped) if not d)


def host_notices(articles: DataFrame) -> DataFrame:
    """(host, notices): hashes of the runs of words that NOTICE_SHARE of a host's different articles share.

    The articles of a large host are sorted in parts. What half of all have,
    half of some part has, so only such runs are counted over the whole host.
    """
    sizes = saved(articles.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / HOST_PAGES).alias("parts"), F.count_distinct("page").alias("pages")), "host-sizes")
    large = join_small(articles, sizes.where(F.col("pages") >= PAGES), ["host"], "inner", salt=F.col("page"))
    dealt = large.select(F.xxhash64("host", F.pmod("page", "parts")).alias("key"), "host", "parts", "main").repartition("key").sortWithinPartitions("key")

    def find(batches):
        for table in keyed_runs(batches, 1):
            keys = table["key"].to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for start, end in zip(bounds, bounds[1:]):
                part = table.slice(start, end - start)
                host = part["host"][0].as_py()
                streams = [unpacked(main).split() for main in part["main"].to_pylist()]
                begins = shared_runs(streams, NOTICE_SHARE, PAGES if part["parts"][0].as_py() == 1 else 1)
                found = {run for words, at in zip(streams, begins) if at.any() for run in run_hashes(host, words)[np.flatnonzero(at)].tolist()}
                yield pa.record_batch([pa.array([host] * len(found), pa.string()), pa.array(list(found), pa.int64())], names=["host", "run"])

    def look_up(batches):
        for batch in batches:
            for host, page, main, runs in zip(*(c.to_pylist() for c in batch.columns)):
                held = np.intersect1d(run_hashes(host, unpacked(main).split()), runs)
                yield pa.record_batch([pa.array([host] * len(held), pa.string()), pa.array([page] * len(held), pa.int64()), pa.array(held, pa.int64())], names=["host", "page", "run"])

    likely = saved(dealt.mapInArrow(find, "host string, run bigint").groupBy("host").agg(F.collect_set("run").alias("runs")), "likely-notices")
    held = join_small(articles, likely, ["host"], "inner", salt=F.col("page")).select("host", "page", "main", "runs")
    counts = held.mapInArrow(look_up, "host string, page bigint, run bigint").distinct().groupBy("host", "run").count()
    notices = join_small(counts, sizes, ["host"], "inner").where((F.col("count") >= PAGES) & (F.col("count") >= NOTICE_SHARE * F.col("pages")))
    return saved(notices.groupBy("host").agg(F.collect_list("run").alias("notices")), "notices")


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text, n_chars) for every page: its main text, blocks joined by an empty line.

    White space within a block is one space. Null and empty pages, and pages
    without main text, have an empty text. Pages without a url form one host.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, "^[^:/?#]*:?//([^/?#]*)", 1)), F.lit(""))
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    kind = f"id {source.schema['id'].dataType.simpleString()}, url {source.schema['url'].dataType.simpleString()}"

    def parse(batches):
        for batch in batches:
            texts, others = [], []
            for page in batch["html"]:
                found = blocks(page.as_py() or "")
                main = [t for t, article, beside in found if article and not beside]
                texts.append(zlib.compress("\n\n".join(main).encode(), 1) if main else None)
                others.append([{"text": t, "beside": beside} for t, article, beside in found if not article])
            kinds = pa.list_(pa.struct([("text", pa.string()), ("beside", pa.bool_())]))
            yield pa.record_batch([*batch.select(["id", "url", "host"]).columns, pa.array(texts, pa.binary()), pa.array(others, kinds)], names=["id", "url", "host", "main", "others"])

    parsed = source.mapInArrow(parse, f"{kind}, host string, main binary, others array<struct<text:string,beside:boolean>>")
    around = saved(parsed.select("id", "url", "host", F.col("main").isNull().alias("asks"), "others"), "around-articles")
    large = saved(around.groupBy("host").count().where(F.col("count") > HOST_PAGES).select("host"), "large-hosts")
    small = join_small(around, large, ["host"], "left_anti", salt=F.col("others"))

    def compare(batches):
        for table in keyed_runs(batches, 1):
            keys = table["key"].to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for start, end in zip(bounds, bounds[1:]):
                part = table.slice(start, end - start).combine_chunks()
                others = part["others"].to_pylist()
                texts = [_unique_text(page, repeated) for page, repeated in zip(others, repeated_words([_words(page) for page in others]))]
                found = pa.table([part["id"], part["url"], pa.array(texts, pa.string())], names=["id", "url", "text"])
                yield from found.filter(part["asks"]).to_batches()

    by_host = small.select(F.xxhash64("host").alias("key"), "id", "url", "asks", "others").repartition("key").sortWithinPartitions("key", "id")
    unique = by_host.mapInArrow(compare, f"{kind}, text string")
    # Runs are only counted where a page without an article needs them.
    asked = saved(join_small(around.where("asks").select("host").distinct(), large, ["host"], "left_semi"), "asked-hosts")
    if not asked.isEmpty():
        unique = unique.union(_unique_on_large_hosts(join_small(around, asked, ["host"], "left_semi", salt=F.col("others")), kind))

    def cut(batches):
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("host", "main", "notices")))
            texts = [without_notices(unpacked(main), host, np.array(found)) if found else unpacked(main) for host, main, found in rows]
            yield pa.record_batch([batch["id"], batch["url"], pa.array(texts, pa.string())], names=["id", "url", "text"])

    articles = parsed.where(F.col("main").isNotNull()).select("id", "url", "host", "main", F.xxhash64("main").alias("page"))
    articles = saved(articles, "articles")
    cleaned = join_small(articles, host_notices(articles), ["host"], "left", salt=F.col("page")).mapInArrow(cut, f"{kind}, text string")
    both = cleaned.union(unique)
    return both.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("bigint").alias("n_chars"))
