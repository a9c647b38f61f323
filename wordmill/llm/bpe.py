"""Byte-level BPE encoding and decoding by speculation and verification.

A word is first cut greedily into the longest vocabulary tokens. That cut is
the BPE result exactly when no merge would ever cross the border between two
neighbouring tokens, which is decided for all neighbouring pairs at once with
array operations over the merge table. Only words with a failing pair go
through the exact merge procedure.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# The vocabulary's split pattern. White space is Unicode's White_Space.
PRE_TOKENS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
    r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
)
# A text can be cut before a space that a visible character follows and another visible one precedes.
SAFE_CUT = regex.compile(r"(?<=\P{White_Space}) (?=\P{White_Space})")
# With white space beside a space, cutting at every space would not respect the split pattern.
CROWDED_SPACE = regex.compile(r" \p{White_Space}|\p{White_Space} ")
SEGMENT_CHARS = 1 << 20
# Encoded words that a worker remembers between batches.
CACHE_WORDS = 600_000
NO_MERGE = 1 << 40
NEVER = np.int64(NO_MERGE)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def split_words(texts: list[str]) -> tuple[list[list[str]], list[list[str]]]:
    """For each text its first pre-tokens, and the words that follow it after one space each, without the space."""
    heads, rests = [], []
    for text in texts:
        head, *rest = [text] if CROWDED_SPACE.search(text) else text.split(" ")
        heads.append(PRE_TOKENS.findall(head))
        rests.append(rest)
    return heads, rests


class BytePairCodec:
    """Encodes and decodes text with one byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        to_byte = {c: b for b, c in enumerate(byte_symbols())}
        raw = {t: bytes(to_byte[c] for c in t) for t in spec["model"]["vocab"]}
        ids = {raw[t]: i for t, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        token_bytes = {i: b for b, i in ids.items()} | {i: s.encode() for s, i in self.special.items()}
        size = max(token_bytes) + 1
        texts = [token_bytes.get(i, b"") for i in range(size)]
        self.token_text = np.frombuffer(b"".join(texts), np.uint8)
        self.token_sizes = np.array([len(t) for t in texts], np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
        left = np.array([ids[raw[a]] for a, _ in merges], np.int64)
        right = np.array([ids[raw[b]] for _, b in merges], np.int64)
        made = np.array([ids[raw[a] + raw[b]] for a, b in merges], np.int64)
        self.size = size
        self.rank = {pair: r for r, pair in enumerate(zip(left.tolist(), right.tolist()))}
        self.made = made.tolist()
        # How each token came about: its two parts and the rank of the merge (-1: a single byte).
        self.part_left, self.part_right = np.full(size, -1, np.int64), np.full(size, -1, np.int64)
        self.made_at = np.full(size, -1, np.int64)
        self.part_left[made[::-1]], self.part_right[made[::-1]] = left[::-1], right[::-1]
        self.made_at[made[::-1]] = np.arange(len(merges), dtype=np.int64)[::-1]
        codes = left * size + right
        order = np.argsort(codes)
        self.pair_codes, self.pair_ranks = codes[order], order.astype(np.int64)
        self.byte_ids = [ids[bytes([b])] for b in range(256)]
        self.matcher = ahocorasick.Automaton()
        # Tokens that BPE never produces are not proposed.
        reachable = self._reachable(left, right, made)
        for token, i in ids.items():
            if len(token) == 1 or i in reachable:
                self.matcher.add_word(token.decode("latin-1"), i)
        self.matcher.make_automaton()
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.cache: dict[str, bytes] = {}

    def _reachable(self, left: np.ndarray, right: np.ndarray, made: np.ndarray) -> set[int]:
        whole = self.borders_hold(left, right, np.arange(len(left), dtype=np.int64))
        good = {i for i in self.byte_ids}
        for a, b, m, ok in zip(left.tolist(), right.tolist(), made.tolist(), whole.tolist()):
            if ok and a in good and b in good:
                good.add(m)
        return good

    def _merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        codes = a * self.size + b
        at = np.minimum(np.searchsorted(self.pair_codes, codes), len(self.pair_codes) - 1)
        return np.where(self.pair_codes[at] == codes, self.pair_ranks[at], NEVER)

    def borders_hold(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """For each pair of neighbouring tokens, whether no merge (of a rank below ``before``) crosses their border.

        Undoing the merges of both tokens from the latest to the earliest
        visits every pair of pieces that ever touch at the border. Such a
        pair merges if its rank comes before both pieces are used up by
        their own tokens; of equal ranks the left one goes first.
        """
        a, b = a.astype(np.int64), b.astype(np.int64)
        until_a = np.full(len(a), NEVER) if before is None else before.copy()
        until_b = until_a.copy()
        holds = np.ones(len(a), bool)
        live = np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            rank = self._merge_rank(x, y)
            crossed = (rank < until_a[live]) & (rank < until_b[live])
            holds[live[crossed]] = False
            made_x, made_y = self.made_at[x], self.made_at[y]
            open_ = ~crossed & ((made_x >= 0) | (made_y >= 0))
            live, x, y, made_x, made_y = live[open_], x[open_], y[open_], made_x[open_], made_y[open_]
            undo_x = made_x > made_y
            at = live[undo_x]
            a[at], until_a[at] = self.part_right[x[undo_x]], made_x[undo_x]
            at = live[~undo_x]
            # A merge at the border goes before an equal one to its right.
            b[at], until_b[at] = self.part_left[y[~undo_x]], made_y[~undo_x] + 1
        return holds

    def merge(self, word: bytes) -> list[int]:
        """The exact merge procedure: always the earliest-ranked, leftmost pair."""
        parts = [self.byte_ids[b] for b in word]
        if len(parts) > 64:
            return self._merge_long(parts)
        rank, made = self.rank.get, self.made
        ranks = [rank(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < NO_MERGE:
            at = ranks.index(best)
            parts[at : at + 2] = [made[best]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), NO_MERGE)
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), NO_MERGE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same with a queue of pairs, so that very long words take n log n steps."""
        from heapq import heapify, heappop, heappush

        n, rank = len(parts), self.rank.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(r, i, parts[i], parts[i + 1]) for i in range(n - 1) if (r := rank((parts[i], parts[i + 1]))) is not None]
        heapify(queue)
        while queue:
            best, i, x, y = heappop(queue)
            j = after[i] if parts[i] == x else n
            if j >= n or parts[j] != y:
                continue
            parts[i], parts[j] = self.made[best], -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (r := rank((parts[k], parts[after[k]]))) is not None:
                    heappush(queue, (r, k, parts[k], parts[after[k]]))
        return [p for p in parts if p >= 0]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each pre-token as little-endian unsigned 32-bit integers."""
        if not words:
            return []
        raw = [w.encode() for w in words]
        ends = np.cumsum(np.fromiter((len(w) + 1 for w in raw), np.int64, len(raw)))
        # The separator is no byte, so no token reaches over it.
        found = np.array(list(self.matcher.iter_long("Ā".join(w.decode("latin-1") for w in raw))), np.int64).reshape(-1, 2)
        word_of = np.searchsorted(ends, found[:, 0], side="right")
        ids = found[:, 1]
        inside = np.flatnonzero(word_of[1:] == word_of[:-1])
        failing = np.unique(word_of[inside[~self.borders_hold(ids[inside], ids[inside + 1])]])
        data = ids.astype("<u4").tobytes()
        bounds = (4 * np.searchsorted(word_of, np.arange(len(raw) + 1))).tolist()
        out = [data[s:e] for s, e in zip(bounds, bounds[1:])]
        for i in failing.tolist():
            out[i] = np.array(self.merge(raw[i]), "<u4").tobytes()
        return out

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        """The ids of texts without special strings; words new to the worker are encoded together.

        The cache holds what stands after a single space, without the space.
        """
        cache = self.cache
        heads, rests = split_words(texts)
        missing = list(set().union(*rests).difference(cache))
        pieces = [PRE_TOKENS.findall(" " + c) for c in missing]
        unseen = {p for group in (heads, pieces) for ps in group for p in ps}
        known = {p: cache[p[1:]] for p in unseen if p[0] == " " and p[1:] in cache}
        new = list(unseen.difference(known))
        known.update(zip(new, self.encode_words(new)))
        for chunk, ps in zip(missing, pieces):
            cache[chunk] = b"".join([known[p] for p in ps])
        coded = [b"".join([*[known[p] for p in head], *map(cache.__getitem__, rest)]) for head, rest in zip(heads, rests)]
        if len(cache) > CACHE_WORDS:
            for chunk in missing:
                del cache[chunk]
        return coded

    def segments(self, text: str) -> Iterator[str]:
        """The special strings of a text, and what is between them in stretches that can be encoded alone."""
        for part in self.special_split.split(text) if self.special_split else [text]:
            start = 0
            while start < len(part):
                cut = SAFE_CUT.search(part, start + SEGMENT_CHARS) if start + SEGMENT_CHARS < len(part) else None
                end = cut.start() if cut else len(part)
                yield part[start:end]
                start = end

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[tuple[int, bytes]]:
        """(position, ids) of every text, in order and in pieces of bounded size.

        Special strings become their own ids. Null and empty texts have no piece.
        """
        group: list[tuple[int, str]] = []
        size = 0
        for at, text in enumerate(texts):
            for segment in self.segments(text or ""):
                group.append((at, segment))
                size += len(segment)
                if size >= SEGMENT_CHARS:
                    yield from self._encode_group(group)
                    group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[tuple[int, str]]) -> Iterator[tuple[int, bytes]]:
        coded = iter(self._encode_plain([s for _, s in group if s not in self.special]))
        for at, segment in group:
            yield at, np.array([self.special[segment]], "<u4").tobytes() if segment in self.special else next(coded)

    def decode_bytes(self, ids: bytes) -> bytes:
        """The UTF-8 bytes that the ids stand for."""
        tokens = np.frombuffer(ids, "<u4")
        sizes = self.token_sizes[tokens]
        shift = self.token_starts[tokens] - np.cumsum(sizes) + sizes
        return self.token_text[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes()


_codecs: dict[str, BytePairCodec] = {}


def codec(path: str) -> BytePairCodec:
    """The worker's codec for a vocabulary file, loaded once per process."""
    if path not in _codecs:
        _codecs[path] = BytePairCodec(path)
    return _codecs[path]


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids array<bigint>): the token ids of every whole text; null and empty texts give an empty array."""
    source = docs.select(id_col, text_col)

    def run(batches):
        tool = codec(vocabulary)
        for batch in batches:
            ids = [b""] * batch.num_rows
            for at, piece in tool.encode_all(map(pa.StringScalar.as_py, batch[1])):
                ids[at] += piece
            ends = np.cumsum([0, *[len(i) // 4 for i in ids]])
            values = pa.array(np.frombuffer(b"".join(ids), "<u4").astype(np.int64))
            yield pa.record_batch([batch[0], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], names=["id", "ids"])

    return source.mapInArrow(run, f"id {source.schema[0].dataType.simpleString()}, ids array<bigint>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """(id, text): the text of every array of token ids; null and empty arrays give an empty text."""
    source = encoded.select(id_col, ids_col)

    def run(batches):
        tool = codec(vocabulary)
        for batch in batches:
            texts = [tool.decode_bytes(np.array(v or [], "<u4").tobytes()).decode("utf-8", "replace") for v in batch[1].to_pylist()]
            yield pa.record_batch([batch[0], pa.array(texts, pa.string())], names=["id", "text"])

    return source.mapInArrow(run, f"id {source.schema[0].dataType.simpleString()}, text string").withColumnRenamed("id", id_col)


def round_trip_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256): every whole text encoded and decoded again.

    The digests are lower-case hex of the ids as little-endian unsigned 32-bit
    integers and of the decoded text in UTF-8. Null counts as an empty text.
    Ids and decoded text pass in pieces of bounded size, however long the text;
    pieces end between whole characters, so each decodes by itself.
    """
    source = docs.select(id_col, text_col)

    def run(batches):
        tool = codec(vocabulary)
        for batch in batches:
            rows = [_Digest() for _ in range(batch.num_rows)]
            for at, ids in tool.encode_all(map(pa.StringScalar.as_py, batch[1])):
                rows[at].add(ids, tool.decode_bytes(ids))
            columns = zip(*[r.result() for r in rows]) if rows else ([], [], [])
            kinds = (pa.int64(), pa.string(), pa.string())
            yield pa.record_batch([batch[0], *[pa.array(c, k) for c, k in zip(columns, kinds)]], names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_col)


class _Digest:
    """Count and digests of one text's ids and decoded text, fed piece by piece."""

    def __init__(self):
        self.count, self.ids, self.text = 0, hashlib.sha256(), hashlib.sha256()

    def add(self, ids: bytes, decoded: bytes) -> None:
        self.count += len(ids) // 4
        self.ids.update(ids)
        self.text.update(decoded)

    def result(self) -> tuple[int, str, str]:
        return self.count, self.ids.hexdigest(), self.text.hexdigest()
