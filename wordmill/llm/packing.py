"""Packing documents into token sequences with a grouping genetic algorithm.

A solution is a set of sequences, and whole sequences are its genes. Crossover
puts well-filled sequences of one parent into another, takes out the sequences
that now hold documents twice, and best-fits the displaced documents.

The documents are dealt to islands that evolve in parallel. After each epoch
an island's full sequences, its elite, are final; the other documents migrate
to new islands. The last epoch keeps every sequence.
"""

from __future__ import annotations

import os
import random
import zlib
from bisect import bisect_left, insort
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.bpe import CACHE_WORDS, SEGMENT_CHARS, byte_symbols
from wordmill.llm.runs import keyed_runs
from wordmill.llm.saving import saved

SPACE = regex.compile(r"\p{White_Space}")
WORD = regex.compile(r"\P{White_Space}+")
# Python's split() also splits at these, which are not white space in Unicode.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")
# Small Latin letters, which are one token run and stay as they are when texts are normalised.
LETTERS = regex.compile("[a-zß-öø-ɏ]+")
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# How every special string of the vocabulary begins.
SPECIAL = "<|"
SYMBOLS = byte_symbols()
# Documents per island, in expectation.
ISLAND = 4000
EPOCHS = 3
PARENTS = 6
GENERATIONS = 24
# A sequence with at most this share of unused room is full.
FULL = 0.002


class WordTokenizer:
    """Token ids of texts whose words are encoded independently; each word is encoded once per worker."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cache: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        """The ids of one word; closing punctuation is a token apart from the letters before it."""
        stem = word.rstrip(PUNCTUATION)
        if stem != word and stem[-1:].islower() and LETTERS.fullmatch(stem[-1]) and SPECIAL not in word:
            known = self.cache.get
            ids = (known(stem) or self._word(stem)) + (known(word[len(stem) :]) or self._word(word[len(stem) :]))
        elif LETTERS.fullmatch(word) and word.islower():
            symbols = word if word.isascii() else "".join(map(SYMBOLS.__getitem__, word.encode()))
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(symbols)], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self.cache) < CACHE_WORDS:
            self.cache[word] = ids
        return ids

    def encode(self, text: str | None):
        """The ids as little-endian unsigned 32-bit integers, in pieces of bounded size."""
        text, start, known = text or "", 0, self.cache.get
        while start < len(text):
            cut = SPACE.search(text, start + SEGMENT_CHARS) if start + SEGMENT_CHARS < len(text) else None
            end = cut.start() if cut else len(text)
            part = text[start:end]
            # The vocabulary is for small letters. Only the capital sigma depends on its place,
            # and special strings are looked for before letters become small.
            if SPECIAL not in part and "Σ" not in part:
                part = part.lower()
            words = WORD.findall(part) if SEPARATORS.search(part) else part.split()
            yield b"".join([known(w) or self._word(w) for w in words])
            start = end


_tokenizers: dict[str, WordTokenizer] = {}


def pieces(docs: DataFrame, vocabulary: str, room: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """(id, piece, start, length, ids_crc32[, ids]): every whole document as pieces of at most ``room`` tokens.

    A document is its token ids and ``end_id``; null and empty texts are
    ``end_id`` alone. Only the last piece of a document is shorter than
    ``room``. ``ids`` is an array of the piece's ids.
    """
    source = docs.select(id_col, text_col)
    names = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def run(batches):
        if vocabulary not in _tokenizers:
            _tokenizers[vocabulary] = WordTokenizer(vocabulary)
        tool = _tokenizers[vocabulary]
        last = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for at, text in enumerate(batch[1]):
                held, number = b"", 0
                for ids in chain(tool.encode(text.as_py()), [last]):
                    held += ids
                    done = 0
                    while len(held) - done > 4 * room:
                        rows.append((at, number, held[done : done + 4 * room]))
                        done, number = done + 4 * room, number + 1
                    held = held[done:]
                rows.append((at, number, held))
            if not rows:
                continue
            at, number, ids = zip(*rows)
            columns = [
                batch[0].take(pa.array(at, pa.int64())),
                pa.array(number, pa.int32()),
                pa.array([n * room for n in number], pa.int64()),
                pa.array([len(i) // 4 for i in ids], pa.int64()),
                pa.array(map(zlib.crc32, ids), pa.int64()),
            ]
            if with_ids:
                columns.append(pa.array([np.frombuffer(i, "<u4").astype(np.int64) for i in ids], pa.list_(pa.int64())))
            yield pa.record_batch(columns, names=names)

    kind = source.schema[0].dataType.simpleString()
    schema = f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)


Sequence = list[int]


def best_fit(sequences: list[Sequence], used: list[int], items: list[int], sizes: list[int], room: int) -> None:
    """Put each item, largest first, where it leaves the least room; open a sequence where none has room."""
    gaps = sorted((room - u, i) for i, u in enumerate(used) if u < room)
    for item in sorted(items, key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        at = bisect_left(gaps, (size, -1))
        if at < len(gaps):
            gap, i = gaps.pop(at)
        else:
            gap, i = room, len(sequences)
            sequences.append([])
            used.append(0)
        sequences[i].append(item)
        used[i] += size
        if gap > size:
            insort(gaps, (gap - size, i))


def evolve(sizes: list[int], room: int, seed: int) -> list[Sequence]:
    """Sequences of item numbers, as few as the algorithm finds; none holds more than ``room``."""
    chance = random.Random(seed)
    fewest = -(-sum(sizes) // room)

    def worth(sequences: list[Sequence], used: list[int]) -> tuple[int, int]:
        return len(sequences), -sum(u * u for u in used)

    population = []
    for turn in range(PARENTS):
        # The first parent is plain best fit; the others start from random pairs of documents.
        order = list(range(len(sizes)))
        chance.shuffle(order)
        sequences, used, rest = [], [], order
        if turn:
            rest = order[len(order) // 4 :]
            for a, b in zip(order[: len(order) // 4 : 2], order[1 : len(order) // 4 : 2]):
                if sizes[a] + sizes[b] <= room:
                    sequences.append([a, b])
                    used.append(sizes[a] + sizes[b])
                else:
                    rest += [a, b]
            if (len(order) // 4) % 2:
                rest.append(order[len(order) // 4 - 1])
        best_fit(sequences, used, rest, sizes, room)
        population.append((worth(sequences, used), sequences, used))
        if len(sequences) <= fewest:
            return sequences
    for _ in range(GENERATIONS):
        population.sort(key=lambda p: p[0])
        (_, giver, full), (_, taker, taken) = chance.sample(population[: PARENTS - 1], 2)
        injected = [i for i, u in enumerate(full) if u >= room * (1 - FULL) and chance.random() < 0.5]
        held = bytearray(len(sizes))
        sequences, used = [giver[i][:] for i in injected], [full[i] for i in injected]
        for sequence in sequences:
            for item in sequence:
                held[item] = 1
        displaced = []
        for sequence, u in zip(taker, taken):
            # Sequences with much room are broken up too.
            if any(map(held.__getitem__, sequence)) or (u < room * (1 - FULL) and chance.random() < 0.5):
                displaced += [item for item in sequence if not held[item]]
            else:
                sequences.append(sequence[:])
                used.append(u)
        best_fit(sequences, used, displaced, sizes, room)
        population[-1] = (worth(sequences, used), sequences, used)
        if len(sequences) <= fewest:
            return sequences
    return min(population, key=lambda p: p[0])[1]


def pack(items: DataFrame, room: int = 4096) -> DataFrame:
    """The rows of ``pieces`` with ``sequence_id`` and ``offset``: their sequence and their place in it.

    Every row is placed once; a sequence has no gaps and at most ``room`` tokens.
    """
    items = saved(items, "pieces")
    names = items.columns
    whole = items.where(F.col("length") >= room).select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    packed, rest = [whole], items.where(F.col("length") < room)
    for epoch in range(EPOCHS):
        last = epoch == EPOCHS - 1
        islands = max(1, -(-rest.count() // ISLAND))
        island = F.pmod(F.xxhash64(names[0], "piece", F.lit(epoch)), F.lit(islands))
        dealt = rest.select(island.alias("island"), *names).repartition("island").sortWithinPartitions("island", "length", *names[:2])

        def run(batches, epoch=epoch, last=last):
            for table in keyed_runs(batches, 1):
                keys = table[0].to_numpy()
                bounds = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
                for start, end in zip(bounds, bounds[1:]):
                    part = table.slice(start, end - start).combine_chunks()
                    sizes = part["length"].to_pylist()
                    number, offset = np.full(len(sizes), -1), np.zeros(len(sizes), np.int64)
                    for i, sequence in enumerate(evolve(sizes, room, int(keys[start]))):
                        length = [sizes[item] for item in sequence]
                        if last or sum(length) >= room * (1 - FULL):
                            number[sequence] = ((int(keys[start]) * EPOCHS + epoch) << 32) + i
                            offset[sequence] = np.cumsum([0, *length[:-1]])
                    yield from part.drop_columns("island").append_column("sequence_id", pa.array(number, pa.int64())).append_column("offset", pa.array(offset)).to_batches()

        kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in items.schema)
        placed = saved(dealt.mapInArrow(run, f"{kinds}, sequence_id bigint, offset bigint"), "packed")
        packed.append(placed.where("sequence_id >= 0"))
        rest = placed.where("sequence_id < 0").select(*names)
    joined = packed[0]
    for part in packed[1:]:
        joined = joined.unionByName(part)
    return joined
