import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_TEXTS
from wordmill.llm import bpe, packing


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(vocabulary)


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_random_texts_encode_as_the_library_does(vocabulary, library):
    chance = random.Random(1)
    parts = [" ", "\n", "a", "e", "th", "ing", "é", "́", "9", ".", "'s", "<|endoftext|>", "\xa0", "漢", "🎉", "THE", "\x1f", "\x85"]
    texts = ["".join(chance.choices(parts, k=chance.randint(1, 25))) for _ in range(3000)]
    got = [b""] * len(texts)
    for at, ids in bpe.codec(vocabulary).encode_all(texts):
        got[at] += ids
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [ids_of(library, t) for t in texts]


def test_encode_decode_and_digests(spark, vocabulary, library, odd_documents):
    encoded = bpe.encode(odd_documents, vocabulary)
    assert sorted((r.doc_id, r.ids) for r in encoded.collect()) == sorted([(i, ids_of(library, t)) for i, t in enumerate(ODD_TEXTS)] + [(3, ids_of(library, "a"))])
    assert {r.doc_id: r.text for r in bpe.decode(encoded, vocabulary).collect()} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}
    for r in bpe.round_trip_digests(odd_documents, vocabulary).collect():
        ids = ids_of(library, ODD_TEXTS[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((ODD_TEXTS[r.doc_id] or "").encode()).hexdigest()
    assert bpe.round_trip_digests(odd_documents.limit(0), vocabulary).count() == 0


def test_pieces_and_packing(word_vocabulary, odd_documents):
    library = Tokenizer.from_file(word_vocabulary)
    packed = packing.pack(packing.pieces(odd_documents, word_vocabulary, room=64, with_ids=True), room=64).collect()
    documents, sequences = {}, {}
    for r in packed:
        assert r.length == len(r.ids) <= 64
        documents.setdefault(r.doc_id, {})[r.piece] = (r.start, r.ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, pieces in documents.items():
        ids = ids_of(library, ODD_TEXTS[i]) + [1]
        assert [pieces[k] for k in sorted(pieces)] == [(s, ids[s : s + 64]) for s in range(0, len(ids), 64)]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= -(-sum(r.length for r in packed) // 64) + 1
    assert packing.pack(packing.pieces(odd_documents.limit(0), word_vocabulary)).count() == 0


def test_evolution_finds_a_perfect_packing():
    chance = random.Random(2)
    sizes = []
    for _ in range(60):
        cuts = sorted(chance.sample(range(1, 1000), 4))
        sizes += [b - a for a, b in zip([0, *cuts], [*cuts, 1000])]
    found = packing.evolve(sizes, 1000, seed=1)
    assert sorted(i for s in found for i in s) == list(range(len(sizes)))
    assert all(sum(sizes[i] for i in s) <= 1000 for s in found) and len(found) <= 61
