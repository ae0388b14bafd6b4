"""Packing by best fit: whole documents, exact ids and few sequences."""

import os
import random
import zlib

import numpy as np
import pytest

from fleetwatch.llm import best_fit

# Made up for the test: signs, marks, white space of many kinds, a special token's name and long runs.
ODD = [None, "", " ", "  \n\t x", "don't  stop", "a  b  c　 d", "x <|endoftext|> y", "é " * 300, "日本語 と 한국어", "a" * 5000,
       "Ünï абв рн Й ж", "▁ ▁a ▁▁ b", "tab\there\r\n\r\n  two", "1234 56,7.8 'll 's", "\x00 \x1c \x85 z", "🙂 🙂🙂 "]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return ODD + ["".join(rng.choices("ab é,.'\n   Ж1", k=rng.randint(0, 900))) for _ in range(300)] + ["same text"] * 40


def test_pieces_rebuild_documents_and_fill_sequences(spark, path, texts):
    from tokenizers import Tokenizer

    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)] + [(None, "no id", 5)], "doc_id long, text string, piece int").repartition(3)
    found = best_fit.pack_best_fit(docs, path, capacity=256, group_pieces=150).collect()
    tokenizer = Tokenizer.from_file(path)
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in [*enumerate(texts), (None, "no id")]}
    assert {r.doc_id for r in found} == set(ids)
    for i, whole in ids.items():
        own = sorted((r for r in found if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(whole) // 256))) and all(r.length == 256 for r in own[1:])
        assert own[0].start == 0 and sum(r.length for r in own) == len(whole)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(np.array(whole[r.start : r.start + r.length], dtype="<u4").tobytes())
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = [0, *(o + n for o, n in sorted(pieces))]
        assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 256
    assert len(sequences) <= 1.02 * sum(map(len, ids.values())) / 256 + 3
    assert best_fit.pack_best_fit(docs.limit(0), path).count() == 0


def test_tightest_sequence_is_taken():
    rng = np.random.default_rng(5)
    sizes = np.sort(rng.integers(1, 101, 3000))[::-1]
    sequence, offset = best_fit.best_fit(sizes, 100)
    rooms = []
    for size, own, start in zip(sizes, sequence, offset):
        fitting = [room for room in rooms if room >= size]
        if fitting:
            assert 100 - start == min(fitting) == rooms[own]
            rooms[own] -= size
        else:
            assert own == len(rooms) and start == 0
            rooms.append(100 - size)
