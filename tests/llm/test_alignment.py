"""Aligned tokenizers against a direct walk over whole texts."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from fleetwatch.llm import alignment

# Made up for the test: copies, many kinds of white space, names of special tokens, signs that get lost.
ODD = [None, "", " ", "   ", "\n", " a  b   c", "don't\tstop\r\n\r\nnow ", "a  b  c　 d", "x <|endoftext|> <s> </s> <0x41> <unk> y",
       "a▁b", "tail ▁ x", "é é ﬁ ½", "日本語 と 한국어 текст", "🙂 🙂🙂", "\x00 \x1c \x85 z", "a" * 3000, "same", "same", "same"]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def whole_text(tokenizer, pieces, text):
    """Groups and links of one text, tokenised at once."""
    if not text:
        return [], []
    raw, alphabet = (" " + text).encode(), {c: b for c, b in alignment.byte_alphabet().items()}
    sides = []
    a = tokenizer.encode(" " + text, add_special_tokens=False).ids
    sides.append([(i, bytes(alphabet[c] for c in tokenizer.id_to_token(i))) for i in a])
    b = pieces.encode(text)
    sides.append([(i, bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in b])
    ends = []
    for side in sides:
        if b"".join(x for _, x in side) != raw:
            return [], []
        at, own = 0, {}
        for k, (i, x) in enumerate(side):
            at += len(x)
            own[at] = k, i
        ends.append(own)
    common = sorted(ends[0].keys() & ends[1].keys())
    groups, last = [], (0, 0)
    for end in common:
        here = ends[0][end][0] + 1, ends[1][end][0] + 1
        groups.append((a[last[0] : here[0]], b[last[1] : here[1]]))
        last = here
    return groups, [(ends[0][e][1], ends[1][e][1]) for e in common]


def test_byte_alphabet_is_that_of_byte_level_tokenizers():
    assert sorted(alignment.byte_alphabet().values()) == list(range(256))
    assert all(ByteLevel().decode([c]) == chr(b) for c, b in alignment.byte_alphabet().items() if b < 128)


def test_alignment_equals_whole_texts(spark, paths):
    rng = random.Random(9)
    texts = ODD + ["".join(rng.choices("ab é,.'\n   Ж1s", k=rng.randint(1, 400))) for _ in range(250)]
    rows = [(i, t, 7, "x") for i, t in enumerate(texts)] + [(None, "same", 7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int, links string").repartition(3)
    found = alignment.align_tokenizers(docs, *paths).collect()
    tokenizer, pieces = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    tokenizer.encode_special_tokens = True
    aligned = {i: whole_text(tokenizer, pieces, t) for i, t, *_ in rows}
    counts = Counter(link for _, links in aligned.values() for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    want = {}
    for i, (groups, links) in aligned.items():
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        want[i] = (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links), sum(counts[p] == highest[p[1]] for p in links),
                   sum(counts[p] for p in links), hashlib.sha256(written.encode()).hexdigest() if groups else "")
    assert {r.doc_id: tuple(r)[1:] for r in found} == {i: (w[0], w[1], w[2], w[3], w[4], w[5], w[6]) for i, w in want.items()}
    assert len(found) == len(rows) and sum(w[2] > 0 for w in want.values()) > 250
    assert alignment.align_tokenizers(docs.limit(0), *paths).count() == 0
