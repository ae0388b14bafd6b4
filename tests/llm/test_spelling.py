"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter

import pytest

from fleetwatch.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_variants_equal_all_comparisons(spark):
    # Made-up words over few letters, so that many are near, ties are common and some lead on to others.
    rng = random.Random(2)
    stems = ["".join(rng.choices("abé", k=rng.randint(6, 12))) for _ in range(60)]
    words = []
    for rank, stem in enumerate(stems):
        words += [stem] * rng.choice([1, 2, 3, 30, 400])
        for _ in range(6):
            k, letter = rng.randrange(len(stem) + 1), rng.choice("abé")
            words += [rng.choice([stem[:k] + stem[k + 1 :], stem[:k] + letter + stem[k:], stem[:k] + letter + stem[k + 1 :]])] * rng.choice([1, 2, 3, 31])
    words += ["aaaaaaa"] * 2000 + ["aaaaaaaa"] * 200 + ["aaaaaaaaa"] * 20 + ["aaaaaaaaaa"] * 2 + ["unrelatedword"] * 2 + ["ABCDEFGÉ", "abcdefgÉ", "abcdefgé"]
    rng.shuffle(words)
    texts = [rng.choice([" ", "-", "7", "\n"]).join(words[k : k + 50]) for k in range(0, len(words), 50)] + [None, "", " 12 "]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    lower = str.maketrans(spelling.UPPER, spelling.LOWER)
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 10 * counts[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    found = spelling.spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in found.collect()} == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert root("aaaaaaaaaa") == "aaaaaaa" and sum(f is not None for f in form.values()) > 50
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(docs, least_letters=3)
