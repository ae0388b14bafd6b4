"""Corpus operators against plain recomputation, on small rows with odd ones among them."""

import base64
import hashlib
import os
import random
import re
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetwatch.llm import exact_dedup, extraction, mixing, neighbours, packing, quality, repeated_bytes, shingle_join, toxicity, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size int, kept string"


def _texts():
    """Made up for the tests: random words with copies, near copies, shared passages, and odd rows."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    write = lambda n: " ".join(rng.choices(words, k=n))
    texts = [write(rng.randint(1, 120)) for _ in range(50)]
    passage = write(25)
    for k in range(12):
        changed = texts[k].split()
        changed[len(changed) // 2] = "changed"
        texts += [texts[k], " ".join(changed), write(9) + "\n" + passage + " " + write(9)]
    return [*texts, None, "", "  \t\n", "one", "one", "x" * 400, "ab " * 3000]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, [None, "b", "a"][i % 3], 1, "clash") for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(spark, docs, rows, nothing):
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(t or "", []).append(i)
    found = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs).collect()}
    assert len(found) == len(rows)
    for i, t, *_ in rows:
        own = groups[t or ""]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(own), len(own), i == max(own))
        assert found[i].text_sha256 == hashlib.sha256((t or "").encode()).hexdigest()
    assert exact_dedup.exact_duplicates(nothing).count() == 0
    once = exact_dedup.without_duplicates(docs.union(docs.limit(5)))
    assert once.columns == docs.columns and once.count() == len(groups)


def test_exact_duplicates_of_a_history(spark):
    old = spark.createDataFrame([(1, "known"), (9, "known"), (2, "other")], "doc_id long, text string")
    new = spark.createDataFrame([(20, "known"), (21, "new"), (22, "new"), (None, None)], "doc_id long, text string")
    found = {(r.doc_id, r.keep_id, r.kept) for r in exact_dedup.exact_duplicates(new, history=old).collect()}
    assert found == {(20, 9, False), (21, 22, False), (22, 22, True), (None, None, True)}


def test_the_index_decides_who_wins(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "same" if i % 3 else f"only {i}") for i in range(40)], "doc_id long, text string")
    keep = lambda: {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert keep() == {i: (38, 26) if i % 3 else (i, 1) for i in range(40)}
    # With an index that knows nothing, only the earlier half is searched for a winner.
    build = exact_dedup.build_index
    monkeypatch.setattr(exact_dedup, "build_index", lambda rows, buckets: build(rows.limit(0), buckets))
    assert keep()[38] == (17, 12)


def test_perfect_hash_has_no_gaps_and_no_strangers():
    words = np.random.default_rng(1).integers(0, 1 << 63, (3000, 4)).astype(np.uint64)
    levels, slots = exact_dedup.build_hash(words[:2000])
    assert sorted(slots) == list(range(2000)) and (exact_dedup.look_up(levels, words[:2000]) == slots).all()
    assert not set(map(tuple, words[2000:])) & set(map(tuple, words[:2000]))


def test_archives_round_trip(spark):
    bodies = ["<p>a</p>", None, "", "WARC/1.1\r\n\r\nno record\r\n\r\n", "<p>a</p>", "é" * 5000, "<p>a</p>"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://h/{i}?a=b", b, "x") for i, b in enumerate(bodies)],
                                  "page_id long, url string, html string, record_type string")
    found = {r.page_id: r for r in warc.archive_round_trip(pages).collect()}
    for i, body in enumerate(bodies):
        raw = (body or "").encode()
        first = min(j for j, b in enumerate(bodies) if (b or "") == (body or ""))
        assert found[i].payload_bytes == len(raw)
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert (found[i].record_type, found[i].refers_to) == (("response", None) if first == i else ("revisit", first))
    assert warc.archive_round_trip(pages.limit(0)).count() == 0


def test_repeated_bytes(docs, rows, nothing):
    earlier, want = set(), {}
    for i, t, *_ in rows:
        raw = (t or "").encode()
        own = [raw[k : k + 50] for k in range(len(raw) - 49)]
        gone = np.zeros(len(raw) + 1, dtype=bool)
        for k, string in enumerate(own):
            if string in earlier:
                gone[k : k + 50] = True
        earlier.update(own)
        left = bytes(b for b, g in zip(raw, gone) if not g)
        want[i] = (len(raw), int(gone.sum()), sum(b and not a for a, b in pairwise([False, *gone])), left)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_bytes.remove_repeated_bytes(docs).collect()}
    assert found == want and any(w[1] for w in want.values())
    assert repeated_bytes.remove_repeated_bytes(nothing).count() == 0


def test_suffixes_are_sorted():
    text = np.concatenate([np.random.default_rng(2).integers(97, 99, 3000).astype(np.uint8), np.zeros(80, dtype=np.uint8)])
    order = repeated_bytes.sort_suffixes(text, np.arange(3000), 50)
    heads = [text[k : k + 50].tobytes() for k in order]
    assert sorted(order) == list(range(3000)) and heads == sorted(heads)


def test_mix_meets_targets(docs, rows, nothing):
    found = mixing.curriculum(docs).collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t, *_ in rows}
    assert {r.doc_id: r["size"] for r in found} == sizes
    assert all(r.taken <= 3 * r["size"] and all(0 <= p < 1 for p in r.positions) for r in found)
    for source in ("a", "b", None):
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1 and own[0].target <= 3 * own[0].source_size + 1e-6
    assert sum({r.source: r.target for r in found}.values()) == pytest.approx(sum(sizes.values()))
    assert [r.doc_id for r in mixing.curriculum(docs).collect()] == [r.doc_id for r in found]
    assert mixing.curriculum(nothing).count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_quality_and_toxicity_learn_their_labels(spark, nothing):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    # Made up for the test: bad texts are full of signs; "vileword" stands for an insult.
    texts = [" ".join(w + ("###" if i % 4 == 0 else "") for w in rng.choices(words, k=40)) + (" Vileword, vileword" if i % 5 == 0 else "") for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0), int(i % 5 == 0)) for i in range(300)] + [(399, None, None)], "doc_id long, quality int, toxic int")
    scored = {r.doc_id: r for r in quality.quality_scores(docs, quality.fit_quality(docs, labels)).collect()}
    assert sum(scored[i].predicted == (i % 4 != 0) for i in range(300, 400)) >= 90 and 0 <= scored[1000].score <= 1
    model = toxicity.fit_severity(docs, labels)
    judged = {r.doc_id: r for r in toxicity.severity(docs, model).collect()}
    assert all(judged[i].toxic == (i % 5 == 0) for i in range(400)) and not judged[1000].toxic
    assert (np.diff(model.thresholds) > 0).all()
    assert toxicity.without_toxic(docs, model).count() == 322
    none = labels.where("doc_id < 0")
    assert not toxicity.severity(docs, toxicity.fit_severity(docs, none)).where("toxic").count()
    assert quality.quality_scores(nothing, quality.fit_quality(nothing, none)).count() == 0


def test_neighbours_recall(spark):
    points = np.random.default_rng(4).normal(size=(600, 16))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(700, None), (800, [0.0] * 16), (900, [float("nan")] * 16), (1000, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0")).collect()
    assert {r.query_id for r in found} == set(range(0, 600, 100)) and all(r.query_id != r.vec_id for r in found)
    hits = 0
    for query in range(0, 600, 100):
        distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        best = set(np.argsort(distance)[1:11])
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r.score for r in own] == sorted(r.score for r in own) and own[0].score == pytest.approx(distance[own[0].vec_id])
        hits += len(best & {r.vec_id for r in own})
    assert hits >= 0.9 * 60
    for size in range(2, 61, 7):
        some = vectors.where(f"vec_id < {size}")
        found = neighbours.nearest(some, some).collect()
        distance = np.sqrt(((points[:size, None] - points[None, :size]) ** 2).sum(axis=2))
        assert len(found) == size * min(10, size - 1) and all(r.query_id != r.vec_id for r in found)
        if size <= 11:
            assert {(r.query_id, r["rank"]): r.vec_id for r in found} == {(q, k): int(np.argsort(distance[q])[k]) for q in range(size) for k in range(1, size)}
    few = vectors.where("vec_id < 4")
    assert neighbours.nearest(few, few).count() == 12 and neighbours.nearest(few.limit(0), few).count() == 0


def test_packing_keeps_every_token(spark, docs, rows, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = Tokenizer.from_file(path).encode
    # Made up for the test: contractions, special tokens, signs of other scripts and capitals with marks of their own.
    odd = ["it's don't *'s", "<|endoftext|> x<|ENDOFTEXT|>y", "a…b— … 3́ ≠", "12a3 4.5 日本語。テスト", "J\u030c H\u0331 T\u0308 aJ\u030cB'S Plain WORDS"]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame([(500 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    pieces = packing.pack_documents(docs, path, capacity=256).collect()
    for i, text in [*((r[0], r[1]) for r in rows), *enumerate(odd, 500)]:
        ids, at = np.array([*encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4"), 0
        for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start):
            assert p.start == at and p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes()) and p.doc_tokens == len(ids)
            at += p.length
        assert at == len(ids)
    fills = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert fills.get(p.sequence_id, 0) == p.offset
        fills[p.sequence_id] = p.offset + p.length
    assert max(fills.values()) == 256 and sum(f < 256 for f in fills.values()) <= docs.rdd.getNumPartitions()
    assert packing.pack_documents(nothing, path).count() == 0
    alone = packing.WordTokenizer(path).texts(pa.array(odd[-1:]))
    assert next(alone).tolist() == encode(odd[-1], add_special_tokens=False).ids


def test_main_text_leaves_the_template(spark):
    # Made up for the test: "Read more stories" has no telling name, but is on every page of the host.
    page = lambda i: (f"<html><head><title>t</title><script>var a='</p>';</script></head><body><nav>menu {i}</nav><div class='x'>Read more stories</div>"
                      f"<div><h1>Title {i}</h1><p>Fish &amp; <b>ch</b>ips {i * 7}<br>end<p>Second {i}</div><div class='reader-comments'>no {i}</div><footer>f</footer>")
    pages = [(i, f"http://Host.example/{i}", page(i)) for i in range(8)] + [(20, None, None), (21, "http://one.example", "plain  text"), (22, "x", "")]
    pages.append((23, "http://Host.example/0", page(0)))
    found = {r.page_id: r for r in extraction.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(found[i].text == f"Title {i} Fish & chips {i * 7} end Second {i}" for i in range(8))
    assert (found[20].text, found[21].text, found[22].n_chars, found[23].text) == ("", "plain text", 0, found[0].text)


def test_main_text_keeps_articles_that_a_host_repeats(spark):
    # Made up for the test: one article under other titles, and beside it articles of their own.
    tale = "".join(f"<p>Paragraph {k} of the same long tale.</p>" for k in range(5))
    note = "<div>Read more stories</div>"
    pages = [(i, "http://copies.example", f"{note}<h1>Title {i}</h1>{tale}") for i in range(6)]
    pages += [(10 + i, "http://mixed.example", f"{note}<h1>Title {i}</h1>" + (tale if i < 6 else f"<p>Only page {i} tells this.</p>")) for i in range(10)]
    found = {r.page_id: r.text for r in extraction.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    told = " ".join(f"Paragraph {k} of the same long tale." for k in range(5))
    assert all(found[i] == f"Read more stories Title {i} {told}" for i in range(6))
    assert all(found[10 + i] == f"Title {i} " + (told if i < 6 else f"Only page {i} tells this.") for i in range(10))


def test_main_text_leaves_a_template_larger_than_the_article(spark):
    # Made up for the test: fixed rules longer than each article; and one article in a container under other titles.
    rules = "<div>" + "".join(f"<p>Rule {k}: every visitor keeps to this long rule of the house.</p>" for k in range(6)) + "</div>"
    tale = "<div>" + "".join(f"<p>Paragraph {k} of the same long tale.</p>" for k in range(5)) + "</div>"
    pages = [(i, "http://rules.example", f"{rules}<h1>Title {i}</h1><p>Only page {i} tells this tale of {i * 7} fish and {i * 3} boats.</p>") for i in range(30)]
    pages += [(50 + i, "http://copies.example", f"<h1>A long title of page number {i} about the tale</h1><p>By writer {i}</p>{tale}") for i in range(6)]
    found = {r.page_id: r.text for r in extraction.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Title {i} Only page {i} tells this tale of {i * 7} fish and {i * 3} boats." for i in range(30))
    assert all(found[50 + i].endswith(" ".join(f"Paragraph {k} of the same long tale." for k in range(5))) for i in range(6))


def test_main_text_leaves_the_template_of_each_layout(spark):
    # Made up for the test: two layouts with a notice of their own, and a notice that the host's first page lacks.
    note = lambda i: "" if i == 0 else "<p>Seen on nearly all pages</p>"
    frame = lambda i, text: f"<div><div>Our long reads</div>{text}</div>" if i % 2 else f"<section>{text}<p>Short news daily</p></section>"
    pages = [(i, "http://two.example", frame(i, f"{note(i)}<h1>Title {i}</h1><p>Only page {i} tells this tale of {i * 7} fish, {i * 3} boats and {i * 5} nets.</p>")) for i in range(24)]
    found = {r.page_id: r.text for r in extraction.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i} Only page {i} tells this tale of {i * 7} fish, {i * 3} boats and {i * 5} nets." for i in range(24)}


@pytest.mark.parametrize("blocks", [5, 300, 3000])
def test_a_notice_is_found_wherever_it_moves(blocks):
    # Made up for the test: a notice within the text, further down on one of the pages.
    page = lambda name, at: extraction.parse("".join("<p>A <b>notice</b> to all" if k == at else f"<p>{name} <i>{k}{name}</i>" for k in range(blocks)))
    first, other = page("one", 1), page("two", blocks - 2)
    pairs = []
    score = extraction.match(first, other, pairs)
    assert [a.key[1] for a, b in pairs if a.key[1] == b.key[1] != ""] == ["A to all", "notice"]
    assert score == extraction.match(other, first) == 2 * extraction.EQUAL_TEXT + 1 + 2 * 3


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (2, 60)])
def test_shingle_components(docs, rows, nothing, words, percent):
    sets = {}
    for i, text, *_ in rows:
        own = WORD.findall((text or "").lower())
        sets[i] = {tuple(own[k : k + words]) for k in range(max(1, len(own) - words + 1))} if own else set()
    least = {i: i for i in sets}
    for _ in range(6):
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.shingle_components(docs, words, percent).collect()}
    assert found == {i: (len(sets[i]), least[i]) for i in sets} and len(set(least.values())) < len(least)
    assert shingle_join.shingle_components(nothing, words, percent).count() == 0
    assert shingle_join.one_of_each_group(docs.withColumn("component_id", F.lit(1)), words, percent).count() == len(set(least.values()))


def test_large_clusters_are_searched_in_parts(docs, monkeypatch):
    whole = sorted(map(tuple, shingle_join.shingle_components(docs).collect()))
    monkeypatch.setattr(shingle_join, "SEARCH_DOCS", 1)
    assert sorted(map(tuple, shingle_join.shingle_components(docs).collect())) == whole
