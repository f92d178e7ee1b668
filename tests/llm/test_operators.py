"""Corpus operators against plain brute-force versions, on small rows made up for the tests."""

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidemark.llm import (decontamination, licenses, packing, pages, passages, shingles, suffixes, token_files,
                          tokens, toxicity, vectors)
from tidemark.llm.text import chunks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BLANK = re.compile(r"[^\x20\x09-\x0D]+")


def make_texts():
    """Invented prose with copies, near copies, shared passages and odd texts."""
    r = random.Random(5)
    vocabulary = ["".join(r.choices("abcdeéß", k=r.randint(1, 7))) for _ in range(400)]
    plain = [" ".join(r.choices(vocabulary, k=r.randint(1, 160))) for _ in range(30)]
    near = plain[0].split()
    near[len(near) // 2] = "changed"
    shared = " ".join(r.choices(vocabulary, k=50))
    return [*plain, plain[1], plain[1], plain[2].upper(), " ".join(near), shared + " x " + plain[3],
            plain[4] + "\n" + shared + " y", shared + " " + shared, None, "", " \t\n", "ab " * 150, "é" * 300, "a",
            "end <|endoftext|> of <|startoftext|><|endoftext|>x<|endoftext|>.", "<|endof", "text|>", "<|endoftext|"]


TEXTS = make_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_decontamination_finds_every_window(spark, docs, empty):
    items = [("b", TEXTS[5]), ("a", TEXTS[5]), ("c", "tiny"), ("d", None), (None, TEXTS[6])]
    bench = spark.createDataFrame(items, "item_id string, text string")
    patterns = {}
    for item, text in items:
        w = WORD.findall(lower(text))
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            patterns.setdefault(tuple(w[i:i + n]), set()).add(item or "")
    for block in (1 << 20, 200):  # one block, and several
        got = {r.doc_id: r for r in decontamination.benchmark_hits(docs, bench, block_bytes=block).collect()}
        for i, text in enumerate(TEXTS):
            w, hit, found = WORD.findall(lower(text)), set(), set()
            for p, names in patterns.items():
                for j in range(len(w) - len(p) + 1):
                    if tuple(w[j:j + len(p)]) == p:
                        hit.update(range(j, j + len(p)))
                        found |= names
            assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(w), len(hit), sorted(found))
    assert decontamination.benchmark_hits(empty, bench).count() == 0


def test_repeated_passages_lose_all_copies(docs, empty):
    words = [BLANK.findall(t or "") for t in TEXTS]
    count = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    spread = docs.repartition(12, "doc_id")  # so that equal windows meet in other batches, too
    got = {r.doc_id: r for r in passages.without_repeated_passages(spread).collect()}
    for i, w in enumerate(words):
        gone = {k for j in range(len(w) - 34) if count[tuple(w[j:j + 35])] > 1 for k in range(j, j + 35)}
        assert got[i].kept == " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
    assert passages.without_repeated_passages(empty).count() == 0


def test_equal_windows_are_found_without_gathering_them():
    codes = np.array([3, 5, 5, 5, 5, 5, 5, 8, 9], np.int64)
    n, read = len(codes), []

    def batches():
        for i in range(0, n, 2):
            read.append(i)
            part = codes[i:i + 2]
            at = np.arange(i, i + len(part))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part, part, at, at << 2)], passages._WINDOW)

    found = passages._met_again(batches())
    next(found)
    assert read == [0]  # the first batch is worked on before others are read
    assert sorted(x for b in found for x in b["doc"].to_pylist()) == [1, 2, 3, 4, 5, 6]


def test_windows_of_one_code_are_told_apart_by_the_other():
    codes, checks, docs = np.array([5, 5, 5], np.uint64), np.array([1, 2, 1], np.uint64), np.array([7, 8, 9])
    batch = passages._settled(codes, checks, docs, np.array([0, 0, 0]))
    found = [b.to_pydict() for b in passages._met_again(iter([batch]))]
    assert sorted(x for b in found for x in b["doc"]) == [7, 9]


@pytest.mark.parametrize("part_suffixes", [suffixes.PART_SUFFIXES, 8])  # the second deals out most anchors
def test_earlier_strings_are_removed(docs, empty, part_suffixes):
    # a batch for each few texts, so that equal strings meet in the merges
    spread = docs.repartition(12, "doc_id")
    got = {r.doc_id: r for r in suffixes.without_earlier_strings(spread, part_suffixes=part_suffixes).collect()}
    seen = set()
    for i, text in enumerate(TEXTS):
        body = (text or "").encode()
        gone = bytearray(len(body))
        for j in range(len(body) - 99):
            if body[j:j + 100] in seen:
                gone[j:j + 100] = b"\1" * 100
            seen.add(body[j:j + 100])
        assert bytes(got[i].kept) == bytes(b for b, g in zip(body, gone, strict=True) if not g)
        assert (got[i].n_removed, got[i].n_spans) == (sum(gone), len(re.findall(b"\1+", bytes(gone))))
    assert suffixes.without_earlier_strings(empty).count() == 0


def test_an_anchor_of_very_many_suffixes_is_dealt_to_several_merges():
    crowded, chunks = 77, np.random.default_rng(1).integers(0, 1 << 62, 1000).tolist()
    deal = suffixes.Deal(1_000_000, 1_000_000, 100_000)
    code = np.array([crowded, 5], np.uint64)
    merges = np.array([deal.merge_of(code, chunk, np.array([crowded]), np.array([1_000_000])) for chunk in chunks])
    assert max(Counter(merges[:, 0].tolist()).values()) < 200
    assert merges[:, 0].min() >= deal.whole > merges[:, 1].max() == merges[:, 1].min()


def test_merging_runs_keeps_order_and_prefixes():
    r = random.Random(1)
    lists = [sorted(bytes(r.choices(b"ab\0", k=r.randint(0, 9))) for _ in range(r.randint(0, 20))) for _ in range(7)]
    runs = []
    for x in lists:
        shared = suffixes.common_prefixes(x).tolist()
        runs.append(suffixes.Run(shared, [s[n:] for s, n in zip(x, shared, strict=True)]))
    merged = list(suffixes.merge_runs(runs))
    strings = [s for _, _, s in merged]
    assert strings == sorted(s for x in lists for s in x)
    for before, (_, shared, after) in zip(strings, merged[1:], strict=False):
        assert shared == len(os.path.commonprefix([before, after]))


def test_similar_texts_match_all_pairs(docs, empty):
    sets = []
    for t in TEXTS:
        w = WORD.findall(lower(t))
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    got = {r.doc_id: r for r in shingles.similar_texts(docs).collect()}
    for i, a in enumerate(sets):
        links = [j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)]
        assert got[i].n_links == len(links)
        assert got[i].kept == (not links or i < min(links))
    assert shingles.similar_texts(empty).count() == 0


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    rows = np.concatenate([base, base[:10] + rng.normal(size=(10, 16)) * 0.05, base[:3], base[:2] * 2]).tolist()
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [], [1.0, 2.0]]
    df = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in vectors.near_vectors(df, recall=0.9999).collect()}
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert [got[i].n_links for i in range(len(got))] == [*links.tolist(), *[0] * len(odd)]


def test_licence_phrases_and_notices(spark):
    rows = [(1, "All rights reserved. CC-BY, cc by"), (2, "Released under the MIT License."), (3, None),
            (4, "all rights are reserved"), (5, "the General public\nLicense")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.find_licences(df).collect()}
    assert [(p.label, p.start) for p in got[1].phrases] == [("reserved", 0), ("cc-by", 3), ("cc-by", 5)]
    assert [n.label for n in got[2].notices] == ["mit"] and not got[2].phrases
    assert got[3].score == got[4].score == 0 and got[5].phrases[0].start == 1


def test_toxicity_is_learnt_from_subwords():
    r = random.Random(2)
    clean = [" ".join(r.choices("tree house river stone cloud bread".split(), k=40)) for _ in range(60)]
    rude = [t.replace("stone", "nastyword", 4) for t in clean[:30]]  # a made-up insult
    model = toxicity.train(clean + rude, [0] * 60 + [1] * 30)
    scores = model.scores(pa.array([clean[40], rude[5], rude[7].replace("nastyword", "nastywordz"), "", None]))
    assert scores[0] < 0.3 < scores[1] and scores[2] > 0.3 and scores[3] == scores[4] == 0


def test_tokens_survive_files_and_packing(docs, empty):
    for name, end in (("word_bpe_49k.json", 2), ("byte_bpe_50k.json", 0)):
        path = tokens.tokenizer_path(name)
        library = Tokenizer.from_file(path)
        ids = [np.array(library.encode(t or "", add_special_tokens=False).ids + [end], "<u4") for t in TEXTS]
        if end:
            files = token_files.write_token_files(docs, path, end_id=end, frame_tokens=100)
            got = sorted(token_files.read_token_digests(files).collect())
            starts = np.cumsum([0, *map(len, ids)])
            assert [tuple(r) for r in got] == [(i, starts[i], len(x), zlib.crc32(x.tobytes()))
                                               for i, x in enumerate(ids)]
            assert token_files.write_token_files(empty, path).count() == 0
        else:
            pieces = packing.packed_sequences(docs, path, sequence_tokens=64).collect()
            for i, x in enumerate(ids):
                own = sorted((r.start, bytes(r.ids)) for r in pieces if r.doc_id == i)
                assert b"".join(b for _, b in own) == x.tobytes()
            for s in {r.sequence_id for r in pieces}:
                own = sorted((r.offset, r.length) for r in pieces if r.sequence_id == s)
                assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own[:-1])]).tolist()
                assert sum(n for _, n in own) <= 64


@pytest.mark.parametrize("known_bytes", [0, tokens.KNOWN_BYTES])
def test_known_pieces_are_those_of_the_tokenizer_in_use(monkeypatch, known_bytes):
    monkeypatch.setattr(tokens, "KNOWN_BYTES", known_bytes)
    texts = ["Known words, known words.", "", "and new ones: é, 1,000 <|endoftext|> known"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json", "byte_bpe_50k.json", "word_bpe_49k.json"):
        spec = tokens.read_tokenizer(tokens.tokenizer_path(name))
        encoder, plain = tokens.Encoder(spec), Tokenizer.from_str(spec)
        expected = [i for t in texts for i in [*plain.encode(t, add_special_tokens=False).ids, 7]]
        for chunk in chunks(pa.array(texts)):
            assert encoder.encode(chunk, 7)[0].tolist() == expected


def test_main_text_of_a_page():
    page = ("<body><header><h2>Site</h2></header><nav><a href='a>b'>Menu</a></nav><article><h1>A &amp; B</h1>"
            "<p>One,\n two <b>and</b> three.<p>Short.<div class='comments'>Nice!</div></article><footer>F</footer>")
    assert pages.main_text(page) == "A & B\nOne, two and three.\nShort."
    assert pages.main_text(None) == pages.main_text("<script>var a='<p>x'") == ""


def test_main_text_keeps_formulas_drawings_and_topics():
    # a made-up page
    page = ("<article><p>Energy is <math><mi>E</mi><mo>=</mo><mi>m</mi></math> here, <svg><g><text>5</text></g></svg> "
            "times.<object data='x'><param name='a'>A map.</object><section class='search'><p>Search trees are fast."
            "</section><svg/><div class='comments'>Nice!</div><p>An unclosed <math><mi>x</mi><p>ends here.</article>")
    assert pages.main_text(page) == ("Energy is E=m here, 5 times.A map.\nSearch trees are fast.\nAn unclosed x\n"
                                     "ends here.")


def test_deeply_nested_pages_take_little_memory():
    tracemalloc.start()
    text = pages.main_text("<div>" * 100_000 + "Deep, but here." + "</b1></p>" * 50_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert text == "Deep, but here." and peak < 200e6


def test_main_text_without_an_article_element_keeps_short_blocks():
    # a made-up page
    long = "Rivers carry sand, gravel and silt; all of it settles where the water slows down. " * 4
    blocks = [("h1", "Where rivers slow down"), ("p", long.strip()), ("h2", "What they leave"),
              ("li", "Sand, near the mouth of the river"), ("td", "Silt: far out at sea"), ("p", long.strip())]
    body = "".join(f"<{t}>{x}</{t}>" if t not in ("li", "td") else
                   f"<ul><li>{x}</ul>" if t == "li" else f"<table><tr><td>{x}</table>" for t, x in blocks)
    wanted = "\n".join(x for _, x in blocks)
    around = "<body><div><ul><li>Home<li>About</ul></div>{}<div><span>Imprint</span></div>"
    assert pages.main_text(around.format(f"<div>{body}</div>")) == wanted
    title, rest = body.split("</h1>")
    assert pages.main_text(around.format(f"<div>{title}</h1><div>{rest}</div></div>")) == wanted
    # an article element that holds only a teaser does not hide the text
    assert wanted in pages.main_text(around.format(f"<article>More</article><div>{body}</div>"))


@pytest.mark.parametrize("wrapper", ["div class='content-sidebar-wrap'", "div class='has-sidebar'", "div id=sidebar",
                                     "form", "div class='wide search'"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_inside_a_wrapper_named_like_boilerplate(wrapper, tag):
    # a made-up page
    text = "Glass is made of sand, soda and lime. It melts slowly."
    page = (f"<body><div class='menu'><ul><li>Home<li>Shop</ul></div><{wrapper}><{tag}><h1>Glass</h1><p>{text}</p>"
            f"</{tag}><div class='big share'>Tell a friend!</div></{wrapper.split()[0]}></body>")
    assert pages.main_text(page) == f"Glass\n{text}"
