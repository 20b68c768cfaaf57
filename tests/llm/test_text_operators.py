"""Operators over documents, compared with brute force on small corpora.

All texts here are made up for the tests, odd and corrupted ones included.
"""

from __future__ import annotations

import itertools
import os
import random
import re
import tracemalloc
from array import array
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside.llm import byte_bpe, decontamination, jaccard_join, language_id, passage_dedup, quality, suffix_dedup, token_counts
from curbside.llm.queries import BYTE_RANKS, PIECE_MODEL, tokenizer_file

ODD = [(1500, None), (1501, ""), (1502, "  \n "), (1503, "word"), (1504, "é" * 3000), (1505, "a b " * 4000)]
ALPHABET = ["a", "b", "th", " ", "  ", "\n", "\t", "\xa0", "é", "日本", "1", "23", "'s", "'ll", "!!", "$$$", "\U0001f600", "\x00", "\x85", "<s>", "▁"]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def frame(spark, rows):
    """Rows as documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, block int, keys string").repartition(4)


@pytest.fixture(scope="module")
def passages():
    """Documents of random words that share passages, in which some differ by a word."""
    r = random.Random(3)
    shared = [[f"w{r.randrange(9)}" for _ in range(n)] for n in (34, 35, 36, 60, 100, 200)]
    rows = []
    for i in range(250):
        words = []
        for _ in range(r.randint(0, 3)):
            words += r.choice(shared)[r.choice([0, 0, 1, 20]) :] if r.random() < 0.5 else [f"w{r.randrange(9)}" for _ in range(r.randint(0, 50))]
        rows.append((i, r.choice([" ", "\n", "  "]).join(words)))
    return rows + ODD


def test_passages_against_brute_force(spark, passages, monkeypatch):
    monkeypatch.setattr(passage_dedup, "number_of_blocks", lambda *_: 7)
    words = {i: words_of(t) for i, t in passages}
    seen = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    want = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(35)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = passage_dedup.remove_repeated_passages(frame(spark, passages)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == want


def test_first_passages_stay_against_brute_force(spark, passages, monkeypatch):
    monkeypatch.setattr(passage_dedup, "number_of_blocks", lambda *_: 7)
    words, texts, first, want = {i: words_of(t) for i, t in passages}, dict(passages), {}, {}
    for i in sorted(words):
        w, gone = words[i], set()
        for k in range(len(w) - 34):
            doc, start = first.setdefault(tuple(w[k : k + 35]), (i, k))
            if doc < i or k >= start + 35:
                gone.update(range(k, k + 35))
        spaced = re.findall(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", texts[i] or "")
        want[i] = (len(w), len(gone), "".join(x for k, x in enumerate(spaced) if k not in gone) if gone else texts[i])
    got = passage_dedup.remove_repeated_passages(frame(spark, passages), keep_first=True).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == want


def test_earlier_text_against_brute_force(spark, passages, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "number_of_blocks", lambda *_: 7)
    raw, first = {i: (t or "").encode() for i, t in passages}, {}
    for i in sorted(raw):
        for k in range(len(raw[i]) - 49):
            first.setdefault(raw[i][k : k + 50], i)
    want = {}
    for i, b in raw.items():
        gone = bytearray(len(b))
        for k in range(len(b) - 49):
            if first[b[k : k + 50]] < i:
                gone[k : k + 50] = b"\1" * 50
        want[i] = (len(b), sum(gone), len(re.findall(b"\1+", gone)), bytes(x for x, g in zip(b, gone) if not g))
    got = suffix_dedup.remove_earlier_text(frame(spark, passages)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_loser_tree_orders_runs_and_knows_prefixes():
    r = random.Random(4)
    runs = [sorted("".join(r.choice("ab") for _ in range(6)).encode() for _ in range(r.randint(0, 30))) for _ in range(9)]
    shared = [[0, *(suffix_dedup.common_prefix(a, b, 0) for a, b in zip(s, s[1:]))] for s in runs]
    out = list(suffix_dedup.merge(runs, shared, 6))
    merged = [runs[run][i] for _, run, i in out]
    assert merged == sorted(sum(runs, []))
    assert [n for n, _, _ in out][1:] == [suffix_dedup.common_prefix(a, b, 0) for a, b in zip(merged, merged[1:])]


@pytest.mark.parametrize("tile_docs", [3000, 7])
def test_similar_documents_against_brute_force(spark, tile_docs):
    r = random.Random(5)
    bases = [[f"w{r.randrange(300)}" for _ in range(r.choice([3, 4, 5, 6, 9, 12, 30, 80]))] for _ in range(30)]
    rows = list(ODD)
    for i in range(500):
        words = list(r.choice(bases))
        for _ in range(r.choice([0, 0, 1, 1, 2, 3])):
            words[r.randrange(len(words))] = f"w{r.randrange(300)}"
        rows.append((i, " ".join(words).upper() if r.random() < 0.1 else " ".join(words)))
    sets = {}
    for i, text in rows:
        w = [x.lower() if x.isascii() else x for x in words_of(text)]
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = jaccard_join.join_similar(frame(spark, rows), tile_docs=tile_docs).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in got} == {i: (len(s), group[i]) for i, s in sets.items()}
    if tile_docs == 3000:
        kept = jaccard_join.keep_one_of_each(frame(spark, rows))
        assert sorted(x.doc_id for x in kept.collect()) == sorted(set(group.values())) and "keys" in kept.columns


def test_near_copies_add_no_edges_for_every_bucket(spark, monkeypatch):
    r, counts, connect = random.Random(6), [], jaccard_join._candidate_edges

    def counted(packed):
        edges = connect(packed)
        counts.append(edges.count())
        return edges

    monkeypatch.setattr(jaccard_join, "BUCKET_SHINGLES", 300)
    monkeypatch.setattr(jaccard_join, "_candidate_edges", counted)
    rows = []
    for base in range(6):
        words = [f"w{r.randrange(5000)}" for _ in range(200)]
        for copy in range(10):
            rows.append((10 * base + copy, " ".join(words[:copy] + [f"x{copy}"] + words[copy + 1 :])))
    got = jaccard_join.join_similar(frame(spark, rows)).collect()
    assert {x.doc_id: x.component_id for x in got} == {i: i // 10 * 10 for i, _ in rows}
    assert len(counts) == 1 and counts[0] < len(rows)


def test_search_of_a_tile_takes_little_memory():
    rng = np.random.default_rng(7)
    sets = [np.unique(rng.integers(0, 1 << 63, 300, dtype=np.uint64)) for _ in range(1000)]
    tracemalloc.start()
    jaccard_join.search_tile(sets, jaccard_join.Similarity(80))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 52 * sum(map(len, sets))


def test_contaminated_documents(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards boldly box near the old stone bridge"
    filler = " ".join(f"f{i}" for i in range(3000))
    rows = [(1, f"{filler} {item.upper()}! {filler}"), (2, filler), (3, item[:45]), (None, item), *ODD]
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "not in any of the texts at all, ever")], "item_id int, text string")
    found = decontamination.find_contaminated(frame(spark, rows), items).collect()
    assert sorted((r.doc_id or 0, r.item_id) for r in found) == [(0, 7), (1, 7)]
    clean = decontamination.without_contaminated(frame(spark, rows), items)
    assert clean.count() == len(rows) - 2 and clean.columns == ["doc_id", "text", "block", "keys"]
    assert decontamination.find_contaminated(frame(spark, rows).limit(0), items).count() == 0


def test_short_items_are_found_inside_longer_documents(spark):
    rows = [(1, "so it was: Blue, whale! and more words"), (2, "blue old whale and more words follow"), (3, "blue whale"), (4, "one two three four five six"), *ODD]
    items = spark.createDataFrame([(1, "blue whale"), (2, "follow"), (3, "two three four five"), (4, "one two three four five"), (5, "five six one")], "item_id int, text string")
    found = decontamination.find_contaminated(frame(spark, rows), items).collect()
    assert sorted((r.doc_id, r.item_id, r.n_found, r.n_shingles) for r in found) == [(1, 1, 1, 1), (2, 2, 1, 1), (3, 1, 1, 1), (4, 3, 1, 1), (4, 4, 1, 1)]


def odd_texts(n=3000):
    r = random.Random(1)
    return ["".join(r.choice(ALPHABET) for _ in range(r.randint(0, 14))) for _ in range(n)]


def test_byte_bpe_equals_the_reference_encoder(spark):
    import tiktoken

    ranks = tokenizer_file(BYTE_RANKS)
    vocabulary = byte_bpe.load_vocabulary(ranks)
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    rows = list(enumerate(odd_texts())) + [(9000 + i, t) for i, t in ODD]
    got = byte_bpe.decode(byte_bpe.encode(frame(spark, rows), ranks), ranks).collect()
    texts = dict(rows)
    assert len(got) == len(rows)
    for r in got:
        text = texts[r.doc_id] or ""
        assert list(array("I", bytes(r.ids))) == reference.encode_ordinary(text) and bytes(r.decoded) == text.encode()


def test_prefix_table_appends_and_edits_exactly():
    vocabulary = byte_bpe.load_vocabulary(tokenizer_file(BYTE_RANKS))
    r = random.Random(2)
    data = "".join(r.choice(["the", "ing", "anti", "on", "x", "é", "qu"]) for _ in range(600)).encode()
    table = byte_bpe.PrefixTable(vocabulary, data[:100])
    table.append(data[100:])
    assert table.ids() == vocabulary.merge(data)
    for _ in range(20):
        start = r.randrange(len(table.data))
        table.replace(start, start + r.randrange(5), b"thing"[: r.randrange(6)])
        assert table.last == byte_bpe.PrefixTable(vocabulary, table.data).last
    assert table.ids() == vocabulary.merge(table.data)


def test_token_counts_equal_the_library(spark):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    rows = list(enumerate(odd_texts(500))) + [(9000 + i, t) for i, t in ODD]
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(frame(spark, rows), tokenizer_file(PIECE_MODEL)).collect()}
    for i, text in rows:
        n = len(model.encode(text or ""))
        assert got[i] == (len((text or "").encode()), n, n > 4096)
    for text in odd_texts():
        assert sum(len(model.encode(p)) for p in token_counts.split_safely(text, 3)) == len(model.encode(text))


def test_languages_of_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    test = F.col("doc_id") % 4 == 2
    model = language_id.train(docs.where(~test))
    found = language_id.identify(docs.where(test), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    texts = {lang: docs.where(test & (F.col("lang") == lang)).first().text.split()[:40] for lang in ("en", "es")}
    _, share, spans = model.identify([" ".join(texts["en"] + texts["es"])])[0]
    assert share < 1 and [s[0] for s in spans] == ["en", "es"] and abs(spans[1][1] - len(texts["en"])) <= 3
    odd = language_id.identify(frame(spark, [(1, None), (2, ""), (3, "12 .. 3"), (4, "привет")]), model).orderBy("doc_id").collect()
    assert [(r.lang_pred, r.score) for r in odd[:3]] == [("und", 0.0)] * 3 and odd[3].lang_pred in model.languages
    assert language_id.train(docs.limit(0)).identify(["text"]) == [("und", 0.0, [])]


def test_quality_without_labels(spark, sf_mid):
    docs, labels = (spark.read.parquet(f"{sf_mid}/{name}.parquet") for name in ("documents", "labels"))
    scored = quality.score_quality(docs).join(labels, "doc_id")
    by = {(r.quality, r.keep): r["count"] for r in scored.groupBy("quality", "keep").count().collect()}
    assert by.get((1, True), 0) > 0.97 * (by.get((1, True), 0) + by.get((1, False), 0))
    assert by.get((0, False), 0) > by.get((0, True), 0)
    assert quality.score_quality(frame(spark, ODD)).count() == len(ODD)
    assert quality.score_quality(frame(spark, ODD).limit(0)).count() == 0


def test_empty_tables(spark):
    none = frame(spark, ODD).limit(0)
    assert jaccard_join.join_similar(none).count() == 0
    assert passage_dedup.remove_repeated_passages(none).count() == 0
    assert suffix_dedup.remove_earlier_text(none).count() == 0


def test_suffix_cells_fill_all_buckets():
    r = random.Random(8)
    texts = [" ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(3000)) for _ in range(20)]
    sent = suffix_dedup.Cells(list(range(20)), texts, 50, 24).send(0, 64)
    sizes = [len(grams) for grams in sent.column("grams").to_pylist()]
    assert len(sizes) == 64 and max(sizes) < 2 * sum(sizes) / 64


def test_encoder_with_other_white_space_than_single_spaces():
    tiktoken = pytest.importorskip("tiktoken")
    vocabulary = byte_bpe.load_vocabulary(tokenizer_file(BYTE_RANKS))
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    encoder, r = byte_bpe.TextEncoder(vocabulary), random.Random(9)
    for _ in range(500):
        text = "".join(r.choices(["ab", "the", "É", "7", "'s", "!?", " ", " ", " ", "  ", "\n", "\n ", "\t", "\xa0", "\x1c", "\x85"], k=r.randint(0, 40)))
        assert array("I", encoder.encode(text)).tolist() == reference.encode_ordinary(text), repr(text)


def test_outlines_never_part_similar_sets():
    rng = np.random.default_rng(5)
    similarity = jaccard_join.Similarity(80)
    sets = []
    for size in (1, 6, 40, 900):
        base = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
        for changed in rng.integers(0, size // 4 + 2, 12):
            other = rng.integers(0, 1 << 63, changed, dtype=np.uint64)
            sets.append(np.unique(np.concatenate([base[changed:], other])))
    sets = [found for found in sets if len(found)]
    nodes, sizes = np.arange(len(sets)), np.array([len(found) for found in sets])
    outlines = jaccard_join.same_ranges(list(map(jaccard_join.outline, sets)))
    src, dst = jaccard_join.connect_likely(nodes, sizes, outlines, similarity)
    edges = jaccard_join.stars(src, dst).to_pydict()
    group = dict(zip(edges["src"], edges["dst"]))
    linked = 0
    for a, b in itertools.combinations(range(len(sets)), 2):
        common = len(np.intersect1d(sets[a], sets[b]))
        if 100 * common >= 80 * (sizes[a] + sizes[b] - common):
            linked += 1
            assert group.get(a, a) == group.get(b, b)
    assert linked > 50
    assert len({group.get(n, n) for n in nodes.tolist()}) >= 4
