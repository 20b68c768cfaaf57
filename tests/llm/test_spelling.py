"""Grouping of spelling variants, compared with comparing all words."""

from __future__ import annotations

import random

import pytest

from curbside.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def counts():
    """Made-up words over few letters, so that many are near, with counts that often tie."""
    r = random.Random(2)
    words = {"".join(r.choices("abé", k=r.randint(4, 9))) for _ in range(500)} | {"ab" * 2000, "ab" * 1999 + "b", "𝒶bcdefg", "𝒷bcdefg"}
    return {word: r.choice([1, 4, 5, 6, 25, 30, 150, 800]) for word in words}


def test_variants_against_all_pairs(spark, counts):
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    neighbours = {w: [o for o in kept if near(w, o)] for w in kept}
    form = {w: min(o, key=lambda x: (-kept[x], x)) for w, o in neighbours.items() if o}
    form = {w: f for w, f in form.items() if kept[f] >= 5 * kept[w]}

    def root(word):
        return root(form[word]) if word in form else word

    assert any(f in form for f in form.values())
    frame = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(frame).collect()}
    assert got == {w: (form.get(w), root(w), n, len(neighbours[w]), kept.get(form.get(w))) for w, n in kept.items()}


def test_counts_cover_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PART_CHARS", 50)
    monkeypatch.setattr(spelling, "HELD_WORDS", 1)
    rows = [(1, "Grüße GRÜßE abcdefg1ABCDEFG " * 30, 0), (2, None, 0), (3, "", 0), (1, "ABCDEFG-short", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long")
    got = {r.word: r.n for r in spelling.count_words(docs, least_letters=5).collect()}
    assert got == {"grüße": 30, "grÜße": 30, "abcdefg": 61, "short": 1}


def test_empty_table(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
