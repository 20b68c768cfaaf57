"""Packing into sequences, compared with encoding and cutting everything in one place.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from curbside.llm import packing
from curbside.llm.queries import WORD_TOKENIZER, tokenizer_file

ODD = [None, "", "   ", "word", "É" * 300, "it's 'll don't. we've!! a.b, c;", "ÀÉ: İstanbul ΣΑΣ ßẞ", "a\x1cb\x85c\xa0d", "e\u0301. n\u0303", "日本語 テキスト 12345", "_. __", "x " * 5000]


@pytest.fixture(scope="module")
def encoder():
    return packing.WordEncoder(tokenizer_file(WORD_TOKENIZER))


def random_texts(n):
    r = random.Random(5)
    letters = ["a", "B", "th", "É", "ñ", ".", ",", "!!", "'s", "\n", " ", "  ", "\x1d", "\u0301", "7", "Ω", "-", "_"]
    return ["".join(r.choices(letters, k=r.randint(0, 400))) for _ in range(n)]


def test_ids_are_those_of_whole_texts(encoder, monkeypatch):
    monkeypatch.setattr(packing, "PART_CHARS", 1000)
    texts = [t or "" for t in ODD] + random_texts(300)
    assert encoder.has_plain
    assert [ids.tolist() for ids in encoder.encode(texts)] == [encoder.ids(t) for t in texts]


def test_pieces_fill_every_sequence(spark, encoder):
    rows = [(i, text, "x") for i, text in enumerate(ODD + random_texts(100))] + [(None, "no id", "x"), (3, "word", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string").repartition(5)
    pieces = packing.pack(docs, tokenizer_file(WORD_TOKENIZER), length=64).cache()
    found, by_doc, by_sequence = pieces.collect(), {}, {}
    for p in found:
        assert len(p.ids) == 4 * p.length
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for doc_id, text, _ in rows:
        want = [*encoder.ids(text or ""), packing.END_ID]
        if doc_id == 3:  # packed twice
            assert sum(p.length for p in by_doc[3]) == 2 * len(want)
            continue
        own = sorted(by_doc[doc_id], key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == want
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own[:-1])]).tolist()
        assert {p.doc_tokens for p in own} == {len(want)}
    total = sum(p.length for p in found)
    assert sorted(by_sequence) == list(range(-(-total // 64)))
    for number, own in by_sequence.items():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own[:-1])]).tolist()
        assert sum(p.length for p in own) == min(64, total - 64 * number)
    for row in packing.sequences(pieces, length=64, pad_id=9).collect():
        ids = np.frombuffer(b"".join(p.ids for p in by_sequence[row.sequence_id]), "<u4").tolist()
        short = len(ids) & (len(ids) - 1)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids + [9] * (64 - len(ids) if short else 0)


def test_empty_table_has_no_pieces(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, tokenizer_file(WORD_TOKENIZER)).count() == 0
