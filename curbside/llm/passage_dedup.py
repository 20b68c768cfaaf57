"""Removal of passages of words that occur more than once in a corpus.

A window of ``width`` words repeats if the same words also start anywhere else.
Fixed-block anchors find the places worth looking at: every document is cut into
non-overlapping reference blocks of half a window, and every rolling run of that
length probes them.  Whatever repeats must contain such a block on either side,
so all windows that touch no hit are settled.  Hits are then extended: windows
around them meet by the hash of all their words, and adjoining repeated windows
make up the maximal exact repeats that are removed, at all their places or at all
but the first.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from curbside.llm.blocks import SENT_TYPE, Keys, in_blocks, in_order, meet, number_of_blocks, with_found
from curbside.llm.rolling import windows, word_codes

WIDTH = 35
#: Bits of an anchor's hash that travel; a false hit only costs a second look.
ANCHOR_BITS = 40
#: Stands for a missing id, which comes after all others.
LAST = np.iinfo(np.int64).max


class _Words:
    """The words of a block's documents, one after the other."""

    def __init__(self, texts: list[str]):
        codes = [word_codes(text) for text in texts]
        self.sizes = np.array([len(c) for c in codes], np.int64)
        self.codes = np.concatenate([*codes, np.zeros(0, np.uint64)])
        ends = np.cumsum(self.sizes)
        self.starts = ends - self.sizes
        self.left = np.repeat(ends, self.sizes) - np.arange(len(self.codes))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the windows that lie within one document."""
        at = np.flatnonzero(self.left >= width)
        return at, windows(self.codes, width)[at] if len(at) else np.zeros(0, np.uint64)

    def anchors(self, size: int) -> tuple[np.ndarray, Keys, np.ndarray]:
        """Starts and keys of the probes, and which of them are reference blocks."""
        at, keys = self.windows(size)
        return at, Keys(keys), (at - np.repeat(self.starts, self.sizes)[at]) % size == 0


#: Words with the white space after them.
SPACED_WORDS = re.compile(rb"[^ \t-\r]+[ \t-\r]*")


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Whether each of ``size`` places lies in a window that begins at one of ``starts``."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + width, size), -1)
    return np.cumsum(steps[:-1]) > 0


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH, carry: tuple[str, ...] = (), keep_first: bool = False) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every document, and the columns of ``carry``.

    Every word covered by a repeated window goes, at all its places, so a passage
    that occurs twice leaves no copy.  ``kept`` holds the other words joined by one
    space.  Null and empty texts have no words and keep an empty string; a repeated
    row repeats all its windows.  Words are separated by ASCII white space.

    With ``keep_first``, words keep their own white space, null text stays null, and a window stays where it occurs first, in the document with the
    smallest id, so every removed word still stands in one place.  Windows that
    overlap their first occurrence stay too.  doc_id must then be a whole number; rows
    without one come last.
    """
    anchor = (width + 1) // 2
    count = number_of_blocks(docs)
    blocks, rows = in_blocks(docs, count), in_blocks(docs, count, carry)

    def send_anchors(table: pa.Table) -> pa.Table:
        _, keys, reference = _Words(in_order(table)[1]).anchors(anchor)
        return keys.send(table.column("block")[0].as_py(), count, keys.any(reference), bits=ANCHOR_BITS)

    def send_windows(table: pa.Table, found: pa.Table) -> pa.Table:
        table, texts = in_order(table)
        words = _Words(texts)
        at, anchors, _ = words.anchors(anchor)
        hits = np.zeros(len(words.codes) + 1, np.int64)
        hits[at[anchors.recurring(found)] + 1] = 1
        hits = np.cumsum(hits)
        starts, codes = words.windows(width)
        keys = Keys(codes)
        near = keys.any(hits[starts + width - anchor + 1] > hits[starts])
        docs = None
        if keep_first:
            ids = np.array([LAST if i is None else i for i in table.column("doc_id").to_pylist()], np.int64)
            docs = ids[np.searchsorted(words.starts + words.sizes, starts[keys.first()], side="right")]
        return keys.send(table.column("block")[0].as_py(), count, near, near, docs=docs)

    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        table, texts = in_order(table)
        words = _Words(texts)
        starts, codes = words.windows(width)
        keys = Keys(codes)
        if keep_first:
            again = keys.each(keys.elsewhere(found)) | (starts >= keys.each(starts[keys.first()]) + width)
        else:
            again = keys.recurring(found)
        gone = covered(starts[again], width, len(words.codes))
        removed, kept = [], []
        for text, first, size in zip(texts, words.starts.tolist(), words.sizes.tolist()):
            own = gone[first : first + size]
            removed.append(int(own.sum()))
            if keep_first and not removed[-1]:
                kept.append(text)
                continue
            data = text.encode("utf-8", "replace")
            split = SPACED_WORDS.findall(data) if keep_first else data.split()
            kept.append((b"" if keep_first else b" ").join([split[i] for i in np.flatnonzero(~own).tolist()] if removed[-1] else split).decode())
        missing = np.array(table.column("text").is_null()) & keep_first
        columns = [table.column("doc_id"), pa.array(words.sizes), pa.array(removed, pa.int64()), pa.array(kept, pa.string(), mask=missing)]
        return pa.table([*columns, *(table.column(c) for c in carry)], ["doc_id", "n_words", "n_removed", "kept", *carry])

    hits = meet(blocks.groupBy("block").applyInArrow(send_anchors, SENT_TYPE))
    repeats = meet(with_found(blocks, hits, send_windows, SENT_TYPE), but_first=keep_first)
    schema = StructType().add("doc_id", docs.schema["doc_id"].dataType).add("n_words", "long").add("n_removed", "long").add("kept", "string")
    for name in carry:
        schema = schema.add(docs.schema[name])
    return with_found(rows, repeats, remove, schema)
