"""Blocks of documents, and the exchange that tells which of their keys recur elsewhere.

Documents are dealt over blocks of a few megabytes by a hash of their content, so
neither a source nor a group of copies fills one block.  A block derives one
64-bit key for each of its positions (a window of words, say) and sends each
distinct key once, however often it occurs there.  Keys meet by range in
buckets; the answer goes back to the blocks as numbers of the keys that recur.

Within a block, documents are ordered by id and text, so a block that is computed
again after a lost executor numbers its keys in the same way.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.llm.rolling import bucket_slices, pack, runs, unpack

BLOCK_BYTES = 4_000_000
SENT = pa.schema(
    [("bucket", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("numbers", pa.binary()), ("marks", pa.binary()), ("docs", pa.binary())]
)
SENT_TYPE = "bucket int, block long, keys binary, numbers binary, marks binary, docs binary"
FOUND = "block long, found binary"


def number_of_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 100)).first()[0] or 0
    return max(1, -(-total // block_bytes))


def in_blocks(docs: DataFrame, blocks: int, carry: tuple[str, ...] = ()) -> DataFrame:
    """(block, doc_id, text) and the columns of ``carry``."""
    return docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"), "doc_id", "text", *carry)


def in_order(table: pa.Table) -> tuple[pa.Table, list[str]]:
    """The block's rows by id and text, and the texts, null as empty."""
    ids, texts = table.column("doc_id").to_pylist(), [t or "" for t in table.column("text").to_pylist()]
    order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, 0 if ids[i] is None else ids[i], texts[i]))
    return table.take(pa.array(order, pa.int64())), [texts[i] for i in order]


class Keys:
    """The distinct keys of a block, numbered in ascending order."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys, kind="stable")
        self.at = runs(keys[self.order])
        self.distinct = keys[self.order[self.at]]
        self.times = np.diff(np.append(self.at, len(keys)))

    def each(self, of_distinct: np.ndarray) -> np.ndarray:
        """Values given by distinct key, for every position."""
        out = np.empty(len(self.order), of_distinct.dtype)
        out[self.order] = np.repeat(of_distinct, self.times)
        return out

    def elsewhere(self, found: pa.Table) -> np.ndarray:
        """For each distinct key, whether ``found`` has its number."""
        out = np.zeros(len(self.distinct), bool)
        for numbers in found.column("found").to_pylist():
            out[unpack(numbers, np.uint32)] = True
        return out

    def recurring(self, found: pa.Table) -> np.ndarray:
        """Whether the key of each position occurs again, in this block or (``found``) in another."""
        return self.each((self.times > 1) | self.elsewhere(found))

    def first(self) -> np.ndarray:
        """The first position of each distinct key."""
        return self.order[self.at]

    def any(self, marked: np.ndarray) -> np.ndarray:
        """For each distinct key, whether one of its positions is marked."""
        return np.maximum.reduceat(marked[self.order], self.at) if len(self.at) else np.zeros(0, bool)

    def send(
        self, block: int, buckets: int, marks: np.ndarray, sent: np.ndarray | None = None, bits: int = 64, docs: np.ndarray | None = None
    ) -> pa.Table:
        """Rows for ``meet``, each key cut to ``bits`` bits.

        ``marks``, ``sent`` (which keys to send) and ``docs`` (the first document with the key) go by distinct key.
        """
        numbers = np.arange(len(self.distinct), dtype=np.uint32) if sent is None else np.flatnonzero(sent).astype(np.uint32)
        distinct, marks = self.distinct[numbers], marks[numbers]
        keys = distinct >> np.uint64(64 - bits)
        docs = None if docs is None else docs[numbers]
        return pa.Table.from_pylist(
            [
                {
                    "bucket": b, "block": block, "keys": pack(keys[cut]), "numbers": pack(numbers[cut]),
                    "marks": np.packbits(marks[cut]).tobytes(), "docs": None if docs is None else pack(docs[cut]),
                }
                for b, cut in bucket_slices(distinct, buckets)
            ],
            SENT,
        )


def meet(sent: DataFrame, but_first: bool = False) -> DataFrame:
    """(block, found): numbers of each block's keys that another block has too, marked by at least one of them.

    With ``but_first``, the block whose document comes first is not told; of blocks
    with the same first document, the one with the smallest number counts as first.
    """

    def find(table: pa.Table) -> pa.Table:
        columns = [table.column(c).to_pylist() for c in ("keys", "numbers", "marks")]
        keys = [unpack(k, np.uint64) for k in columns[0]]
        numbers = np.concatenate([unpack(n, np.uint32) for n in columns[1]])
        marks = np.concatenate([np.unpackbits(np.frombuffer(m, np.uint8), count=len(k)) for m, k in zip(columns[2], keys)])
        sizes = [len(k) for k in keys]
        distinct = Keys(np.concatenate(keys))
        marked = np.maximum.reduceat(marks[distinct.order], distinct.at) > 0
        again = distinct.each(marked & (distinct.times > 1))
        if but_first:
            docs = np.concatenate([unpack(d, np.int64) for d in table.column("docs").to_pylist()])
            order = np.lexsort((np.repeat(table.column("block").to_numpy(), sizes), docs, np.concatenate(keys)))
            again[order[distinct.at]] = False
        again = np.split(again, np.cumsum(sizes)[:-1])
        found = [pack(own[mask]) for own, mask in zip(np.split(numbers, np.cumsum(sizes)[:-1]), again)]
        return pa.table({"block": table.column("block"), "found": pa.array(found, pa.binary())}).filter(
            pa.array([bool(f) for f in found])
        )

    return sent.groupBy("bucket").applyInArrow(find, FOUND)


def with_found(blocks: DataFrame, found: DataFrame, use: Callable[[pa.Table, pa.Table], pa.Table], schema: StructType | str) -> DataFrame:
    """Apply ``use`` to each block of documents together with the rows of ``found`` for it."""
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(lambda rows, answers: use(rows, answers), schema)
