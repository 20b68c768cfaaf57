"""Packing of tokenised documents into training sequences of equal length, by concatenating and cutting.

All documents form one long row of tokens, which is cut every ``length`` tokens,
so only the last sequence can be short.  Where a document begins in that row
takes two passes and no shuffle of texts:

1.  Every task encodes its documents, notes how many tokens its own earlier ones
    have, and stores ids and notes.
2.  A prefix sum over the tasks' totals, one small row each, gives the place of
    every task's first token; adding the note gives that of every document.

A document that crosses the end of a window leaves one record on either side.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.texts import SPACE, parts
from curbside.sources.stages import ensure_checkpoint_dir

LENGTH = 2048
#: Id put after the last token of every document.
END_ID = 1
#: Characters encoded at once; longer texts are taken in parts that end at white space.
PART_CHARS = 500_000
CACHE_WORDS = 300_000
#: Characters that ``str.split`` takes for white space and the tokenizer does not.
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Letters, and at most one mark after them.
PLAIN_WORD = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+[.,;:!?]?")
MARKS = ".,;:!?"

#: Words on which a tokenizer must agree with ``plain`` before it is used.
PROBES = ["Straße", "DÉJÀ", "unbelievably", "x", "ÿÆøç"]
#: How byte-level vocabularies write the bytes that have no printable character of their own.
BYTE_LETTERS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


class WordEncoder:
    """Ids of texts under a tokenizer that never joins characters across white space.

    A text's ids are then those of its words in turn, and each distinct word is encoded once.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        if self.ids("a b") != self.ids("a") + self.ids("b"):
            raise ValueError(f"{tokenizer_file} encodes white space, so words can't be encoded apart")
        self.model, self.marks = self.tokenizer.model, {mark: self.ids(mark) for mark in MARKS}
        self.has_plain = all(self.ids(word + mark) == self.plain(word + mark) for word in PROBES for mark in ["", *MARKS])
        self.forget()

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat, self.ends, self.uses = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def forget_rare(self) -> None:
        """Keep the words that have come up again, unless they alone take most of the room."""
        kept = np.flatnonzero(self.uses > 1)
        if len(kept) > CACHE_WORDS // 2:
            return self.forget()
        words, sizes = list(self.known), np.diff(self.ends)
        self.flat = self.flat[np.repeat(self.uses > 1, sizes)]
        self.ends = np.concatenate([[0], np.cumsum(sizes[kept])])
        self.known = {words[i]: row for row, i in enumerate(kept.tolist())}
        self.uses = np.ones(len(kept), np.int64)

    def plain(self, word: str) -> list[int] | None:
        """Ids of letters with at most one mark after them, without the tokenizer's slower general steps."""
        if not PLAIN_WORD.fullmatch(word):
            return None
        marks = self.marks.get(word[-1], [])
        letters = (word[:-1] if marks else word).lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(BYTE_LETTERS)
        return [token.id for token in self.model.tokenize(letters)] + marks

    def learn(self, words: list[str]) -> None:
        found = list(map(self.plain, words)) if self.has_plain else [None] * len(words)
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i, encoded in zip(rest, self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)):
            found[i] = encoded.ids
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(found), np.uint32)])
        self.ends = np.concatenate([self.ends, np.cumsum([len(ids) for ids in found]) + self.ends[-1]])

    def encode_words(self, texts: list[list[str]]) -> list[np.ndarray]:
        if len(self.known) > CACHE_WORDS:
            self.forget_rare()
        if new := set().union(*texts).difference(self.known):
            self.learn(list(new))
        rows = np.fromiter(map(self.known.__getitem__, chain.from_iterable(texts)), np.int64, sum(map(len, texts)))
        self.uses = np.bincount(rows, minlength=len(self.known)) + np.pad(self.uses, (0, len(self.known) - len(self.uses)))
        begins, sizes = self.ends[rows], self.ends[rows + 1] - self.ends[rows]
        after = np.cumsum(sizes)
        ids = self.flat[np.arange(after[-1] if len(after) else 0) + np.repeat(begins - after + sizes, sizes)]
        cuts = np.concatenate([[0], after])[np.cumsum([len(words) for words in texts])]
        return np.split(ids, cuts[:-1])

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text, a bounded number of characters at a time."""
        held: list[list[str]] = []
        size = 0
        for text in texts:
            if size + len(text) > PART_CHARS and held:
                yield from self.encode_words(held)
                held, size = [], 0
            if len(text) <= PART_CHARS:
                held.append(split_words(text))
                size += len(text)
            else:
                yield np.concatenate([self.encode_words([split_words(part)])[0] for part in parts(text, PART_CHARS)])
        if held:
            yield from self.encode_words(held)


def split_words(text: str) -> list[str]:
    return SPACE.split(text) if SEPARATORS.search(text) else text.split()


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def encode(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """(part, at, doc_id, ids): the documents' ids, and how many of the task's tokens (``part``) come before them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            found = [np.append(ids, np.uint32(end_id)) for ids in encoder.encode([t or "" for t in batch.column(1).to_pylist()])]
            ends = at + np.cumsum([len(ids) for ids in found])
            begins = np.concatenate([[at], ends[:-1]])
            at = int(ends[-1])
            columns = [pa.array(np.full(len(found), part, np.int32)), pa.array(begins), batch.column(0), pa.array([ids.tobytes() for ids in found], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["part", "at", "doc_id", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"part int, at long, doc_id {id_type}, ids binary")


def pack(docs: DataFrame, tokenizer_file: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, sequence_id, offset) of every piece of a document.

    A piece is the part of a document inside one sequence: ``length`` of its
    ``doc_tokens`` ids from ``start`` on, lying at ``offset`` of sequence
    ``sequence_id``.  ``ids`` holds them as little-endian 32-bit integers.
    Null and empty texts consist of the end id alone, repeated rows are packed as
    often as they occur, and an empty table gives no pieces.
    ``tokenizer_file`` must exist on every worker.
    """
    spark = docs.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/packed-{uuid.uuid4().hex}"
    encode(docs, tokenizer_file, end_id).write.parquet(folder)
    encoded = spark.read.parquet(folder)
    totals = encoded.groupBy("part").agg(F.sum(F.octet_length("ids") / 4).cast("long").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    placed = encoded.join(F.broadcast(totals.select("part", before.alias("before"))), "part")  # one row for each task

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, found = batch.column(0).to_numpy(), batch.column(2).to_pylist()
            sizes = np.array([len(ids) // 4 for ids in found], np.int64)
            windows = (first + sizes - 1) // length - first // length + 1
            row = np.repeat(np.arange(len(found)), windows)
            sequence = first[row] // length + np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            start = np.maximum(sequence * length - first[row], 0)
            end = np.minimum((sequence + 1) * length - first[row], sizes[row])
            ids = [found[r][4 * a : 4 * b] for r, a, b in zip(row.tolist(), start.tolist(), end.tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(1).take(pa.array(row)), pa.array(start), pa.array(end - start), pa.array(ids, pa.binary()),
                    pa.array(sizes[row]), pa.array(sequence), pa.array(first[row] + start - sequence * length),
                ],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = placed.select((F.col("before") + F.col("at")).alias("first"), "doc_id", "ids")
    return rows.mapInArrow(cut, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def sequences(pieces: DataFrame, length: int = LENGTH, pad_id: int = 0) -> DataFrame:
    """(sequence_id, ids, n_tokens): every packed sequence, its pieces joined and filled up with ``pad_id``.

    A short last sequence is left as it is if its length is a power of two.
    """
    inside = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most ``length`` pieces
    joined = pieces.groupBy("sequence_id").agg(inside.alias("pieces"), F.sum("length").alias("n_tokens"))
    ids = F.reduce("pieces", F.lit(b""), lambda all, piece: F.concat(all, piece["ids"]))
    power_of_two = F.col("n_tokens").bitwiseAND(F.col("n_tokens") - 1) == 0
    padded = F.rpad(ids, F.lit(4 * length), F.lit(int(pad_id).to_bytes(4, "little")))
    return joined.select("sequence_id", F.when(power_of_two, ids).otherwise(padded).alias("ids"), "n_tokens")
