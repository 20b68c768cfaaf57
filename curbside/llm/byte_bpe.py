"""Byte-level BPE encoding and decoding by prefix dynamic programming.

For each prefix of a byte string exactly one token can end its encoding: the
token that may follow the last token of the shorter prefix it leaves.  Storing
that token for every prefix gives the whole encoding by walking back, makes
appending exact (earlier entries never change), and lets an edit stop
re-encoding as soon as the stored tokens agree again.

Whether token b may follow token a is asked of the merge rules once per pair
and remembered.  A text is split by the vocabulary's pattern, each match is
encoded separately, and a match that is itself a token stays whole.
"""

from __future__ import annotations

import base64
import functools
from array import array
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.texts import return_memory

#: Split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose encodings a worker remembers, in two generations, and pairs of tokens.
CACHE_WORDS = 300_000
CACHE_PAIRS = 500_000
#: Matches of the split pattern that it remembers, for texts with other white space than single spaces.
CACHE_MATCHES = 100_000
CACHED_LENGTH = 64
#: Entries of each of these that a worker keeps while it waits for its next task.
IDLE_ENTRIES = 100_000
OUTPUT_BYTES = 16_000_000


class Vocabulary:
    """Ranks of a byte-level BPE and the pairs of tokens that may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.end = max(ranks.values(), default=-1) + 1
        self.tokens: list[bytes] = [b""] * self.end
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks), default=1)
        self.pairs: dict[int, bool] = {}  # by left << 24 | right
        self._halves: dict[int, tuple[int, ...]] = {}

    @functools.cached_property
    def finder(self):
        """Finds the tokens that end at each byte; bytes stand as characters 0 to 255.  Decoding never needs it."""
        import ahocorasick

        finder = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            finder.add_word(token.decode("latin-1"), (rank, len(token)))
        finder.make_automaton()
        return finder

    def merge(self, data: bytes, down_to: int = 1) -> list[int]:
        """Encoding by the rules themselves: join the lowest-ranked pair until none is left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > down_to:
            rank, at = min((self.ranks.get(a + b, self.end), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == self.end:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def halves(self, token: int) -> tuple[int, ...]:
        """The two tokens the rules join last to build this one; itself if a byte, () if the rules never build it."""
        if token not in self._halves:
            parts = tuple(self.merge(self.tokens[token], down_to=2))
            self._halves[token] = parts if len(parts) < 3 else ()
        return self._halves[token]

    def _edge(self, token: int, side: int) -> list[int]:
        """The parts at one edge of a token, from a single byte to the whole, as the rules build them."""
        parts = [token]
        while len(pair := self.halves(parts[-1])) == 2:
            parts.append(pair[side])
        return parts[::-1]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the rules leave ``left`` and ``right`` as they are side by side; left -1: start of text.

        Both tokens grow at their common edge in order of rank.  They stay apart
        unless, at some moment, joining the two parts at the edge comes first.
        """
        if not self.halves(right):
            return False
        if left < 0:
            return True
        before, after = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            joined = self.ranks.get(self.tokens[before[i]] + self.tokens[after[j]], self.end)
            grown_before = before[i + 1] if i + 1 < len(before) else self.end
            grown_after = after[j + 1] if j + 1 < len(after) else self.end
            if joined < grown_before and joined <= grown_after and joined < self.end:
                return False
            if grown_before == grown_after == self.end:
                return True
            if grown_before <= grown_after:
                i += 1
            else:
                j += 1


class PrefixTable:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last = [-1]
        self.append(data)

    def _fill(self, begin: int, edited: int = 0, old: list[int] | None = None) -> int:
        """Find the last tokens of the prefixes longer than ``begin``; returns where it stopped.

        With ``old``, the tokens known before an edit that ended at ``edited``, it
        stops once they have agreed for as far as any token looks back.
        """
        last, v = self.last, self.vocabulary
        pairs, agreed = v.pairs, 0
        last.extend([-1] * (len(self.data) + 1 - len(last)))
        offset = max(0, begin + 1 - v.longest)
        for at, (token, size) in v.finder.iter(self.data[offset:].decode("latin-1")):
            end = at + offset + 1
            if end <= begin or last[end] >= 0:
                continue
            left = last[end - size]
            pair = left << 24 | token
            fits = pairs.get(pair)
            if fits is None:
                fits = pairs[pair] = v.may_follow(left, token)
            if fits:
                last[end] = token
                if old is not None and end > edited:
                    agreed = agreed + 1 if old[end - edited - 1] == token else 0
                    if agreed > v.longest:
                        last[end + 1 :] = old[end - edited :]
                        return end
        return len(self.data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; the stored prefixes stay as they are."""
        begin = len(self.data)
        self.data += more
        self._fill(begin)

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of data[start:stop]; returns how many prefixes were encoded again."""
        old = self.last[stop + 1 :]
        self.data = self.data[:start] + new + self.data[stop:]
        del self.last[start + 1 :]
        return self._fill(start, start + len(new), old) - start

    def ids(self) -> list[int]:
        """The whole encoding, read from the end."""
        out, end, tokens = [], len(self.data), self.vocabulary.tokens
        while end:
            token = self.last[end]
            if token < 0:
                raise ValueError("the vocabulary lacks a byte of this text")
            out.append(token)
            end -= len(tokens[token])
        return out[::-1]


class _SpaceAtEdge(Exception):
    """A word between two single spaces that is empty or has white space at an edge."""


class TextEncoder(dict):
    """Encodes texts; remembers the packed ids of each word that follows a single space.

    The pattern always starts a new match at a single space between two other
    characters, so such a space and the word after it are encoded by themselves.
    """

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        import regex

        super().__init__()
        self.vocabulary = vocabulary
        self.find = regex.compile(pattern).findall
        self.edge_space = regex.compile(r"\s").match
        self.at_single_spaces = regex.compile(r"(?<=\S) (?=\S)").split
        self.older: dict[str, bytes] = {}
        self.matches: dict[str, list[int]] = {}

    def plain(self, text: str) -> bytes:
        ids = array("I")
        for match in self.find(text):
            known = self.matches.get(match)
            if known is None:
                piece = match.encode()
                whole = self.vocabulary.ranks.get(piece)
                known = [whole] if whole is not None else PrefixTable(self.vocabulary, piece).ids()
                if len(match) <= CACHED_LENGTH:
                    self.matches[match] = known
            ids.extend(known)
        return ids.tobytes()

    def between_single_spaces(self, part: str) -> bytes:
        """Ids of a single space and what follows it, other white space included."""
        packed = self.get(part)
        return packed if packed is not None else self.plain(" " + part)

    def __missing__(self, word: str) -> bytes:
        packed = self.older.get(word)
        if packed is not None:
            self[word] = packed
            return packed
        if not word or self.edge_space(word[0]) or self.edge_space(word[-1]):
            raise _SpaceAtEdge
        packed = self.plain(" " + word)
        if len(word) <= CACHED_LENGTH:
            self[word] = packed
        return packed

    def rest(self) -> None:
        """Give back memory at the end of a task: Spark keeps its workers, and other operators run in them too.

        The entries found first stay for the next task, as frequent words come up early.
        """
        self.older = {}
        for cache in (self, self.matches, self.vocabulary.pairs):
            if len(cache) > IDLE_ENTRIES:
                first = list(islice(cache.items(), IDLE_ENTRIES))
                cache.clear()
                cache.update(first)

    def encode(self, text: str) -> bytes:
        """Ids as packed little-endian unsigned 32-bit integers."""
        if 2 * len(self) > CACHE_WORDS:
            self.older = dict(self)
            self.clear()
        if len(self.matches) > CACHE_MATCHES:
            self.matches.clear()
        if len(self.vocabulary.pairs) > CACHE_PAIRS:
            self.vocabulary.pairs.clear()
        first, *words = text.split(" ")
        try:
            if words and (not first or self.edge_space(first[-1])):
                raise _SpaceAtEdge
            return self.plain(first) + b"".join(map(self.__getitem__, words))
        except _SpaceAtEdge:
            first, *parts = self.at_single_spaces(text)
            return self.plain(first) + b"".join(map(self.between_single_spaces, parts))


@functools.lru_cache(maxsize=4)
def load_vocabulary(ranks_file: str) -> Vocabulary:
    with open(ranks_file, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))})


@functools.lru_cache(maxsize=4)
def _encoder(ranks_file: str, pattern: str) -> TextEncoder:
    return TextEncoder(load_vocabulary(ranks_file), pattern)


def _map_column(rows: DataFrame, source: str, target: str, convert, at_end=lambda: None) -> DataFrame:
    """Add binary column ``target`` = convert(value of the column ``source``), in outputs of bounded size.

    Each task calls ``at_end`` after its last row.
    """
    kept = [c for c in rows.columns if c != source or source == "ids"]
    schema = rows.select(*kept).schema.add(target, "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            out, begin, size = [], 0, 0
            for value in batch.column(batch.schema.get_field_index(source)):
                out.append(convert(value.as_py()))
                size += len(out[-1])
                if size > OUTPUT_BYTES:
                    yield pa.RecordBatch.from_arrays(
                        [*(c.slice(begin, len(out)) for c in others), pa.array(out, pa.binary())], [*kept, target]
                    )
                    begin, out, size = begin + len(out), [], 0
            yield pa.RecordBatch.from_arrays([*(c.slice(begin) for c in others), pa.array(out, pa.binary())], [*kept, target])
        at_end()
        return_memory()

    return rows.mapInArrow(run, schema)


def encode(docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN, carry: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, ids) of every document and the columns of ``carry``; ids are packed little-endian unsigned 32-bit integers.

    ``ranks_file`` must exist on every worker.  Null text is encoded as empty.
    Each input row gives one output row, repeated rows and null ids included.
    """
    rows = docs.select("doc_id", *carry, "text")
    return _map_column(
        rows, "text", "ids",
        lambda text: _encoder(ranks_file, pattern).encode(text or ""),
        at_end=lambda: _encoder(ranks_file, pattern).rest(),
    )


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` with the bytes its ``ids`` stand for in column ``decoded``; null ids give no bytes."""

    def to_bytes(ids: bytes | None) -> bytes:
        return b"".join(map(load_vocabulary(ranks_file).tokens.__getitem__, array("I", ids or b"")))

    return _map_column(encoded, "ids", "decoded", to_bytes)


def token_number(ids: str = "ids"):
    """Column: number of tokens in packed ids."""
    return (F.octet_length(ids) / 4).cast("long")
