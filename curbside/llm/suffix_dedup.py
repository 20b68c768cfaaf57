"""Removal of byte strings that already occur in an earlier document.

A byte goes if it lies in a string of ``width`` bytes that also starts in a
document with a smaller id.  Comparing every suffix of a corpus would send the
text many times over, so the sort is kept for the suffixes that need it.

1.  *Cells.*  The windows of a text are grouped by the smallest hash of the short
    strings inside them.  Equal windows always have the same smallest hash, so
    only cells with the same one can have windows in common.  A cell that as a
    whole occurs in an earlier document is settled; one whose hash no other
    document has is too.
2.  *Sorted runs.*  The other cells, mostly at the edges of copied text, leave
    each block as a sorted, front-coded run of truncated suffixes.
3.  *Merge.*  A loser tree merges the runs' windows.  Every head keeps the length
    of the prefix it shares with the last string put out; heads that share more
    come first, and only bytes beyond a common known prefix are compared.  Equal
    strings come out one after the other, and all but the earliest document's go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.llm.blocks import in_blocks, in_order, number_of_blocks, with_found
from curbside.llm.rolling import BYTE_CODES, bucket_slices, mix, pack, part, running, runs, unpack, windows

WIDTH = 50
#: Every byte of a block takes over a hundred bytes of memory while its cells are found.
BLOCK_BYTES = 2_000_000
#: Length of the strings whose smallest hash names a cell.
GRAM = 24
LAST = np.iinfo(np.int64).max
CELLS = "bucket int, block long, first int, grams binary, contents binary, docs binary"
SETTLED = "block long, kind int, numbers binary, offsets binary"
RUNS = "bucket int, block long, shared binary, lengths binary, tails binary, numbers binary, docs binary"
#: What an answer says about the cells it numbers: gone as a whole, to be sorted, or one window of it gone.
GONE, OPEN, WINDOW = 0, 1, 2


def _table(rows: list[dict], names: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.Table.from_pylist(rows, pa.schema([(n, kinds[k]) for n, k in map(str.split, names.split(", "))]))


def _window_least(values: np.ndarray, count: int) -> np.ndarray:
    """Minimum of each run of ``count`` values, in as many passes as count has binary digits."""
    size, out = 1, values
    while 2 * size <= count:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    n = len(values) - count + 1
    return np.minimum(out[:n], out[count - size : count - size + n])


class Cells:
    """The cells of a block's texts, numbered by (gram, content)."""

    def __init__(self, ids: list[int | None], texts: list[str], width: int, gram: int):
        raw = [text.encode("utf-8", "replace") for text in texts]
        self.sizes = np.array([len(r) for r in raw], np.int64)
        self.data = np.frombuffer(b"".join(raw), np.uint8)
        ends = np.cumsum(self.sizes)
        self.starts = ends - self.sizes
        self.width = width
        at = np.flatnonzero(np.repeat(ends, self.sizes) - np.arange(len(self.data)) >= width)
        if not len(at):
            self.begin = self.end = self.order = self.at = np.zeros(0, np.int64)
            self.gram = self.content = np.zeros(0, np.uint64)
            self.doc = self.first_doc = np.zeros(0, np.int64)
            return
        codes = BYTE_CODES[self.data]
        least = _window_least(windows(codes, gram), width - gram + 1)[at]
        opens = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (at[1:] != at[:-1] + 1)]))
        self.begin, self.end = at[opens], at[np.append(opens[1:], len(at)) - 1] + width
        names = np.array([LAST if i is None else i for i in ids], np.int64)
        self.doc = names[np.searchsorted(ends, self.begin, side="right")]
        # Smallest hashes crowd near zero; mixed once more, they fill all buckets alike.
        gram_of, content = mix(least[opens]), part(running(codes), self.begin, self.end)
        self.order = np.lexsort((self.doc, content, gram_of))
        gram_of, content = gram_of[self.order], content[self.order]
        self.at = np.flatnonzero(np.concatenate([[True], (gram_of[1:] != gram_of[:-1]) | (content[1:] != content[:-1])]))
        self.gram, self.content = gram_of[self.at], content[self.at]
        self.first_doc = self.doc[self.order[self.at]]

    def send(self, block: int, buckets: int) -> pa.Table:
        short = np.uint64(24)
        return _table(
            [
                {
                    "bucket": b, "block": block, "first": cut.start, "grams": pack(self.gram[cut] >> short),
                    "contents": pack(self.content[cut]), "docs": pack(self.first_doc[cut]),
                }
                for b, cut in bucket_slices(self.gram, buckets)
            ],
            CELLS,
        )

    def send_open(self, block: int, buckets: int, numbers: np.ndarray) -> pa.Table:
        """The cells of these numbers as sorted, front-coded runs, one for each bucket."""
        rows = []
        for bucket, cut in bucket_slices(self.gram[numbers], buckets):
            places = self.order[self.at[numbers[cut]]]
            texts = [self.data[b:e].tobytes() for b, e in zip(self.begin[places].tolist(), self.end[places].tolist())]
            order = sorted(range(len(texts)), key=texts.__getitem__)
            shared, tails, last = [], [], b""
            for i in order:
                shared.append(common_prefix(last, texts[i], 0))
                tails.append(texts[i][shared[-1] :])
                last = texts[i]
            own = numbers[cut][order]
            rows.append(
                {
                    "bucket": bucket, "block": block, "shared": pack(np.array(shared, np.uint32)),
                    "lengths": pack(np.array([len(t) for t in tails], np.uint32)), "tails": b"".join(tails),
                    "numbers": pack(own.astype(np.uint32)), "docs": pack(self.first_doc[own]),
                }
            )
        return _table(rows, RUNS)

    def removed(self, answers: pa.Table) -> np.ndarray:
        """Whether each byte of the block goes."""
        steps = np.zeros(len(self.data) + 1, np.int64)
        times = np.diff(np.append(self.at, len(self.order)))
        gone = np.zeros(len(self.at), bool)
        for kind, numbers, offsets in zip(*(answers.column(c).to_pylist() for c in ("kind", "numbers", "offsets"))):
            numbers = unpack(numbers, np.uint32).astype(np.int64)
            if kind == GONE:
                gone[numbers] = True
            elif kind == WINDOW:
                count = times[numbers]
                each = np.repeat(self.at[numbers] - np.cumsum(count) + count, count) + np.arange(count.sum())
                begin = self.begin[self.order[each]] + np.repeat(unpack(offsets, np.uint32), count)
                np.add.at(steps, begin, 1)
                np.add.at(steps, begin + self.width, -1)
        whole = np.zeros(len(self.order), bool)
        whole[self.order] = np.repeat(gone, times) | (self.doc[self.order] > np.repeat(self.first_doc, times))
        np.add.at(steps, self.begin[whole], 1)
        np.add.at(steps, self.end[whole], -1)
        return np.cumsum(steps[:-1]) > 0


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share their first ``known`` bytes."""
    end = min(len(a), len(b))
    while known < end and a[known] == b[known]:
        known += 1
    return known


def settle(table: pa.Table) -> pa.Table:
    """For the cells of one bucket: those an earlier document has as a whole, and those to be sorted."""
    columns = {c: table.column(c).to_pylist() for c in ("block", "first", "grams", "contents", "docs")}
    grams = [unpack(g, np.uint64) for g in columns["grams"]]
    sizes = [len(g) for g in grams]
    gram, content = np.concatenate(grams), np.concatenate([unpack(c, np.uint64) for c in columns["contents"]])
    doc = np.concatenate([unpack(d, np.int64) for d in columns["docs"]])
    order = np.lexsort((doc, content, gram))
    gram, content, doc = gram[order], content[order], doc[order]
    groups = runs(gram)
    cells = np.flatnonzero(np.concatenate([[True], (gram[1:] != gram[:-1]) | (content[1:] != content[:-1])]))
    earliest = np.repeat(doc[cells], np.diff(np.append(cells, len(doc))))
    lengths = np.diff(np.append(groups, len(gram)))
    several = np.add.reduceat(np.isin(np.arange(len(gram)), cells, assume_unique=True).astype(np.int64), groups) > 1
    several &= np.minimum.reduceat(doc, groups) != np.maximum.reduceat(doc, groups)
    verdict = np.full(len(gram), -1, np.int8)
    verdict[order] = np.where(doc > earliest, GONE, np.where(np.repeat(several, lengths), OPEN, -1))
    rows = []
    for block, first, own in zip(columns["block"], columns["first"], np.split(verdict, np.cumsum(sizes)[:-1])):
        for kind in (GONE, OPEN):
            numbers = np.flatnonzero(own == kind) + first
            if len(numbers):
                rows.append({"block": block, "kind": kind, "numbers": pack(numbers.astype(np.uint32)), "offsets": None})
    return _table(rows, SETTLED)


def merge(strings: list[list[bytes]], shared: list[list[int]], width: int) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs of strings by a loser tree: (length shared with the string before, run, index).

    ``shared`` has, for each string, the length of the prefix it shares with the
    one before it in its run; strings are at most ``width`` bytes long.
    """
    leaves = 1
    while leaves < len(strings):
        leaves *= 2
    ends = [len(s) for s in strings] + [0] * (leaves - len(strings))
    index, heads, known = [0] * leaves, [s[0] if s else None for s in strings] + [None] * (leaves - len(strings)), [0] * leaves
    loser = [-1] * leaves
    for leaf in range(leaves):  # the first round fills the tree
        winner, node = leaf, (leaf + leaves) // 2
        while node:
            if loser[node] < 0:
                loser[node] = winner
                break
            winner, loser[node] = _play(winner, loser[node], heads, known, width)
            node //= 2
        else:
            loser[0] = winner
    while heads[winner := loser[0]] is not None:
        at = index[winner]
        yield known[winner], winner, at
        index[winner] = at = at + 1
        if at < ends[winner]:
            heads[winner], known[winner] = strings[winner][at], shared[winner][at]
        else:
            heads[winner] = None
        node = (winner + leaves) // 2
        while node:
            other = loser[node]
            if heads[winner] is not None and (heads[other] is None or known[winner] > known[other]):
                pass
            elif heads[winner] is None or known[winner] < known[other]:
                winner, loser[node] = other, winner
            else:
                winner, loser[node] = _play(winner, other, heads, known, width)
            node //= 2
        loser[0] = winner


def _play(a: int, b: int, heads: list, known: list[int], width: int) -> tuple[int, int]:
    """(winner, loser) of two heads; the loser then knows the prefix it shares with the winner."""
    if heads[b] is None:
        return a, b
    if heads[a] is None:
        return b, a
    if known[a] != known[b]:
        return (a, b) if known[a] > known[b] else (b, a)
    one, two = heads[a], heads[b]
    if one == two:
        known[b] = width
        return a, b
    same = common_prefix(one, two, known[a])
    if one[same : same + 1] < two[same : same + 1]:
        known[b] = same
        return a, b
    known[a] = same
    return b, a


def repeated_windows(table: pa.Table, width: int) -> pa.Table:
    """Windows of one bucket's runs that an earlier document has, by cell number and offset."""
    blocks, places, docs, rows = [], [], [], []
    for block, *packed in zip(*(table.column(c).to_pylist() for c in ("block", "shared", "lengths", "tails", "numbers", "docs"))):
        texts, last, begin = [], b"", 0
        for shared, size in zip(unpack(packed[0], np.uint32).tolist(), unpack(packed[1], np.uint32).tolist()):
            last = last[:shared] + packed[2][begin : begin + size]
            begin += size
            texts.append(last)
        count = np.array([len(t) - width + 1 for t in texts])
        number = np.repeat(unpack(packed[3], np.uint32), count)
        offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        data = np.frombuffer(b"".join(texts), np.uint8)
        start = offset + np.repeat(np.cumsum(count + width - 1) - count - width + 1, count)
        blocks.append(block)
        places.append((number, offset, start, data))
        docs.append(np.repeat(unpack(packed[4], np.int64), count))
        rows.append(windows(BYTE_CODES[data], width)[start])
    # A string that only one cell has needs no comparing.
    codes = np.concatenate(rows)
    order = np.argsort(codes, kind="stable")
    at = runs(codes[order])
    times = np.diff(np.append(at, len(codes)))
    repeated = np.zeros(len(codes), bool)
    repeated[order] = np.repeat(times > 1, times)
    strings, shared, kept = [], [], []
    for (number, offset, start, data), doc, own in zip(places, docs, np.split(repeated, np.cumsum([len(r) for r in rows])[:-1])):
        view = np.lib.stride_tricks.sliding_window_view(data, width)[start[own]]
        order = np.argsort(np.ascontiguousarray(view).view(f"S{width}").ravel(), kind="stable")
        view = view[order]
        differ = view[1:] != view[:-1]
        shared.append([0, *np.where(differ.any(1), differ.argmax(1), width).tolist()])
        strings.append([row.tobytes() for row in view])
        kept.append((number[own][order], offset[own][order], doc[own][order].tolist()))
    out: list[list[int]] = [[] for _ in blocks]
    group: list[tuple[int, int, int]] = []

    def close() -> None:
        if len(group) > 1:
            first = min(group)[0]
            for doc, run, i in group:
                if doc > first:
                    out[run].append(i)

    for same, run, i in merge(strings, shared, width):
        if same < width:
            close()
            group.clear()
        group.append((kept[run][2][i], run, i))
    close()
    return _table(
        [
            {"block": block, "kind": WINDOW, "numbers": pack(number[found].astype(np.uint32)), "offsets": pack(offset[found].astype(np.uint32))}
            for block, (number, offset, _), found in zip(blocks, kept, out)
            if found
        ],
        SETTLED,
    )


def remove_earlier_text(docs: DataFrame, width: int = WIDTH, gram: int = GRAM) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every document; kept holds the remaining bytes.

    Strings are judged on the input and never cross documents; n_spans counts the
    maximal removed runs.  Null text is empty.  doc_id must be a whole number; rows
    without one count as later than all others, and rows with the same id do not
    remove each other's text.
    """
    count = number_of_blocks(docs, BLOCK_BYTES)
    blocks = in_blocks(docs.select(F.col("doc_id").cast("long"), "text"), count)

    def cells(table: pa.Table) -> tuple[pa.Table, Cells]:
        table, texts = in_order(table)
        return table, Cells(table.column("doc_id").to_pylist(), texts, width, gram)

    def send(table: pa.Table) -> pa.Table:
        return cells(table)[1].send(table.column("block")[0].as_py(), count)

    def send_open(table: pa.Table, answers: pa.Table) -> pa.Table:
        numbers = [unpack(n, np.uint32) for k, n in zip(answers.column("kind").to_pylist(), answers.column("numbers").to_pylist()) if k == OPEN]
        if not numbers:
            return _table([], RUNS)
        return cells(table)[1].send_open(table.column("block")[0].as_py(), count, np.sort(np.concatenate(numbers)).astype(np.int64))

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, own = cells(table)
        gone = own.removed(answers)
        removed, spans, kept = [], [], []
        for start, size in zip(own.starts.tolist(), own.sizes.tolist()):
            mask = gone[start : start + size]
            removed.append(int(mask.sum()))
            spans.append(int((mask[1:] & ~mask[:-1]).sum() + mask[:1].sum()))
            kept.append(own.data[start : start + size][~mask].tobytes())
        return pa.table(
            {
                "doc_id": table.column("doc_id"), "n_bytes": own.sizes, "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary()),
            }
        )

    settled = blocks.groupBy("block").applyInArrow(send, CELLS).groupBy("bucket").applyInArrow(settle, SETTLED)
    sorted_runs = with_found(blocks, settled, send_open, RUNS)
    found = sorted_runs.groupBy("bucket").applyInArrow(lambda table: repeated_windows(table, width), SETTLED)
    schema = StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return with_found(blocks, settled.where(F.col("kind") == GONE).unionByName(found), remove, schema)
