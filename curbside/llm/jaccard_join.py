"""Exact similarity join of documents by the Jaccard index of their word shingles.

Two documents link when their shingle sets overlap enough; linked documents form
groups.  The join runs in three steps.

1.  *Who could link.*  The space of shingles is cut into m parts, m being more
    than the number of shingles in which two linked sets of that size can
    differ.  At least one part is then the same in both, so documents that share
    no (size class, part, content) signature cannot link.  Signatures travel as
    packed arrays; each names a handful of shingles at once, so a common passage
    alone rarely brings documents together.  Near copies share most signatures, so
    those with one of their few smallest in common are put together first; from
    then on they count as one and add no further edges for every signature.  Where
    chains of common passages
    still make a group too large for one tile, its signatures are compared once
    more, now with outlines: the numbers of shingles in each of some ranges.
    Outlines differ by no more than the sets do, so whoever is too far apart there
    can't link, and such groups fall apart before any set travels.
2.  *T-occurrence search.*  Documents connected by signatures meet in bounded
    tiles.  A tile has an inverted index from shingles to documents.  For each
    query DivideSkip merges its short lists, keeps the documents that occur often
    enough there, and looks those up in the long lists by binary search.  A
    document whose whole group is already joined is not asked again.
3.  Linked documents are closed over to components.

A node is a distinct shingle set, named by a hash of it, so copies cost nothing
extra.  Every task reduces the connections it finds to stars around the smallest
node, which leaves the component rounds little to do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.rolling import bucket_slices, mix, pack, runs, unpack, windows, word_codes
from curbside.llm.texts import return_memory, returning_memory
from curbside.operators.graph import connected_components
from curbside.sources.stages import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIZE_STEP = 1.25
#: Documents, and shingles in all, of one cut of a group; a tile of the search holds two cuts.
TILE_DOCS = 3000
TILE_SHINGLES = 1_000_000
#: Shingles whose sets leave a task together.
SEND_SHINGLES = 1_000_000
BROADCAST_ROWS = 500_000
#: Signatures a task gathers before it sends them.
SEND_SIGNATURES = 500_000
#: Smallest signatures by which near copies are put together first, and rows of them in one task.
#: Documents that still stay apart share so few signatures that only a handful of edges between them is left.
FIRST_SIGNATURES = 16
FIRST_ROWS = 500_000
#: Shingles of the documents whose signatures fill one bucket.
BUCKET_SHINGLES = 1_500_000
#: Fewest ranges of an outline (a power of two), and rows compared by outline in one task.
OUTLINE = 64
COMPARE_ROWS = 100_000
PACKED = pa.schema([("bucket", pa.int32()), ("nodes", pa.binary()), ("keys", pa.binary()), ("owners", pa.binary())])


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct runs of five words; fewer words give one hash of them all."""
    codes = word_codes(text, fold_case=True)
    return np.unique(windows(codes, min(SHINGLE_WORDS, max(len(codes), 1))))


def set_name(found: np.ndarray) -> int:
    """64-bit hash of a shingle set."""
    both = np.array([mix(found).sum(), np.bitwise_xor.reduce(found) + np.uint64(len(found))], np.uint64)
    return int((mix(both) * np.array([1, 3], np.uint64)).sum().astype(np.int64))


def outline(found: np.ndarray) -> bytes:
    """Number of shingles in each range, 255 at most; larger sets have more ranges, for four to eight shingles each."""
    ranges = max(OUTLINE, 1 << (len(found) // 8).bit_length())
    place = (found >> np.uint64(65 - ranges.bit_length())).astype(np.int64)
    return np.minimum(np.bincount(place, minlength=ranges), 255).astype(np.uint8).tobytes()


def same_ranges(outlines: list[bytes]) -> np.ndarray:
    """One row for each outline, all with the ranges of the shortest."""
    width = min(map(len, outlines))
    return np.stack([np.frombuffer(o, np.uint8).reshape(width, -1).sum(1, dtype=np.int32) for o in outlines])


def stars(a: np.ndarray, b: np.ndarray) -> pa.Table:
    """(src, dst): every node of the edges a-b, but the smallest of its component, and that smallest one."""
    names, ends = np.unique(np.concatenate([a, b]).astype(np.int64), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    head = np.arange(len(names))
    while (apart := head[a] != head[b]).any():
        a, b = head[a[apart]], head[b[apart]]
        np.minimum.at(head, np.maximum(a, b), np.minimum(a, b))
        while (further := head[head]).tobytes() != head.tobytes():
            head = further
    led = head != np.arange(len(names))
    return pa.table({"src": names[led], "dst": names[head[led]]})


class Similarity:
    """Jaccard index of at least percent/100, in whole numbers."""

    def __init__(self, percent: int):
        self.percent = percent

    def links(self, common: np.ndarray, size: int, others: np.ndarray) -> np.ndarray:
        return 100 * common >= self.percent * (size + others - common)

    def least_common(self, size: int) -> int:
        """Overlap that any partner of a set of this size needs at least."""
        return -(-self.percent * size // 100)

    def may_link(self, size: int, own: np.ndarray, sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
        """False where sizes and outlines alone rule out a link."""
        apart = np.maximum(np.abs(others - own).sum(1, dtype=np.int64), np.abs(sizes - size))
        return apart * (100 + self.percent) <= (size + sizes) * (100 - self.percent)

    def most_different(self, size: int) -> int:
        """Shingles found in only one of two linked sets, the larger of which has this size."""
        return 2 * size * (100 - self.percent) // (100 + self.percent)


def size_classes(similarity: Similarity, largest: int = 1 << 31) -> list[tuple[int, int, int]]:
    """(first size, parts, empty parts allowed) of each class; linked sets lie at most one class apart."""
    step = max(SIZE_STEP, 100 / similarity.percent)
    classes, first = [], 1
    while first <= largest:
        after = max(first + 1, int(np.ceil(first * step)))
        differ = similarity.most_different(after - 1)
        spare = 3 + differ // 8
        classes.append((first, differ + 1 + spare, spare))
        first = after
    after = int(np.ceil(first * step))
    differ = similarity.most_different(after - 1)
    return [*classes, (first, differ + 1 + 3 + differ // 8, 3 + differ // 8)]


def signatures(found: np.ndarray, classes: list[tuple[int, int, int]], starts: np.ndarray) -> np.ndarray:
    """Signatures of a set in its own size class and the next one up.

    Empty parts give one only if there are more of them than the class allows for.
    """
    own = int(np.searchsorted(starts, len(found), side="right")) - 1
    out = []
    for number in (own, own + 1):
        _, parts, spare = classes[number]
        part = ((found >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)  # sorted, as found is
        at = runs(part)
        content = np.add.reduceat(mix(found), at)
        names = part[at]
        if parts - len(at) > spare:
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), names)
            names, content = np.concatenate([names, empty]), np.concatenate([content, np.zeros(len(empty), np.uint64)])
        out.append(mix(content ^ mix(names * np.uint64(1 << 20) + np.uint64(number + 1))))
    return np.concatenate(out)


def search_tile(sets: list[np.ndarray], similarity: Similarity) -> list[tuple[int, int]]:
    """Links that connect every group of similar sets in a tile, found by DivideSkip."""
    sizes = np.array([len(s) for s in sets])
    keys = np.concatenate(sets)
    order = np.argsort(keys, kind="stable")  # documents stay in order within a list
    keys = keys[order]
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    del order
    at = runs(keys)
    lengths = np.diff(np.append(at, len(keys)))
    names = keys[at]
    del keys
    place = np.repeat(np.arange(len(at)) * len(sets), lengths)  # sorted: (list, document)
    place += owner
    group = list(range(len(sets)))
    asked = np.zeros(len(sets), bool)
    links = []

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    def ask(query: int) -> None:
        asked[query] = True
        lists = np.searchsorted(names, sets[query])
        lists = lists[np.argsort(lengths[lists], kind="stable")]
        needed = similarity.least_common(len(lists))
        longest = int(lengths[lists[-1]])
        skipped = min(needed - 1, int(needed / (0.01 * np.log2(longest + 1) + 1))) if longest > 1 else 0
        short, long = lists[: len(lists) - skipped], lists[len(lists) - skipped :]
        ends = np.cumsum(lengths[short])
        members = np.arange(ends[-1]) + np.repeat(at[short] - ends + lengths[short], lengths[short])
        common = np.bincount(owner[members], minlength=len(sets))
        common[query] = 0
        likely = np.flatnonzero(common >= needed - skipped)
        if not len(likely):
            return
        common = common[likely]
        if len(long):
            probe = long[:, None] * len(sets) + likely
            spot = np.minimum(np.searchsorted(place, probe), len(place) - 1)
            common = common + (place[spot] == probe).sum(0)
        for other in likely[similarity.links(common, len(lists), sizes[likely])].tolist():
            a, b = root(query), root(other)
            if a != b:
                group[max(a, b)] = min(a, b)
                links.append((query, other))

    for query in range(len(sets)):
        if root(query) == query and not asked[query]:
            ask(query)
    # A link is missed only between two documents that were not asked; leave those of one group alone.
    roots = np.array([root(i) for i in range(len(sets))])
    largest = np.bincount(roots).argmax()
    for query in np.flatnonzero((roots != largest) & ~asked).tolist():
        ask(query)
    return links


def connect_likely(nodes: np.ndarray, sizes: np.ndarray, outlines: np.ndarray, similarity: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect all pairs of a signature's nodes which may link."""
    part = np.arange(len(nodes))
    asked = np.zeros(len(nodes), bool)
    a, b = [], []

    def ask(query: int) -> None:
        asked[query] = True
        found = np.flatnonzero(similarity.may_link(sizes[query], outlines[query], sizes, outlines) & (part != part[query]))
        if len(found):
            a.append(nodes[found])
            b.append(np.full(len(found), nodes[query]))
            part[np.isin(part, part[found])] = part[query]

    ask(0)
    # Nodes of the largest part are connected already; everyone else asks all.
    largest = np.bincount(part).argmax()
    for query in np.flatnonzero((part != largest) & ~asked).tolist():
        ask(query)
    return (np.concatenate(a), np.concatenate(b)) if a else (nodes[:0], nodes[:0])


def _packed_signatures(texts: DataFrame, similarity: Similarity, buckets: int) -> DataFrame:
    """Signatures of all texts and their nodes, by bucket of the signature; a text with a ``name`` goes by that."""
    classes = size_classes(similarity)
    starts = np.array([c[0] for c in classes])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes: list[int] = []
        held: list[np.ndarray] = []
        seen: set[int] = set()

        def packed() -> Iterator[pa.RecordBatch]:
            keys = np.concatenate(held)
            index = np.repeat(np.arange(len(held), dtype=np.uint32), [len(h) for h in held])
            order = np.argsort(keys)
            keys, index, names = keys[order], index[order], np.array(nodes, np.int64)
            rows = []
            for bucket, cut in bucket_slices(keys, buckets):
                used, local = np.unique(index[cut], return_inverse=True)
                rows.append((bucket, names[used].tobytes(), pack(keys[cut]), pack(local.astype(np.uint32))))
            yield pa.RecordBatch.from_pylist([dict(zip(PACKED.names, row)) for row in rows], PACKED)

        for batch in batches:
            for text, name in zip(batch.column(0), batch.column(1).to_pylist()):
                found = shingles(text.as_py())
                if not len(found) or (node := set_name(found)) in seen:
                    continue
                seen.add(node)
                nodes.append(node if name is None else name)
                held.append(signatures(found, classes, starts))
                if len(held) % 256 == 0 and sum(map(len, held)) > SEND_SIGNATURES:
                    yield from packed()
                    nodes, held, seen = [], [], set()
        if held:
            yield from packed()
        return_memory()

    name = F.col("name") if "name" in texts.columns else F.lit(None).cast("long")
    return texts.select("text", name.alias("name")).mapInArrow(send, "bucket int, nodes binary, keys binary, owners binary")


def _by_signature(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Signatures in order, and the node of each."""
    nodes, keys = [], []
    for names, key, owners in zip(*(table.column(c).to_pylist() for c in ("nodes", "keys", "owners"))):
        nodes.append(np.frombuffer(names, np.int64)[unpack(owners, np.uint32)])
        keys.append(unpack(key, np.uint64))
    keys, nodes = np.concatenate(keys), np.concatenate(nodes)
    order = np.lexsort((nodes, keys))
    return keys[order], nodes[order]


def _connect_equal(keys: np.ndarray, nodes: np.ndarray) -> pa.Table:
    """(src, dst) edges that connect all nodes with a common key; the keys are in order."""
    at = runs(keys)
    heads = np.repeat(nodes[at], np.diff(np.append(at, len(keys))))
    return stars(nodes[nodes != heads], heads[nodes != heads])


def _first_edges(nodes: DataFrame) -> DataFrame:
    """(src, dst) edges that connect all nodes with a common signature among their smallest."""

    def meet(table: pa.Table) -> pa.Table:
        keys, names = np.array(table.column("signature")), np.array(table.column("node"))
        order = np.lexsort((names, keys))
        return _connect_equal(keys[order], names[order])

    tasks = nodes.count() * FIRST_SIGNATURES // FIRST_ROWS + 1
    rows = nodes.select("node", F.explode("smallest").alias("signature"))
    return rows.withColumn("task", F.pmod("signature", F.lit(tasks))).groupBy("task").applyInArrow(returning_memory(meet), "src long, dst long")


def _candidate_edges(packed: DataFrame) -> DataFrame:
    """(src, dst) edges that connect all nodes with a common signature."""

    def meet(table: pa.Table) -> pa.Table:
        return _connect_equal(*_by_signature(table))

    return packed.groupBy("bucket").applyInArrow(returning_memory(meet), "src long, dst long")


def _likely_edges(packed: DataFrame, nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """(src, dst) edges that connect all nodes with a common signature whose outlines allow a link."""

    def meet(table: pa.Table) -> pa.Table:
        keys, names = _by_signature(table)
        new = np.append(True, (keys[1:] != keys[:-1]) | (names[1:] != names[:-1]))
        keys, names = keys[new], names[new]
        at = runs(keys)
        sizes = np.diff(np.append(at, len(keys)))
        group = np.add.reduceat(mix(names.view(np.uint64)), at).view(np.int64)  # signatures of the same nodes are one group
        chosen = np.zeros(len(at), bool)
        chosen[np.unique(group, return_index=True)[1]] = True
        kept = np.repeat(chosen & (sizes > 1), sizes)
        return pa.table({"group": np.repeat(group, sizes)[kept], "node": names[kept]})

    def compare(table: pa.Table) -> pa.Table:
        group = np.array(table.column("group"))
        order = np.lexsort((np.array(table.column("node")), group))
        names, sizes = np.array(table.column("node"))[order], np.array(table.column("n_shingles"))[order]
        outlines = table.column("outline").take(pa.array(order)).to_pylist()
        at = runs(group[order])
        edges = [
            connect_likely(names[lo:hi], sizes[lo:hi], same_ranges(outlines[lo:hi]), similarity) for lo, hi in zip(at, np.append(at[1:], len(names)))
        ]
        return stars(np.concatenate([a for a, _ in edges]), np.concatenate([b for _, b in edges]))

    members = packed.groupBy("bucket").applyInArrow(returning_memory(meet), "group long, node long").distinct().checkpoint()
    tasks = members.count() // COMPARE_ROWS + 1
    members = members.join(nodes.select("node", "n_shingles", "outline"), "node").withColumn("task", F.pmod("group", F.lit(tasks)))
    return members.groupBy("task").applyInArrow(returning_memory(compare), "src long, dst long")


def _search(texts: DataFrame, places: DataFrame, similarity: Similarity) -> DataFrame:
    """(src, dst) edges that connect the similar nodes which ``places`` (row, tile) puts into the same tile."""
    small = places.count() <= BROADCAST_ROWS
    placed = texts.select("row", "text").join(F.broadcast(places) if small else places, "row")

    sets_type = pa.schema([("tile", pa.string()), ("node", pa.int64()), ("found", pa.binary())])

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[str, int]] = set()  # a repeated row is sent once
        for batch in batches:
            rows: dict[str, list] = {"tile": [], "node": [], "found": []}
            size = 0
            for tile, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = shingles(text)
                if (place := (tile, set_name(found))) not in seen:
                    seen.add(place)
                    for column, value in zip(rows.values(), (*place, found.tobytes())):
                        column.append(value)
                    size += len(found)
                    if size > SEND_SHINGLES:
                        yield pa.RecordBatch.from_pydict(rows, sets_type)
                        return_memory()
                        rows, size = {name: [] for name in rows}, 0
            yield pa.RecordBatch.from_pydict(rows, sets_type)

    def search(table: pa.Table) -> pa.Table:
        nodes = np.array(table.column("node"))
        sets = [np.frombuffer(found.as_buffer(), np.uint64) for found in table.column("found")]
        links = np.array(search_tile(sets, similarity), np.int64).reshape(-1, 2)
        return stars(nodes[links[:, 0]], nodes[links[:, 1]])

    sets = placed.select("tile", "text").mapInArrow(to_sets, "tile string, node long, found binary")
    return sets.groupBy("tile").applyInArrow(returning_memory(search), "src long, dst long")


def _tile(*parts) -> F.Column:
    return F.concat_ws("/", *(F.col(p).cast("string") if isinstance(p, str) else p.cast("string") for p in parts))


def _components(edges: DataFrame) -> DataFrame:
    """(node, component) of all nodes with an edge."""
    return connected_components(edges.select(F.explode(F.array("src", "dst")).alias("node")), edges)


def join_similar(docs: DataFrame, percent: int = 80, tile_docs: int = TILE_DOCS) -> DataFrame:
    """(doc_id, n_shingles, component_id, row) of every document; row is a hash of id and text.

    component_id is the smallest doc_id reachable by links, the document's own
    included.  Null text and text without words has no shingles and links with
    nothing; documents of under five words link only if their words agree.
    Repeated rows link with each other and are all returned.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    similarity = Similarity(percent)
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    classes = size_classes(similarity)
    starts = np.array([c[0] for c in classes])

    def about(text: str | None) -> tuple[int, int | None, bytes, np.ndarray]:
        found = shingles(text)
        if not len(found):
            return 0, None, outline(found), np.zeros(0, np.int64)
        return len(found), set_name(found), outline(found), np.sort(signatures(found, classes, starts))[:FIRST_SIGNATURES].view(np.int64)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"n_shingles": pa.int64(), "node": pa.int64(), "outline": pa.binary(), "smallest": pa.list_(pa.int64())}
        for batch in batches:
            found = zip(*(about(text.as_py()) for text in batch.column(2)))
            columns = [pa.array(column, kind) for column, kind in zip(found, kinds.values())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["row", "doc_id", *kinds])
            return_memory()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    measured = texts.mapInArrow(measure, f"row long, doc_id {id_type}, n_shingles long, node long, outline binary, smallest array<long>").checkpoint()
    n_shingles = measured.agg(F.sum("n_shingles")).first()[0]

    def packed(of: DataFrame, n_shingles: int) -> DataFrame:
        return _packed_signatures(of, similarity, max(1, int(n_shingles or 0) // BUCKET_SHINGLES))

    # Near copies go by the name of their smallest node.
    alike = _components(_first_edges(measured.where("n_shingles > 0").dropDuplicates(["node"])).checkpoint()).where("node != component").checkpoint()
    names = measured.join(alike, "node").select("row", F.col("component").alias("name")).distinct().checkpoint()
    called = texts.join(F.broadcast(names) if names.count() <= BROADCAST_ROWS else names, "row", "left")
    near = _components(_candidate_edges(packed(called, n_shingles)).union(alike.select("node", "component")).checkpoint())
    cuts = F.greatest(F.count("*") / F.lit(tile_docs), F.sum("n_shingles") / F.lit(TILE_SHINGLES))
    # One document of each node brings its text to the search.
    nodes = measured.where("n_shingles > 0").groupBy("node").agg(
        F.min("row").alias("row"), F.min("doc_id").alias("first_id"), F.min("n_shingles").alias("n_shingles"), F.min("outline").alias("outline")
    )
    grouped = near.join(nodes, "node").groupBy("component").agg(cuts.alias("cuts"), F.sum("n_shingles").alias("n_shingles")).checkpoint()
    in_large = grouped.where("cuts > 1").agg(F.sum("n_shingles")).first()[0]
    if in_large:
        large = near.join(grouped.where("cuts > 1"), "component", "left_semi").join(nodes, "node").checkpoint()
        likely = _likely_edges(packed(texts.join(large.select("row"), "row", "left_semi"), in_large), large, similarity)
        near = near.join(grouped.where("cuts <= 1"), "component", "left_semi").select("node", "component")
        near = near.union(_components(likely.checkpoint()).select("node", "component")).checkpoint()
    sizes = near.join(nodes, "node").groupBy("component").agg(F.ceil(cuts).cast("long").alias("tiles"))
    near = near.join(sizes, "component").join(nodes.drop("outline"), "node").withColumn("cut", F.pmod(F.xxhash64("node"), "tiles")).checkpoint()

    # Each tile holds one cut of a group and the group's first cut.
    first = F.when(F.col("cut") == 0, F.sequence(F.lit(0), F.greatest(F.col("tiles") - 1, F.lit(0)))).otherwise(F.array("cut"))
    places = near.select("row", "component", F.explode(first).alias("to")).select("row", _tile("component", "to").alias("tile"))
    links = _search(texts, places, similarity).checkpoint()
    large = near.where("tiles > 1")
    if large.limit(1).count():
        # Whoever is not yet in the largest part of a cut group also meets all its other cuts.
        parts = _components(links.join(large.select(F.col("node").alias("src")), "src", "left_semi")).withColumnRenamed("component", "part")
        parts = large.join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
        most = parts.groupBy("component", "part").count().groupBy("component").agg(F.max_by("part", "count").alias("main"))
        parts = parts.join(most, "component").withColumn("rest", F.col("part") != F.col("main")).checkpoint()
        rest = parts.where("rest").groupBy("component").agg(F.ceil(cuts).cast("long").alias("rests"))
        parts = parts.join(rest, "component").withColumn("own", F.pmod(F.xxhash64("node", F.lit(1)), "rests"))
        every = parts.select("row", "component", F.explode(F.sequence(F.lit(0), F.col("rests") - 1)).alias("r"), F.col("cut").alias("c"))
        asked = parts.where("rest").select("row", "component", F.col("own").alias("r"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("c"))
        places = every.union(asked).distinct().select("row", _tile("component", "r", "c").alias("tile"))
        links = links.union(_search(texts, places, similarity)).checkpoint()

    joined = _components(links).join(near.select("node", "first_id"), "node")
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("linked_id"))
    linked = joined.join(smallest, "component").select("node", "linked_id")
    named = nodes.join(linked, "node", "left").select("node", F.coalesce("linked_id", "first_id").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    return measured.join(named, "node", "left").select("doc_id", "n_shingles", component, "row")


def keep_one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row of each group of similar documents, the one with the smallest doc_id, with all its columns.

    Documents without shingles are in no group and stay; exactly repeated rows count as one.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = join_similar(docs, percent).checkpoint()
    group = F.when(F.col("n_shingles") > 0, F.coalesce(F.col("component_id").cast("string"), F.lit(""))).otherwise(F.col("row").cast("string"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    kept = rows.groupBy((F.col("n_shingles") > 0).alias("in_group"), group.alias("group")).agg(first)
    kept = kept.select(F.col("first.row").alias("__row")).checkpoint()
    chosen = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    chosen = chosen.join(F.broadcast(kept) if kept.count() <= BROADCAST_ROWS else kept, "__row", "left_semi")
    if rows.groupBy("row").count().where("count > 1").limit(1).count():
        chosen = chosen.dropDuplicates(["__row"])
    return chosen.drop("__row")
