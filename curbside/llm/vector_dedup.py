"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector passes it if their inner product reaches a
threshold, so each filter holds the vectors of one cap of the sphere.  The
directions form a random product code: after a random rotation a vector is cut
in two halves, each half has its own small code book, and every pair of code
words is a filter.  List decoding finds all filters a vector passes from two
short lists of inner products, never from the whole product.

Vectors that share a filter are compared exactly.  A link found in several
filters counts in the first one only, and no pair leaves its filter: links go
out as counts and as one edge per vector.  Filters with very many vectors are
compared in tiles by different tasks, and equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.operators.graph import connected_components
from curbside.sources.stages import ensure_checkpoint_dir

#: Vectors from which the filters' threshold is set.
SAMPLE_ROWS = 2000
#: Filters a vector passes on average, and at least (its best ones).
MEAN_FILTERS, LEAST_FILTERS = 16, 8
TILE_VECTORS = 2048


class CapFilters:
    """Product code of filter directions with list decoding."""

    def __init__(self, sample: np.ndarray, vectors: int, seed: int = 11):
        """``sample`` holds unit vectors; ``vectors`` is the table's size, which sets the number of filters."""
        rng = np.random.default_rng(seed)
        dims = sample.shape[1]
        self.rotation = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
        self.words = int(np.clip(np.sqrt(vectors / 10), 8, 4096))
        self.cut = (dims + 1) // 2
        self.books = []
        for size in (self.cut, dims - self.cut):
            book = rng.standard_normal((self.words, size))
            self.books.append(book / np.maximum(np.linalg.norm(book, axis=1, keepdims=True), 1e-12))
        self.threshold = -np.inf
        scores = np.concatenate([np.partition((a[:, None] + b).ravel(), -8 * MEAN_FILTERS)[-8 * MEAN_FILTERS :]
                                 if self.words**2 > 8 * MEAN_FILTERS else (a[:, None] + b).ravel()
                                 for a, b in self._products(sample)])
        wanted = min(MEAN_FILTERS * len(sample), len(scores))
        self.threshold = float(np.partition(scores, -wanted)[-wanted])

    def _products(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        turned = vectors @ self.rotation
        return zip(turned[:, : self.cut] @ self.books[0].T, turned[:, self.cut :] @ self.books[1].T)

    def decode(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Sorted numbers of the filters that each vector passes."""
        out = []
        for left, right in self._products(vectors):
            rows = np.flatnonzero(left >= self.threshold - right.max())
            i, j = np.nonzero(left[rows, None] + right >= self.threshold)
            if len(i) < LEAST_FILTERS:
                best = min(LEAST_FILTERS, self.words)
                rows, columns = np.argsort(-left)[:best], np.argsort(-right)[:best]
                sums = (left[rows, None] + right[columns]).ravel()
                top = np.argsort(-sums)[:best]
                i, j = top // best, columns[top % best]
            out.append(np.sort(rows[i] * self.words + j))
        return out


def _unit_vectors(column: pa.Array) -> list[bytes | None]:
    """Each vector scaled to length one in double precision; None for those that can't be compared."""
    out = []
    for row in column:
        values = row.values.to_numpy(zero_copy_only=False).astype(float) if row.is_valid else np.zeros(0)
        largest = np.abs(values).max(initial=0.0)
        if not np.isfinite(largest) or largest == 0:  # the largest is NaN if any value is
            out.append(None)
            continue
        values = values / largest
        out.append((values / np.sqrt(values @ values)).tobytes())
    return out


def compare(table: pa.Table, cosine: float) -> pa.Table:
    """Links within one tile of one filter: (node, links, head)."""
    number, side = table.column("filter")[0].as_py(), np.array(table.column("side"))
    nodes, times = np.array(table.column("node")), np.array(table.column("times"))
    vectors = np.stack([np.frombuffer(v) for v in table.column("unit").to_pylist()])
    near = vectors @ vectors.T >= cosine
    np.fill_diagonal(near, False)
    if side.any():  # a tile of two parts compares across them only
        near &= side[:, None] != side
    involved = np.flatnonzero(near.any(1))
    if not len(involved):
        return pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "head": pa.array([], pa.int64())})
    near, nodes, times = near[np.ix_(involved, involved)], nodes[involved], times[involved]
    lists = [np.frombuffer(f, np.int64) for f in table.column("filters").take(pa.array(involved)).to_pylist()]
    owner = np.repeat(np.arange(len(lists)), [len(f) for f in lists])
    earlier = np.concatenate(lists)
    owner, earlier = owner[earlier < number], earlier[earlier < number]
    passed = np.zeros((len(lists), len(np.unique(earlier))), np.float32)
    passed[owner, np.unique(earlier, return_inverse=True)[1]] = 1
    links = (near & (passed @ passed.T < 0.5)) @ times
    heads = nodes.copy()
    while True:
        lower = np.minimum(heads, np.where(near, heads, np.iinfo(np.int64).max).min(1))
        if (lower == heads).all():
            return pa.table({"node": nodes, "links": links.astype(np.int64), "head": heads})
        heads = lower


def link_vectors(vectors: DataFrame, cosine: float = 0.95, tile_vectors: int = TILE_VECTORS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every vector.

    ``n_links`` counts the other vectors found at this cosine or above,
    ``component_id`` is the smallest vec_id reachable by links, and ``kept`` marks
    that vector itself.  Vectors that are null, zero, or hold null or non-finite
    values link with nothing; so do vectors of different lengths with each other.
    Filters find nearly all links (recall is measured in the tests); equal vectors
    are always linked.  vec_id must be a whole number.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_unit_vectors(batch.column(1)), pa.binary())], ["vec_id", "unit"])

    units = vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(scale, "vec_id long, unit binary").checkpoint()
    distinct = units.where("unit IS NOT NULL").groupBy("unit").agg(F.min("vec_id").alias("node"), F.count("*").alias("times"))
    distinct = distinct.withColumn("size", F.octet_length("unit")).checkpoint()
    sizes = {r["size"]: r["count"] for r in distinct.groupBy("size").count().collect()}
    codes = {}
    for size, count in sizes.items():  # one for each length of vector in the table
        sample = distinct.where(F.col("size") == size).limit(SAMPLE_ROWS).select("unit").collect()
        codes[size] = CapFilters(np.stack([np.frombuffer(r["unit"]) for r in sample]), count)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = [codes[len(u)].decode(np.frombuffer(u)[None])[0].astype(np.int64).tobytes() for u in batch.column(2).to_pylist()]
            each = [np.frombuffer(p, np.int64) for p in passed]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(passed, pa.binary()), pa.array(each, pa.list_(pa.int64()))],
                ["node", "times", "unit", "size", "filters", "filter"],
            )

    passed = distinct.select("node", "times", "unit", "size").mapInArrow(
        decode, "node long, times long, unit binary, size int, filters binary, filter array<bigint>"
    )
    spread = passed.withColumn("filter", F.explode("filter"))
    full = spread.groupBy("size", "filter").agg(F.ceil(F.count("*") / F.lit(tile_vectors)).cast("int").alias("tiles"))
    full = full.where("tiles > 1").checkpoint()
    if full.limit(1).count():
        spread = spread.join(full, ["size", "filter"], "left")
    else:
        spread = spread.withColumn("tiles", F.lit(None).cast("int"))
    own = F.pmod(F.hash("node"), F.coalesce("tiles", F.lit(1)))
    other = F.explode(F.sequence(F.lit(0), F.coalesce("tiles", F.lit(1)) - 1))
    tiled = spread.withColumn("own", own).withColumn("other", other).select(
        "node", "times", "unit", "filters", "size", "filter", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        F.when(F.col("other") == F.col("own"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"),
    )
    found = tiled.groupBy("size", "filter", "low", "high").applyInArrow(
        lambda table: compare(table, cosine), "node long, links long, head long"
    )
    found = found.groupBy("node", "head").agg(F.sum("links").alias("links")).checkpoint()
    edges = found.where("node != head").select(F.col("node").alias("src"), F.col("head").alias("dst"))
    components = connected_components(distinct.select("node"), edges)
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    answers = distinct.join(components, "node").join(links, "node", "left").select(
        "unit", "component", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("links")
    )
    return units.join(answers, "unit", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
