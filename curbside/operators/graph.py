"""Connected components of an undirected graph held as an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014).  Each round is a couple of
grouped aggregates and joins over the edge table; the edge table is
checkpointed every round so lineage stays flat, and the loop stops when the
edges form a forest of stars (each component linked to its smallest node).
It raises if that does not happen within ``max_rounds``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.sources.stages import ensure_checkpoint_dir


def _normalise(e: DataFrame) -> DataFrame:
    return (
        e.filter(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = both.join(m, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _normalise(out)


def _small_star(e: DataFrame) -> DataFrame:
    # e is oriented u > v: every node u links to its smaller neighbours v.
    m = e.groupBy("u").agg(F.min("v").alias("m"))
    spokes = e.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = m.select("u", F.col("m").alias("v"))
    return _normalise(spokes.unionByName(centre))


def _is_star_forest(e: DataFrame) -> bool:
    """True when every edge points to a root: no edge's target is another edge's source.

    Edges are oriented u > v, so each star's centre is its smallest node and
    the stars are exactly the connected components.
    """
    centres_with_parent = e.select(F.col("v").alias("u")).distinct().join(e.select("u"), "u", "left_semi")
    return centres_with_parent.limit(1).count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Component of every node: (node, component) with component = smallest node id.

    ``nodes`` has column ``node``; ``edges`` has columns ``src``, ``dst``
    (long ids).  Isolated nodes form their own component.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    e = _normalise(edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))).checkpoint()
    converged = _is_star_forest(e)
    rounds = 0
    while not converged:
        if rounds == max_rounds:
            raise RuntimeError(f"connected components did not converge within {max_rounds} rounds")
        e = _small_star(_large_star(e)).checkpoint()
        rounds += 1
        converged = _is_star_forest(e)
    # Converged edges form stars (u -> smallest id of its component).
    comp = e.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return (
        nodes.select("node")
        .distinct()
        .join(comp, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
