"""Seeded sampling without replacement that ignores partitioning and row order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Sample size up to which the chosen digests are broadcast.
BROADCAST_ROWS = 100_000


def seeded_sample(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """min(n, rows) rows, each equally likely, chosen by the seed alone.

    Only a 128-bit digest of each row is shuffled and ranked by a seeded hash;
    the chosen rows are then fetched whole.  Identical rows are told apart by
    their occurrence number, so repeats remain distinct points.
    ``orderBy(...).limit(n)`` runs as a per-task top-n followed by one merge of
    at most n digests per task.
    """
    # Hashes skip nulls, so which columns are null is part of the content.
    content = [*df.columns, *(F.col(c).isNull() for c in df.columns)]
    digest = ["_a", "_b"]
    rows = df.withColumns({"_a": F.xxhash64(*content), "_b": F.xxhash64(F.lit(1), *content)})
    copies = rows.groupBy(*digest).agg(F.count(F.lit(1)).cast("int").alias("_m"))
    each = copies.select(*digest, F.explode(F.sequence(F.lit(1), "_m")).alias("_k"))
    ranked = each.withColumn("_h", F.xxhash64(*digest, "_k", F.lit(seed))).orderBy("_h", *digest, "_k").limit(n)
    chosen = ranked.groupBy(*digest).agg(F.count(F.lit(1)).cast("int").alias("_times"))
    found = rows.join(F.broadcast(chosen) if n <= BROADCAST_ROWS else chosen, digest)
    found = found.groupBy(*digest, "_times").agg(F.first(F.struct(*df.columns)).alias("_row"))
    return found.select("_row", F.explode(F.sequence(F.lit(1), "_times"))).select("_row.*")
