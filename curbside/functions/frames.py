"""Small DataFrame helpers used across operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (table maxima, totals) to every row.

    ``scalars`` must be a global aggregate, hence exactly one row; it is
    broadcast and matched on a constant key, so the plan is a hash join
    against a single row, never a pairing of two large tables.
    """
    key = "__scalar_key"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(scalars.withColumn(key, F.lit(1))), key).drop(key)
