"""Choosing rows to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str = "doc_id", folds: int = 5) -> Column:
    """Fold of a row, 0 to ``folds`` - 1, by the checksum of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def bounded_sample(df: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """At most ``most`` rows, the same each time, spread evenly over all keys; key must be unique.

    Only keys pass through the ordering, never the other columns.
    """
    chosen = (df.select(F.col(key).alias("chosen")).orderBy(F.xxhash64(F.lit(3), "chosen"), "chosen")
              .limit(most))
    return df.join(F.broadcast(chosen), df[key] == F.col("chosen"), "left_semi")
