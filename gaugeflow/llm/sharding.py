"""Spread documents over shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size, and the shards take turns claiming their next free slot. A row's key hashes
to a slot, so placement is one lookup. Shards differ by one slot at most, and
adding or removing a shard moves few rows besides its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

TABLE_SIZE = 65537
N_SHARDS = 256


def shard_names(n: int) -> list[str]:
    return [f"shard-{i:05d}" for i in range(n)]


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> np.ndarray:
    """Index of the owning shard of each slot; ``size`` is prime and not below the number of shards."""
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("shard names must be distinct, at least one and at most one per slot")
    if size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be prime")
    seeds = [hashlib.blake2b(name.encode(), digest_size=16).digest() for name in shards]
    place = [int.from_bytes(s[:8], "big") % size for s in seeds]
    step = [int.from_bytes(s[8:], "big") % (size - 1) + 1 for s in seeds]
    owner, free = np.full(size, -1), size
    while free:
        for i in range(len(shards)):
            while owner[place[i]] >= 0:
                place[i] = (place[i] + step[i]) % size
            owner[place[i]] = i
            free -= 1
            if not free:
                break
    return owner


def assign_shards(df: DataFrame, keys: Sequence[str], shards: Sequence[str],
                  size: int = TABLE_SIZE, column: str = "shard") -> DataFrame:
    """Add the name of each row's shard, chosen by the hash of its key columns.

    Rows with equal keys share a shard. A row whose keys are all null is placed
    by its other columns, so such rows spread too. A column of the input that
    is already called ``column`` is replaced. The broadcast lookup table has
    ``size`` rows whatever the input.
    """
    spark = df.sparkSession
    slot = "slot"
    while slot in df.columns or slot == column:
        slot = f"_{slot}"
    names = np.array(shards, object)[lookup_table(shards, size)]
    table = spark.createDataFrame([(i, str(name)) for i, name in enumerate(names)],
                                  f"`{slot}` long, `{column}` string")
    hashable = [F.col(f"`{f.name}`") for f in df.schema if not isinstance(f.dataType, MapType)]
    own = [F.col(f"`{k}`") for k in keys]
    value = F.when(F.coalesce(*[k.cast("string") for k in own]).isNull(),
                   F.xxhash64(*hashable)).otherwise(F.xxhash64(*own))
    kept = [F.col(f"`{c}`") for c in df.columns if c != column]
    placed = df.select(*kept, F.pmod(value, F.lit(size)).alias(slot))
    return placed.join(F.broadcast(table), slot).drop(slot)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the name of the shard that each belongs to."""
    return assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), ["doc_id"],
                         shard_names(N_SHARDS))
