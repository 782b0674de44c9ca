"""Compress vectors to short codes: one byte for each of their parts.

Each part position has a codebook, learned by alternating assignment and averaging in
whole numbers, so results are exact whatever the order of rows. The distances of every
part to a few fixed pivots are computed once. In each round the distances between
pivots and codebook entries then bound every part's distance to every entry from below:
entries are tried in the order of their bounds, and most need no exact evaluation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.plans.common import write_and_reload

PARTS, ENTRIES, ROUNDS, PIVOTS = 16, 64, 2, 5
#: Components are multiplied by this and rounded down.
SCALE = 256
BLOCK_ROWS = 8192
CODE_SCHEMA = "vec_id long, label int, code string, error long"


def kept_vectors(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """Rows whose vector has only finite components, as vec_id, label and whole numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return (vectors.where(finite & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0))
            .select("vec_id", "label", whole.alias("vector")))


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between vectors on the last axis, exact."""
    return np.square(a - b).sum(axis=-1)


def first_codebooks(kept: DataFrame, entries: int, parts: int) -> np.ndarray:
    """Parts of the vectors with the smallest ids: [part, entry, component]. Rows that repeat count each."""
    rows = kept.select("vec_id", "vector").orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    if len({len(r["vector"]) for r in rows}) > 1:
        raise ValueError("vectors have different lengths")
    width = len(rows[0]["vector"]) // parts if rows else 0
    table = np.array([r["vector"] for r in rows], np.int64).reshape(len(rows), parts, width)
    return np.ascontiguousarray(table.transpose(1, 0, 2))


def far_pivots(codebook: np.ndarray, n: int) -> np.ndarray:
    """``n`` entries of one part's codebook that lie far from each other."""
    chosen = [int(squared(codebook, codebook[:1]).argmax())]
    while len(chosen) < min(n, len(codebook)):
        chosen.append(int(np.min([squared(codebook, codebook[c]) for c in chosen], axis=0).argmax()))
    return codebook[chosen]


def nearest_entries(x: np.ndarray, to_pivots: np.ndarray, codebook: np.ndarray,
                    pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest entry of each row of ``x``, ties to the lower index, its squared distance, and the number of distances computed.

    By the triangle inequality an entry is at least as far from a part as their
    distances to any pivot differ. Entries come in the order of this bound, until it
    exceeds the best distance found.
    """
    from_pivots = np.sqrt(squared(pivots[:, None], codebook[None]))
    known = np.sqrt(to_pivots)
    bound = np.zeros((len(x), len(codebook)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(known[:, p, None] - from_pivots[p]), out=bound)
    # A little lower, so that rounding never drops an entry that ties.
    bound = np.square(bound) * (1 - 1e-9) - 1e-6
    order = np.argsort(bound, axis=1, kind="stable")
    best = np.full(len(x), np.iinfo(np.int64).max)
    entry = np.full(len(x), len(codebook))
    rows, computed = np.arange(len(x)), 0
    for step in range(len(codebook)):
        tried = order[rows, step]
        open_ = bound[rows, tried] <= best[rows]
        rows, tried = rows[open_], tried[open_]
        if not len(rows):
            break
        distance = squared(x[rows], codebook[tried])
        computed += len(rows)
        better = (distance < best[rows]) | (distance == best[rows]) & (tried < entry[rows])
        best[rows[better]], entry[rows[better]] = distance[better], tried[better]
    return entry, best, computed


def _blocks(batches: Iterable[pa.RecordBatch], parts: int, names: tuple[str, ...]) -> Iterator[tuple]:
    """Blocks of rows with each named list column as an array [row, part, value]."""
    for batch in batches:
        for rows in (batch.slice(i, BLOCK_ROWS) for i in range(0, batch.num_rows, BLOCK_ROWS)):
            yield rows, *(rows.column(c).flatten().to_numpy().reshape(rows.num_rows, parts, -1) for c in names)


def _measure(batches: Iterable[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Add the squared distance of each part to each pivot of its position."""
    for rows, x in _blocks(batches, len(pivots), ("vector",)):
        distances = squared(x[:, :, None], pivots[None])
        flat = pa.array(distances.reshape(-1), pa.int64())
        ends = np.arange(rows.num_rows + 1, dtype=np.int32) * (distances.shape[1] * distances.shape[2])
        yield rows.append_column("to_pivots", pa.ListArray.from_arrays(pa.array(ends), flat))


def _sum_parts(batches: Iterable[pa.RecordBatch], codebooks: np.ndarray, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums and number of the parts assigned to each entry, over one task's rows."""
    sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
    for _, x, to_pivots in _blocks(batches, len(codebooks), ("vector", "to_pivots")):
        for k, codebook in enumerate(codebooks):
            entry, _, _ = nearest_entries(x[:, k], to_pivots[:, k], codebook, pivots[k])
            np.add.at(sums[k], entry, x[:, k])
            counts[k] += np.bincount(entry, minlength=len(codebook))
    part, entry = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
         pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "total"])


def improved_codebooks(measured: DataFrame, codebooks: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of the parts nearest to it, rounded down; unused entries stay."""
    sums = measured.select("vector", "to_pivots").mapInArrow(
        lambda batches: _sum_parts(batches, codebooks, pivots), "part int, entry int, n long, total array<long>")
    width = codebooks.shape[2]
    # One row per entry, however many tasks and vectors there are.
    rows = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[i]) for i in range(width)]).collect()
    better = codebooks.copy()
    for part, entry, n, *total in rows:
        better[part, entry] = [value // n for value in total]
    return better


def _encode(batches: Iterable[pa.RecordBatch], codebooks: np.ndarray, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for rows, x, to_pivots in _blocks(batches, len(codebooks), ("vector", "to_pivots")):
        codes, error = np.zeros((rows.num_rows, len(codebooks)), np.uint8), np.zeros(rows.num_rows, np.int64)
        for k, codebook in enumerate(codebooks):
            entry, distance, _ = nearest_entries(x[:, k], to_pivots[:, k], codebook, pivots[k])
            codes[:, k] = entry
            error += distance
        yield pa.RecordBatch.from_arrays(
            [rows.column("vec_id"), rows.column("label"), pa.array([c.tobytes().hex() for c in codes], pa.string()),
             pa.array(error)], ["vec_id", "label", "code", "error"])


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     n_pivots: int = PIVOTS) -> tuple[DataFrame, np.ndarray]:
    """Codes of the rows of ``vectors`` (vec_id, embedding, label), and the codebooks [part, entry, component].

    Codes have two hex digits for each part; ``error`` is the squared distance between
    the vector and what its code stands for. Rows are dropped whose vector is null or
    empty, holds null or non-finite components, or can't be cut into ``parts`` equal
    parts; repeated rows are kept. With no row left, both results are empty. All other
    vectors must have one length. ``entries`` is at most 256.
    """
    if entries > 256:
        raise ValueError("a code has room for 256 entries")
    kept = kept_vectors(vectors, parts)
    codebooks = first_codebooks(kept, entries, parts)
    if not codebooks.size:
        return vectors.sparkSession.createDataFrame([], CODE_SCHEMA), codebooks
    pivots = np.stack([far_pivots(codebook, n_pivots) for codebook in codebooks])
    measured = write_and_reload(vectors.sparkSession, kept.mapInArrow(
        lambda batches: _measure(batches, pivots), "vec_id long, label int, vector array<long>, to_pivots array<long>"),
        "vector-parts")
    for _ in range(rounds):
        codebooks = improved_codebooks(measured, codebooks, pivots)
    return measured.mapInArrow(lambda batches: _encode(batches, codebooks, pivots), CODE_SCHEMA), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every usable vector, with the error summed over its label."""
    codes, codebooks = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    codes = write_and_reload(spark, codes, "vector-codes")
    # Written, so that Spark plans the join from its size.
    totals = write_and_reload(spark, codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")),
                              "label-errors")
    return (codes.join(totals, F.col("label").eqNullSafe(F.col("same")), "left")
            .select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")))
