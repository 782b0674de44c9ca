"""Group documents whose five-word shingles overlap, by a chosen-path similarity join.

Shingle sets are embedded as rows of minhash values. In each of several runs the
sets split by the value at a sampled place, and large buckets split again by
further places, so similar sets stay together on a common path while others part.
Small buckets are compared by brute force. Runs repeat until two sets at the
threshold meet with the target probability. What meets is then verified exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.components import linked_components, local_components
from gaugeflow.llm.tokens import hash_words, mix, text_slices, windows
from gaugeflow.plans.common import write_and_reload

WIDTH = 5
THRESHOLD = 0.8
#: Share of the pairs at the threshold that meet in some run, if runs were independent. They share the
#: minhash values of a set, which makes it 0.9988; pairs above the threshold meet more often.
RECALL = 0.9999
N_HASHES = 64
FIRST_DEPTH, LAST_DEPTH = 2, 4
SMALL_BUCKET = 256
BLOCK = 1024
#: Sets at the threshold agree in fewer minhash values than this once in millions of pairs.
LEAST_AGREEMENT = 0.55


def shingle_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows, their sorted distinct shingle hashes end to end, and the offsets of each row's.

    A text of fewer words than a shingle has one shingle of all its words.
    """
    for rows, data, at in text_slices(batches):
        words = hash_words(data, at)
        owners = words.owners()
        keys = windows(words.hashes, range(WIDTH))
        whole = owners[:len(keys)] == owners[WIDTH - 1:] if len(keys) else np.zeros(0, bool)
        short = np.flatnonzero((np.diff(words.offsets) > 0) & (np.diff(words.offsets) < WIDTH))
        whole_text = [(words.hashes[a:b] * np.arange(1, 2 * (b - a), 2, dtype=np.uint64)).sum()
                      for a, b in zip(words.offsets[short], words.offsets[short + 1])]
        owners = np.concatenate([owners[:len(keys)][whole], short])
        keys = np.concatenate([keys[whole], mix(np.array(whole_text, np.uint64))])
        order = np.lexsort((keys, owners))
        owners, keys = owners[order], keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
        owners, keys = owners[new], keys[new]
        yield rows, keys, np.searchsorted(owners, np.arange(rows.num_rows + 1))


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    odd = np.random.default_rng(5).integers(1, 2**62, (N_HASHES, 2)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    for rows, keys, at in shingle_sets(batches):
        full = np.flatnonzero(np.diff(at))
        values = np.zeros((rows.num_rows, N_HASHES), np.uint32)
        totals = np.zeros((2, rows.num_rows), np.uint64)
        if len(full):
            for k in range(N_HASHES):
                values[full, k] = np.minimum.reduceat(
                    ((keys * odd[k, 0] + odd[k, 1]) >> np.uint64(32)).astype(np.uint32), at[full])
            totals[0, full] = np.add.reduceat(mix(keys), at[full])
            totals[1, full] = np.add.reduceat(mix(keys + np.uint64(1)), at[full])
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(np.diff(at), pa.int64()),
             pa.array(totals[0].view(np.int64)), pa.array(totals[1].view(np.int64)),
             pa.array([v.tobytes() for v in values], pa.binary())],
            ["doc_id", "n", "key1", "key2", "signature"])


def n_runs(threshold: float, depth: int, recall: float) -> int:
    """Runs after which two sets at the threshold shared a bucket with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**depth))


def _paths(batches: Iterable[pa.RecordBatch], depth: int, runs: int) -> Iterator[pa.RecordBatch]:
    """One row for each set and run (all runs, or the row's own) with the bucket at ``depth``."""
    draw = np.random.default_rng(9)
    places = np.array([draw.permutation(N_HASHES)[:LAST_DEPTH] for _ in range(runs)])
    for batch in batches:
        for rows in (batch.slice(i, 4096) for i in range(0, batch.num_rows, 4096)):
            values = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint32).reshape(-1, N_HASHES)
            own = "run" in rows.schema.names
            run = rows.column("run").to_numpy() if own else np.tile(np.arange(runs), len(values))
            row = np.arange(len(values)) if own else np.repeat(np.arange(len(values)), runs)
            bucket = run.astype(np.uint64) + np.uint64(1)
            for step in range(depth):
                bucket = mix(bucket + values[row, places[run, step]])
            yield pa.RecordBatch.from_arrays(
                [rows.column("id").take(pa.array(row)), pa.array(run, pa.int32()), pa.array(bucket.view(np.int64))],
                ["id", "run", "bucket"])


def _whole_buckets(batches: Iterable[pa.RecordBatch], least_rows: int = 20_000) -> Iterator[pa.Table]:
    """Join batches sorted by bucket into tables that end where a bucket ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        table = pa.Table.from_batches(held)
        buckets = table.column("bucket").to_numpy()
        cut = int(np.searchsorted(buckets, buckets[-1])) if len(buckets) else 0
        if cut >= least_rows:
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _compare_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the sets of each bucket whose signatures agree, each to the first it is connected with."""
    for table in _whole_buckets(batches):
        ids, buckets = table.column("id").to_numpy(), table.column("bucket").to_numpy()
        values = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint32).reshape(-1, N_HASHES)
        left, right, step, rows = [], [], 1, np.arange(len(ids) - 1)
        while len(rows := rows[(rows + step < len(ids))]):
            rows = rows[buckets[rows] == buckets[rows + step]]
            for part in np.array_split(rows, len(rows) // 50_000 + 1):
                near = part[(values[part] == values[part + step]).mean(axis=1) >= LEAST_AGREEMENT]
                left.append(near)
                right.append(near + step)
            step += 1
        root = local_components(len(ids), np.concatenate(left or [rows]), np.concatenate(right or [rows]))
        linked = np.flatnonzero(root != np.arange(len(ids)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])


def candidate_links(sets: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """Links (a, b) that connect all sets (id, signature) which the chosen paths bring together.

    Buckets still large at the last depth hold sets that are nearly all alike;
    they are linked whole and left to the exact comparison.
    """
    spark = sets.sparkSession
    runs = n_runs(threshold, LAST_DEPTH, recall)
    found, split = [], sets
    for depth in range(FIRST_DEPTH, LAST_DEPTH + 1):
        paths = write_and_reload(spark, split.mapInArrow(
            lambda b, depth=depth: _paths(b, depth, runs), "id long, run int, bucket long"), "paths")
        sizes = (paths.groupBy("bucket").agg(F.count("*").alias("size"), F.min("id").alias("first"))
                 .where("size > 1"))
        met = write_and_reload(spark, paths.join(sizes, "bucket"), "buckets")
        small = (met.where(F.col("size") <= SMALL_BUCKET).join(sets, "id")
                 .select("id", "bucket", "signature"))
        found.append(small.repartition("bucket").sortWithinPartitions("bucket", "id")
                     .mapInArrow(_compare_buckets, "a long, b long"))
        large = met.where(F.col("size") > SMALL_BUCKET)
        if depth == LAST_DEPTH:
            found.append(large.select(F.col("id").alias("a"), F.col("first").alias("b")))
        elif large.isEmpty():
            break
        split = large.select("id", "run").join(sets, "id")
    links = found[0]
    for part in found[1:]:
        links = links.unionByName(part)
    return links


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, keys, at in shingle_sets(batches):
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array([keys[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())],
            ["id", "shingles"])


def _verify(threshold: float):
    def compare(group: pa.Table) -> pa.Table:
        """Links between the sets of one block, or of two blocks, of a candidate group."""
        ids, copies = group.column("id").to_numpy(), group.column("copies").to_numpy()
        own, first, second = (group.column(c).to_numpy() for c in ("block", "first", "second"))
        sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        shared = count > 1
        number = np.cumsum(shared) - 1
        row, token = row[shared[token]], number[token[shared[token]]]
        order = np.argsort(token, kind="stable")
        row, token = row[order], token[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(shared.sum()), 2048):
            low, high = np.searchsorted(token, (start, start + 2048))
            held = np.zeros((len(sets), 2048), np.float32)
            held[row[low:high], token[low:high] - start] = 1
            common += held @ held.T
        near = common >= threshold * (sizes[:, None] + sizes - common) - 1e-3
        np.fill_diagonal(near, False)
        if first[0] != second[0]:
            near &= own[:, None] != own
        left, right = np.nonzero(near)
        root = local_components(len(ids), left, right)
        return pa.table({"id": ids, "root": ids[root], "links": (near @ copies.astype(np.float64)).astype(np.int64)})
    return compare


def verified_links(docs: DataFrame, groups: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Number of linked documents of each set, and a set it is connected with: id, root, links.

    ``groups`` has id, root (its candidate group) and copies. Groups are cut
    into blocks, and each pair of blocks is compared in its own task, so no
    group need fit in one; a set in several blocks' results has several rows.
    """
    sizes = groups.groupBy("root").agg(F.count("*").alias("size"))
    blocks = (groups.join(sizes, "root")
              .withColumn("n_blocks", F.ceil(F.col("size") / BLOCK))
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("n_blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
              .select("id", "copies", F.col("root").alias("group"), "block",
                      F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")))
    members = docs.join(groups.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    sets = members.select("doc_id", "text").mapInArrow(_sets, "id long, shingles binary")
    return (blocks.join(sets, "id").groupBy("group", "first", "second")
            .applyInArrow(_verify(threshold), "id long, root long, links long"))


def group_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD,
                          recall: float = RECALL) -> DataFrame:
    """Class and number of links of each row of ``docs`` (doc_id, text), doc_id unique.

    Two documents are linked if the Jaccard similarity of their sets of five-word
    shingles is at least ``threshold``. ``class_id`` is the smallest doc_id that
    links lead to, ``n_links`` the number of other documents linked directly.
    A null text or one without words is linked with nothing; texts of one to four
    words are linked if equal word for word. Documents with equal sets are
    compared once and counted by their number.
    """
    spark = docs.sparkSession
    prints = write_and_reload(spark, docs.select("doc_id", "text").mapInArrow(
        _signatures, "doc_id long, n long, key1 long, key2 long, signature binary"), "signatures")
    keys = ["n", "key1", "key2"]
    texts = write_and_reload(spark, prints.where("n > 0").groupBy(*keys, "signature").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies")), "distinct-texts")
    groups = linked_components(candidate_links(texts.select("id", "signature"), threshold, recall))
    groups = write_and_reload(spark, groups.withColumnRenamed("node", "id").join(
        texts.select("id", "copies"), "id"), "candidate-groups")
    verified = write_and_reload(spark, verified_links(docs, groups, threshold), "verified-links")
    roots = linked_components(verified.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = (texts.select(*keys, "id", "copies")
               .join(verified.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
               .join(roots.withColumnRenamed("node", "id"), "id", "left")
               .select(*keys, F.coalesce("root", "id").alias("class_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (prints.join(classes, keys, "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return group_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
