"""Mix sources of documents to target weights with a low-discrepancy schedule.

The mix is a row of slots, each holding one block of equally many words. Golden
ratio points, mapped through the cumulative target shares, say which source fills
each slot, so every stretch of the mix is close to the targets. Each source's
documents are shuffled and laid end to end, as often as repeats are allowed, and
cut into blocks; its n-th slot takes its n-th block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.plans.common import write_and_reload

GOLDEN = 0.6180339887498949
MAX_REPEATS = 3
LARGEST_BLOCK = 4096
#: Small corpora get shorter blocks, so that a schedule has this many slots at least.
LEAST_SLOTS = 1 << 17


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def target_sizes(sizes: Sequence[int], weights: Sequence[float],
                 repeats: int = MAX_REPEATS) -> list[float]:
    """Share the sum of all sizes by weight, no source above ``repeats`` times its size.

    What a full source can't take is shared among the others by weight, again
    and again until none is above its limit.
    """
    targets, full = [0.0] * len(sizes), [s <= 0 for s in sizes]
    while not all(full):
        left = sum(sizes) - sum(repeats * s for s, f in zip(sizes, full) if f)
        weight = sum(w for w, f in zip(weights, full) if not f)
        over = False
        for i, size in enumerate(sizes):
            if not full[i]:
                targets[i] = left * weights[i] / weight
                if targets[i] > repeats * size:
                    targets[i], full[i], over = float(repeats * size), True, True
        if not over:
            break
    return targets


def with_running_total(df: DataFrame, group: str, order: str, bucket: Column, value: str,
                       ties: Sequence[str] = ()) -> DataFrame:
    """Add ``before``: the sum of ``value`` over earlier rows of the group.

    ``bucket`` must rise with ``order``. Sums of whole buckets come first, so no
    window holds more than one bucket's rows, however large the group.
    """
    df = df.withColumn("bucket", bucket)
    earlier = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = (df.groupBy(group, "bucket").agg(F.sum(value).alias("total"))
            .select(group, "bucket", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base")))
    inside = (Window.partitionBy(group, "bucket").orderBy(order, *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (df.join(sums, [group, "bucket"])
            .withColumn("before", F.col("base") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("bucket", "base"))


def schedule(spark: SparkSession, targets: Sequence[float], block: int) -> DataFrame:
    """One row per slot of the mix: ``slot``, the index of its source and the number of its block."""
    total = sum(targets)
    if not total:
        return spark.createDataFrame([], "slot long, source_no int, block long")
    edges, reached = [], 0.0
    for target in targets:
        reached += target / total
        edges.append(reached)
    last = max(i for i, target in enumerate(targets) if target)
    point = F.col("id") * F.lit(GOLDEN) + F.lit(0.5)
    slots = (spark.range(-int(-total // block))
             .withColumn("point", point - F.floor(point))
             .withColumn("source_no", F.least(F.lit(last), F.size(F.filter(
                 F.lit(edges), lambda edge: edge <= F.col("point")))))
             .select(F.col("id").alias("slot"), "source_no", F.lit(1).alias("one")))
    ranked = with_running_total(slots, "source_no", "slot", F.floor(F.col("slot") / 4096), "one")
    return ranked.select("slot", "source_no", F.col("before").alias("block"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3),
                  repeats: int = MAX_REPEATS, block: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``docs`` (doc_id, source, text) in which sources share all words by weight.

    Sources in code point order, null last, get the weights in turn. Returns two
    tables. The first has one row per document row: ``doc_id``, ``size`` in words,
    ``source_size`` and ``target`` of its source. The second is the mix: ``slot``,
    ``doc_id``, ``repeat`` (0 for the first reading), ``start`` and ``words``, the
    stretch of the document that the slot takes. A slot takes ``block`` words; by default
    the mix has about LEAST_SLOTS slots, of LARGEST_BLOCK words at most, so that small
    corpora mix as evenly as large ones. Texts that are null or have no
    word are in the first table only. Reruns agree. One row per source goes through the driver,
    as its weight does.
    """
    spark = docs.sparkSession
    sized = write_and_reload(spark, docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    sources = sorted(((r["source"], r["n"]) for r in sized.groupBy("source").agg(
        F.sum("size").alias("n")).collect()), key=lambda s: (s[0] is None, s[0] or ""))
    sizes = [n for _, n in sources]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(sources))], repeats)
    block = block or max(1, min(LARGEST_BLOCK, sum(sizes) // LEAST_SLOTS))
    facts = spark.createDataFrame(
        [(s, i, n, t) for i, ((s, n), t) in enumerate(zip(sources, targets))],
        "name string, source_no int, source_size long, target double")
    known = (sized.join(F.broadcast(facts), F.col("source").eqNullSafe(F.col("name")))
             .drop("source", "name"))
    shuffled = known.where("size > 0").withColumn("draw", F.xxhash64(F.lit(11), "doc_id"))
    laid = with_running_total(shuffled, "source_no", "draw",
                              F.shiftright("draw", 52), "size", ["doc_id", "size"])
    first = F.col("repeat") * F.col("source_size") + F.col("before")
    pieces = (laid.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
              .withColumn("first", first)
              .withColumn("block", F.explode(F.sequence(
                  F.floor(F.col("first") / block),
                  F.floor((F.col("first") + F.col("size") - 1) / block)))))
    start = F.greatest(F.lit(0), F.col("block") * block - F.col("first"))
    end = F.least(F.col("size"), (F.col("block") + 1) * block - F.col("first"))
    mix = (pieces.join(schedule(spark, targets, block), ["source_no", "block"])
           .select("slot", "doc_id", "repeat", start.alias("start"), (end - start).alias("words")))
    return known.select("doc_id", "size", "source_size", "target"), mix


def taken_words(known: DataFrame, mix: DataFrame) -> DataFrame:
    """The first table of a mix with ``taken``, the words taken of each row, repeats counted.

    Rows that share a doc_id share what the mix takes of it by their size.
    """
    taken = mix.groupBy("doc_id").agg(F.sum("words").alias("words"))
    sizes = known.groupBy("doc_id").agg(F.sum("size").alias("all_size"))
    return (known.join(taken.join(sizes, "doc_id"), "doc_id", "left")
            .select(*known.columns,
                    F.coalesce(F.expr("words * size div all_size"), F.lit(0)).alias("taken")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of each document, with its size and its source's size and target."""
    return taken_words(*mix_documents(spark.read.parquet(f"{data_dir}/documents.parquet")))


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix: each as often as the mix takes its words, to the nearest whole.

    Columns are those of the input. Documents without words are not in the mix.
    """
    copies = (taken_words(*mix_documents(docs)).where("size > 0")
              .groupBy(F.col("doc_id").alias("mixed_id"))
              .agg(F.floor(F.sum("taken") / F.sum("size") + 0.5).cast("int").alias("copies"))
              .where("copies > 0"))
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns])
    return (docs.join(copies, docs["doc_id"] == copies["mixed_id"])
            .select(F.explode(F.array_repeat(row, copies["copies"])).alias("row")).select("row.*"))
