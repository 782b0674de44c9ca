"""Connected components, inside one task and over a whole table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.plans.common import write_and_reload


def local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the smallest node that links lead to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def linked_components(links: DataFrame) -> DataFrame:
    """Smallest node of the component of every linked node: ``node``, ``root``.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and loops don't
    matter. Each round hangs every node's neighbours on its smallest neighbour
    and writes the links, until all hang on the root of their component. No node
    gathers its neighbours in one place.
    """
    spark = links.sparkSession
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state, n = None, 0
    while True:
        links = write_and_reload(spark, links.distinct(), "component-links")
        last, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == last:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        # Alternately all neighbours and the smaller ones move to the smallest.
        both = links if n % 2 else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(
            F.col("a").alias("node"), F.least("a", "least").alias("least"))
        moved = both.join(least, both["a"] == least["node"])
        if n % 2:
            links = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
                least.select(F.col("node").alias("a"), F.col("least").alias("b")))
        else:
            links = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = links.where("a <> b")
        n += 1
