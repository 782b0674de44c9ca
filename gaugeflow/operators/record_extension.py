"""Complete discharge records: missing days estimated from the gauge that behaves most alike.

Every gauge is compared with every other.  Gauges are dealt to blocks, each task
compares two blocks by matrix products over their days, and only estimated days
leave it, so neither the days that two gauges share nor all pairs become rows.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_DAYS = 365
LEAST_CORRELATION = 0.7
GAUGES_PER_BLOCK = 128
# Smaller variances of the logarithm are rounding errors of a constant flow.
LEAST_VARIANCE = 1e-20
PAIR_SCHEMA = ("site_no STRING, donor_site_no STRING, correlation DOUBLE, shared_days BIGINT, "
               "days ARRAY<INT>, flows ARRAY<DOUBLE>")

# Functions of this module run in Python workers; ship them by value so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _moments(x: np.ndarray, has: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shared days, mean, variance and correlation of each row of ``x`` over the days it shares with each other row."""
    there = has.astype(float)
    n = there @ there.T
    days = np.maximum(n, 1)
    mean, square = x @ there.T / days, (x * x) @ there.T / days
    variance = square - mean ** 2
    variance[variance <= 1e-12 * square + LEAST_VARIANCE] = 0
    spread = np.sqrt(variance * variance.T)
    correlation = np.divide(x @ x.T / days - mean * mean.T, spread, out=np.full_like(n, -1), where=spread > 0)
    # Rounded, so that equal correlations tie whatever the order of their sums.
    return n, mean, variance, np.round(correlation, 12)


def _compare_blocks(least_days: int, least_correlation: float):
    def compare(gauges: pd.DataFrame) -> pd.DataFrame:
        """Estimates for the missing days of each gauge of two blocks from its best helper in the other block."""
        gauges = gauges.sort_values("site_no")
        names, block = gauges["site_no"].to_numpy(), gauges["block"].to_numpy()
        days = np.unique(np.concatenate(gauges["days"].to_list()))
        flow = np.full((len(gauges), len(days)), np.nan)
        for row, own, flows in zip(flow, gauges["days"], gauges["flows"]):
            row[np.searchsorted(days, own)] = flows
        has = (flow > 0) & (flow < np.inf)
        x = np.log10(flow, out=np.zeros_like(flow), where=has)
        level = x.sum(axis=1) / np.maximum(has.sum(axis=1), 1)
        x = np.where(has, x - level[:, None], 0)
        n, mean, variance, correlation = _moments(x, has)
        helps = (n >= least_days) & (correlation >= least_correlation) & ~np.eye(len(gauges), dtype=bool)
        if block.min() < block.max():
            helps &= block[:, None] != block
        found = []
        for i in range(len(gauges)):
            helpers = np.flatnonzero(helps[i])
            helpers = helpers[np.argsort(-correlation[i, helpers], kind="stable")]
            missing = np.isnan(flow[i])
            for d in helpers:
                at = np.flatnonzero(missing & has[d])
                if len(at):
                    missing[at] = False
                    scale = np.sqrt(variance[i, d] / variance[d, i])
                    estimate = 10 ** (level[i] + mean[i, d] + scale * (x[d, at] - mean[d, i]))
                    found.append((names[i], names[d], correlation[i, d], int(n[i, d]), days[at], estimate))
        return pd.DataFrame(found, columns=["site_no", "donor_site_no", "correlation", "shared_days", "days", "flows"])
    return compare


def estimate_missing_flow(flows: DataFrame, least_days: int = LEAST_DAYS, least_correlation: float = LEAST_CORRELATION,
                          gauges_per_block: int = GAUGES_PER_BLOCK) -> DataFrame:
    """Flow on the days that a gauge lacks and a helper has, from the helper of the largest correlation.

    ``flows`` has one row per ``site_no`` and ``day`` with its ``gauge_flow``.  Two gauges
    help each other if the logarithms of their flows correlate by at least
    ``least_correlation`` over at least ``least_days`` shared days; on ties the
    smallest ``site_no`` is the donor.  The estimate has the gauge's own mean and
    spread.  Days of no or negative flow have no logarithm and help nobody.
    """
    n_blocks = -(-flows.select("site_no").distinct().count() // gauges_per_block) or 1
    # A gauge's record has one value per day, so it fits a row.
    day = F.struct(F.unix_date("day").alias("day"), "gauge_flow")
    series = (flows.groupBy("site_no").agg(F.sort_array(F.collect_list(day)).alias("_s"))
              .select("site_no", F.col("_s.day").alias("days"), F.col("_s.gauge_flow").alias("flows"),
                      F.pmod(F.xxhash64("site_no"), F.lit(n_blocks)).alias("block")))
    sides = (series.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
             .withColumns({"_a": F.least("block", "_other"), "_b": F.greatest("block", "_other")}).drop("_other"))
    compared = sides.groupBy("_a", "_b").applyInPandas(_compare_blocks(least_days, least_correlation), PAIR_SCHEMA)
    rows = (compared.withColumn("_e", F.explode(F.arrays_zip("days", "flows")))
            .select("site_no", F.date_from_unix_date("_e.days").alias("day"),
                    F.struct((-F.col("correlation")).alias("worse"), "donor_site_no", F.col("_e.flows").alias("flow"),
                             "shared_days").alias("_best")))
    best = rows.groupBy("site_no", "day").agg(F.min("_best").alias("_best"))
    return best.select("site_no", "day", "_best.flow", "_best.donor_site_no",
                       (-F.col("_best.worse")).alias("correlation"), "_best.shared_days")


def donors_used(estimates: DataFrame) -> DataFrame:
    """Each gauge's donors with their correlation, shared days and number of days estimated."""
    return (estimates.groupBy("site_no", "donor_site_no", "correlation", "shared_days")
            .agg(F.count(F.lit(1)).alias("estimated_days")))


def complete_record(flows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Measured flows, without a donor, and estimated ones."""
    measured = flows.select("site_no", "day", F.col("gauge_flow").alias("flow"),
                            F.lit(None).cast("string").alias("donor_site_no"))
    return measured.unionByName(estimates.select("site_no", "day", "flow", "donor_site_no"))
