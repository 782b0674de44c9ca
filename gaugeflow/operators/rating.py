"""Discharge from stage, by each station's own relation between the two.

The relation, a station's rating, is the function of stage that never falls as
stage rises and lies closest to the measured pairs (isotonic regression).  Readings
are reduced to one row per station and stage before it is fitted, so a task
holds a station's different stages, not its readings.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.timeparse import nan_to_null

RATING_SCHEMA = "site_no STRING, stage DOUBLE, discharge DOUBLE, n_readings BIGINT"
TIDAL_TYPE = "ST-TS"

# Functions of this module run in Python workers; ship them by value so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rising_fit(means: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Values that never fall and have the least weighted squared distance to ``means``.

    Neighbours that fall are pooled to their mean until none is left.
    """
    pools: list[list[float]] = []  # mean, weight and number of values
    for mean, weight in zip(means, weights):
        pools.append([mean, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            mean, weight, n = pools.pop()
            last = pools[-1]
            last[0] += (mean - last[0]) * weight / (last[1] + weight)
            last[1], last[2] = last[1] + weight, last[2] + n
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def _fit_station(pairs: pd.DataFrame) -> pd.DataFrame:
    pairs = pairs.sort_values("stage")
    fitted = rising_fit(pairs["discharge"].to_numpy(), pairs["n_readings"].to_numpy(float))
    return pairs.assign(discharge=np.clip(fitted, pairs["lowest"].min(), pairs["highest"].max()))[
        ["site_no", "stage", "discharge", "n_readings"]]


def gauged(readings: DataFrame) -> DataFrame:
    """Stage and discharge of each reading, NaN as missing."""
    return readings.select("site_no", "date_time", nan_to_null("x_00065_00000").alias("stage"),
                           nan_to_null("x_00060_00000").alias("discharge"))


def station_ratings(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Fitted discharge at every stage that a station measured together with discharge.

    Tidal stations have none, since the tide turns their flow.
    """
    tidal = sites.where(F.col("site_tp_cd") == TIDAL_TYPE).select("site_no")
    pairs = (gauged(readings).where("stage IS NOT NULL AND discharge IS NOT NULL").groupBy("site_no", "stage")
             .agg(F.avg("discharge").alias("discharge"), F.count(F.lit(1)).alias("n_readings"),
                  F.min("discharge").alias("lowest"), F.max("discharge").alias("highest")))
    return pairs.join(tidal, "site_no", "left_anti").groupBy("site_no").applyInPandas(_fit_station, RATING_SCHEMA)


def fill_discharge(readings: DataFrame, ratings: DataFrame) -> DataFrame:
    """Readings with missing discharge estimated from stage, on straight lines between the rating's stages.

    Outside the measured stages, and without a stage or a rating, it stays missing.
    """
    rows = gauged(readings)
    asked = rows.where("discharge IS NULL AND stage IS NOT NULL").select("site_no", "stage").distinct()
    points = (ratings.select("site_no", "stage", "discharge", F.lit(False).alias("_asked"))
              .unionByName(asked.select("*", F.lit(None).cast("double").alias("discharge"), F.lit(True).alias("_asked"))))
    known = F.when(~F.col("_asked"), F.struct(F.col("stage").alias("s"), F.col("discharge").alias("q")))
    w = Window.partitionBy("site_no").orderBy("stage")
    below = F.last(known, ignorenulls=True).over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    above = F.first(known, ignorenulls=True).over(w.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    around = points.withColumns({"_below": below, "_above": above}).where("_asked")
    s0, q0, s1, q1 = (F.col(c) for c in ("_below.s", "_below.q", "_above.s", "_above.q"))
    line = F.when(s0 == s1, q0).otherwise(F.least(q0 + (q1 - q0) * F.try_divide(F.col("stage") - s0, s1 - s0), q1))
    estimates = around.select(F.col("site_no").alias("_site"), F.col("stage").alias("_stage"),
                              F.when(s0.isNotNull() & s1.isNotNull(), line).alias("_estimate"))
    same = ((rows["site_no"] == F.col("_site")) & (rows["stage"] == F.col("_stage")) & rows["discharge"].isNull())
    return (rows.join(estimates, same, "left")
            .select("site_no", "date_time", "stage", F.coalesce("discharge", "_estimate").alias("discharge"),
                    F.col("_estimate").isNotNull().alias("estimated")))
