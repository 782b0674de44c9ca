"""Probability of inundation from an upstream gauge's flow, tested on years the model has not seen.

Each weir gets one logistic model per water year, fitted to its days of all other
years.  The fits of a weir need its daily rows only, one per calendar day, so weirs
are fitted in parallel, each in one task.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.calendar import water_year
from gaugeflow.operators.discharge import largest_daily_flow

PENALTY = 0.01
FIT_SCHEMA = "site_no STRING, left_out_wy INT, a DOUBLE, b DOUBLE, m DOUBLE, s DOUBLE, n_days BIGINT"

# Functions of this module run in Python workers; ship them by value so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = PENALTY) -> tuple[float, float]:
    """``a`` and ``b`` with the smallest mean of -ln(probability of y) plus ``penalty * b * b``.

    Newton steps, halved until the loss falls; the loss is convex, and ``y``
    holds both 0 and 1, so there is one minimum.
    """
    def loss(a, b):
        t = a + b * x
        return np.mean(np.logaddexp(0, t) - y * t) + penalty * b * b

    a, b = float(np.log(y.mean() / (1 - y.mean()))), 0.0
    best = loss(a, b)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(a + b * x, -700, 700)))
        w = p * (1 - p)
        slope = np.array([np.mean(p - y), np.mean((p - y) * x) + 2 * penalty * b])
        curve = np.array([[np.mean(w), np.mean(w * x)], [np.mean(w * x), np.mean(w * x * x) + 2 * penalty]])
        step = np.linalg.solve(curve + 1e-15 * np.eye(2), slope)
        size = 1.0
        while size > 1e-9 and not loss(a - size * step[0], b - size * step[1]) <= best:
            size /= 2
        if size <= 1e-9 or np.abs(size * step).max() < 1e-13:
            break
        a, b = a - size * step[0], b - size * step[1]
        best = loss(a, b)
    return float(a), float(b)


def fit_years(days: pd.DataFrame, penalty: float = PENALTY) -> pd.DataFrame:
    """One fit for each water year of a weir, to the days of its other years that have a gauge flow."""
    fits = []
    for wy in np.unique(days["wy"]):
        known = days[(days["wy"] != wy) & days["gauge_flow"].notna()]
        flow, y = known["gauge_flow"].to_numpy(float), known["inundation"].to_numpy(float)
        if len(y) and 0 < y.mean() < 1 and flow.min() < flow.max():
            m, s = flow.mean(), flow.std()
            fits.append((*fit_logistic((flow - m) / s, y, penalty), m, s, len(y), wy))
    out = pd.DataFrame(fits, columns=["a", "b", "m", "s", "n_days", "left_out_wy"])
    return out.assign(site_no=days["site_no"].iloc[0])[["site_no", "left_out_wy", "a", "b", "m", "s", "n_days"]]


def days_with_gauge_flow(daily: DataFrame, daily_values: DataFrame, gauge: str = "11999501") -> DataFrame:
    """Daily inundation rows with their water year and the gauge's largest flow of the day."""
    g = largest_daily_flow(daily_values.where(F.col("site_no") == gauge)).drop("site_no")
    return daily.join(g, "day", "left").select("site_no", "day", water_year("day").alias("wy"), "inundation", "gauge_flow")


def fit_inundation_models(days: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Fitted ``a``, ``b``, ``m`` and ``s`` per weir and left-out water year.

    Years have no row where the other years lack inundated days, dry days or
    differing flows.
    """
    return (days.select("site_no", "wy", "inundation", "gauge_flow").groupBy("site_no")
            .applyInPandas(lambda weir: fit_years(weir, penalty), FIT_SCHEMA))


def inundation_probability(days: DataFrame, fits: DataFrame) -> DataFrame:
    """Add to each day the probability by the model that was fitted without its water year."""
    f = fits.withColumnRenamed("site_no", "_site")
    t = F.col("a") + F.col("b") * (F.col("gauge_flow") - F.col("m")) / F.col("s")
    return (days.join(f, F.col("site_no").eqNullSafe(F.col("_site")) & (F.col("wy") == F.col("left_out_wy")), "left")
            .select("site_no", "day", "wy", "inundation", "gauge_flow", (1 / (1 + F.exp(-t))).alias("probability")))
