"""How large a flood a station sees once in so many years, from its yearly peaks.

The logarithms of the peaks are taken to follow a Pearson type III distribution
with their own mean, standard deviation and skew.  Spark reduces the readings to
peaks and the peaks to these three numbers; only the distribution's quantile, one
value per station and return period, is computed in Python.
"""

from __future__ import annotations

import math
import sys
from statistics import NormalDist

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow.functions.calendar import utc_clock, water_year
from gaugeflow.functions.timeparse import nan_to_null

RETURN_PERIODS = (2, 5, 10, 25, 50, 100)
LEAST_PEAKS = 10
# Below this skew the quantile comes from a series around the normal distribution.
SMALL_SKEW = 1e-3

# Functions of this module run in Python workers; ship them by value so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def gamma_cdf(shape: float, x: float) -> float:
    """Probability that a gamma variable of the given shape and scale 1 is at most ``x``."""
    if x <= 0:
        return 0.0
    front = math.exp(shape * math.log(x) - x - math.lgamma(shape))
    if x < shape + 1:
        term = total = 1 / shape
        k = shape
        while term > total * 1e-17:
            k += 1
            term *= x / k
            total += term
        return front * total
    # The upper tail as a continued fraction, evaluated from its first convergents on.
    b = x + 1 - shape
    c, d = math.inf, 1 / b
    value, i = d, 0
    while True:
        i += 1
        a = i * (shape - i)
        b += 2
        d = 1 / (a * d + b)
        c = b + a / c
        value *= c * d
        if abs(c * d - 1) < 1e-16 or i > 100_000:
            return 1 - front * value


def gamma_quantile(shape: float, p: float) -> float:
    """The value that a gamma variable of scale 1 stays below with probability ``p``."""
    low, high = 0.0, shape + 10 * math.sqrt(shape) + 50
    z = NormalDist().inv_cdf(p)
    x = shape * (1 - 1 / (9 * shape) + z / (3 * math.sqrt(shape))) ** 3
    if shape < 1 or not low < x < high:
        # The first term of the distribution's series, close for small shapes.
        x = min(high / 2, math.exp((math.log(p) + math.lgamma(shape + 1)) / shape))
    for _ in range(200):
        gap = gamma_cdf(shape, x) - p
        low, high = (low, x) if gap > 0 else (x, high)
        density = math.exp((shape - 1) * math.log(x) - x - math.lgamma(shape)) if x > 0 else 0
        step = x - gap / density if density else low
        following = step if low < step < high else (low + high) / 2
        if abs(following - x) <= 1e-14 * x:
            return following
        x = following
    return x


def frequency_factor(skew: float, p: float) -> float:
    """Quantile of the Pearson type III distribution with mean 0, deviation 1 and the given skew."""
    if abs(skew) < SMALL_SKEW:
        z = NormalDist().inv_cdf(p)
        return z + (z * z - 1) * skew / 6 + (z ** 3 - 7 * z) * skew * skew / 144
    shape = 4 / (skew * skew)
    x = gamma_quantile(shape, p if skew > 0 else 1 - p)
    return (x - shape) * skew / 2


@F.pandas_udf(T.DoubleType())
def _factors(skew: pd.Series, p: pd.Series) -> pd.Series:
    return pd.Series([frequency_factor(*pair) for pair in zip(skew, p)], dtype=float)


def flood_frequency(readings: DataFrame, least_peaks: int = LEAST_PEAKS,
                    return_periods: tuple[int, ...] = RETURN_PERIODS) -> DataFrame:
    """Discharge that each station's yearly peak exceeds once in each return period, on average.

    Peaks not above 0 are left out, and stations with fewer than
    ``least_peaks`` peaks have no rows.
    """
    wy = water_year(utc_clock("date_time").cast("date"))
    peaks = (readings.select("site_no", wy.alias("wy"), nan_to_null("x_00060_00000").alias("q"))
             .where("q IS NOT NULL").groupBy("site_no", "wy").agg(F.max("q").alias("peak")).where("peak > 0"))
    # One logarithm per water year, so the array stays small.
    stations = (peaks.groupBy("site_no")
                .agg(F.collect_list(F.log10("peak")).alias("x"), F.count(F.lit(1)).alias("n_peaks"),
                     F.avg(F.log10("peak")).alias("m"), (F.min("peak") == F.max("peak")).alias("equal"))
                .where(F.col("n_peaks") >= least_peaks))

    def moment(power: int):
        return F.aggregate("x", F.lit(0.0), lambda total, x: total + F.pow(x - F.col("m"), F.lit(power)))

    n = F.col("n_peaks")
    fits = stations.select("*", F.sqrt(moment(2) / (n - 1)).alias("s"), moment(3).alias("cubes"))
    skew = F.when(F.col("equal"), 0.0).otherwise(F.try_divide(n * F.col("cubes"), (n - 1) * (n - 2) * F.pow("s", F.lit(3))))
    rows = fits.select("site_no", "n_peaks", "m", "s", "equal", skew.alias("skew"),
                       F.explode(F.array(*map(F.lit, return_periods)).cast("array<int>")).alias("return_period"))
    q = F.col("m") + F.when(F.col("equal"), 0.0).otherwise(F.col("s") * _factors("skew", 1 - 1 / F.col("return_period")))
    return rows.select("site_no", "return_period", "n_peaks", F.pow(F.lit(10.0), q).alias("discharge"))
