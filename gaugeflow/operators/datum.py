"""Stage records on one level: find the days on which a gauge was reset and take the jumps out.

Readings are reduced to one row per station and day first, so a task holds a
station's days, not its readings.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.calendar import utc_clock
from gaugeflow.functions.timeparse import nan_to_null

PERIOD_COST = 1000.0
DATUM_SCHEMA = "site_no STRING, day DATE, stage DOUBLE, period_start DATE, level DOUBLE, corrected_stage DOUBLE"

# Functions of this module run in Python workers; ship them by value so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def split_periods(stages: np.ndarray, period_cost: float) -> list[int]:
    """First places of the periods with the least sum of distances to their medians plus ``period_cost`` each.

    One of a period's values always has the least sum, so it is enough to
    follow, for each value of the record, the cheapest split whose last period
    has that level: it goes on, or starts anew after the cheapest split so far.
    """
    levels = np.unique(stages)
    cost, began = np.abs(levels - stages[0]), np.zeros(len(levels), int)
    last_start = np.zeros(len(stages), int)
    for t in range(1, len(stages)):
        anew = cost.min() + period_cost
        began[cost > anew] = t
        cost = np.minimum(cost, anew) + np.abs(levels - stages[t])
        last_start[t] = began[cost.argmin()]
    starts = [last_start[-1]]
    while starts[-1]:
        starts.append(last_start[starts[-1] - 1])
    return [int(s) for s in reversed(starts)]


def _level_station(period_cost: float):
    def level(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        stages = days["stage"].to_numpy()
        starts = split_periods(stages, period_cost)
        lengths = np.diff([*starts, len(stages)])
        medians = np.array([np.median(stages[s:s + n]) for s, n in zip(starts, lengths)])
        levels = np.repeat(medians, lengths)
        return days.assign(period_start=np.repeat(days["day"].to_numpy()[starts], lengths), level=levels,
                           corrected_stage=stages - levels + medians[-1])
    return level


def daily_mean_stage(readings: DataFrame) -> DataFrame:
    """Mean stage per station and UTC day, over the readings that have one."""
    return (readings.select("site_no", utc_clock("date_time").cast("date").alias("day"),
                            nan_to_null("x_00065_00000").alias("stage"))
            .where("stage IS NOT NULL").groupBy("site_no", "day").agg(F.avg("stage").alias("stage")))


def one_datum(daily_stage: DataFrame, period_cost: float = PERIOD_COST) -> DataFrame:
    """Daily stage with its period, the period's level, and the stage on the level of the station's last period.

    A new period costs as much as ``period_cost`` ft of distance to the level,
    summed over days, so lasting jumps start one and floods don't.
    """
    return (daily_stage.select("site_no", "day", "stage").groupBy("site_no")
            .applyInPandas(_level_station(period_cost), DATUM_SCHEMA))


def datum_jumps(levelled: DataFrame) -> DataFrame:
    """First day and size of each lasting jump of a station's stage."""
    periods = levelled.groupBy("site_no", "period_start").agg(F.first("level").alias("level"))
    before = F.lag("level").over(Window.partitionBy("site_no").orderBy("period_start"))
    return (periods.select("site_no", F.col("period_start").alias("day"), (F.col("level") - before).alias("jump"))
            .where("jump IS NOT NULL"))
