"""How a station's water changes before, during and after the inundation of a weir's floodplain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.calendar import utc_clock
from gaugeflow.functions.timeparse import nan_to_null
from gaugeflow.operators.annual import inundation_episodes
from gaugeflow.sources.tables import ROLLUP_MEASURES


def episode_days(daily: DataFrame, days_around: int = 14) -> DataFrame:
    """Every day of each inundation episode and of the ``days_around`` before and after it, with its period.

    Days on which the weir is inundated belong to no time before or after.
    """
    spans = {"before": (F.date_sub("start_day", days_around), F.date_sub("start_day", 1)),
             "during": (F.col("start_day"), F.col("end_day")),
             "after": (F.date_add("end_day", 1), F.date_add("end_day", days_around))}
    periods = F.array(*[F.struct(F.lit(name).alias("period"), F.sequence(first, last).alias("days"))
                        for name, (first, last) in spans.items()])
    days = (inundation_episodes(daily).select("site_no", "start_day", F.inline(periods))
            .select("site_no", "start_day", "period", F.explode("days").alias("day")))
    wet = daily.where("inundation = 1").select("site_no", "day", F.lit(True).alias("_wet"))
    return (days.join(wet, ["site_no", "day"], "left")
            .where((F.col("period") == "during") | F.col("_wet").isNull()).drop("_wet"))


def station_response(daily: DataFrame, readings: DataFrame, stations: Sequence[str], days_around: int = 14) -> DataFrame:
    """Means of the stations' readings in each episode's periods, each reading weighing the same.

    The readings are reduced to sums and counts per station and day first; a day
    counts in every period that holds it.
    """
    values = [nan_to_null(src).alias(dst) for src, dst in ROLLUP_MEASURES]
    names = [dst for _, dst in ROLLUP_MEASURES]
    station_days = (readings.where(F.col("site_no").isin(list(stations)))
                    .select(F.col("site_no").alias("station_no"), utc_clock("date_time").cast("date").alias("day"), *values)
                    .groupBy("station_no", "day")
                    .agg(F.count(F.lit(1)).alias("n"), *[F.sum(m).alias(f"{m}__sum") for m in names],
                         *[F.count(m).alias(f"{m}__n") for m in names]))
    return (episode_days(daily, days_around).join(station_days, "day")
            .groupBy("site_no", "start_day", "station_no", "period")
            .agg(F.sum("n").cast("long").alias("n_readings"),
                 *[F.try_divide(F.sum(f"{m}__sum"), F.sum(f"{m}__n")).alias(m) for m in names]))
