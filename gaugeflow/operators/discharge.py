"""Discharge series: tides removed, travel time from an upstream gauge, usual range by calendar day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.calendar import floor_time, utc_clock
from gaugeflow.functions.timeparse import nan_to_null
from gaugeflow.operators.weir import daily_flow

# First and last row, from the current hour, of the three moving means of the Godin filter.
TIDAL_FRAMES = ((-12, 11), (-11, 12), (-12, 12))
PERCENTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def tidally_filtered(readings: DataFrame, column: str = "x_00060_00000",
                     frames: tuple[tuple[int, int], ...] = TIDAL_FRAMES) -> DataFrame:
    """Hourly ``filtered_discharge`` per site: three successive moving means over the hourly means.

    An hour has a value only if all hours that the means reach (35 on either
    side) have one; nothing is gap-filled.  Readings are reduced to station-hours
    before the shuffle, and the windows share its order, so each station
    passes one sorted run of its hours.
    """
    hourly = (readings.select("site_no", floor_time(utc_clock("date_time"), "hour").alias("hour_start"),
                              nan_to_null(column).alias("value"))
              .where("value IS NOT NULL AND hour_start IS NOT NULL")
              .groupBy("site_no", "hour_start").agg(F.avg("value").alias("value")))
    w = Window.partitionBy("site_no").orderBy("hour_start")
    before, after = sum(a for a, _ in frames), sum(b for _, b in frames)
    # Rows are hours only where no hour is missing between the outermost ones.
    hours = F.timestamp_diff("HOUR", F.lag("hour_start", -before).over(w), F.lead("hour_start", after).over(w))
    out = hourly.withColumn("_hours", hours)
    for first, last in frames:
        out = out.withColumn("value", F.sum("value").over(w.rowsBetween(first, last)) / (last - first + 1))
    return (out.where(F.col("_hours") == after - before)
            .select("site_no", "hour_start", F.col("value").alias("filtered_discharge")))


def largest_daily_flow(daily_values: DataFrame) -> DataFrame:
    """Each gauge's daily mean discharge: the largest value of a day's rows; days without one are left out."""
    rows = daily_values.where((F.col("parameter_cd") == "00060") & (F.col("stat_cd") == "00003"))
    return (rows.select("site_no", F.col("obs_date").alias("day"), nan_to_null("value").alias("value"))
            .where("value IS NOT NULL").groupBy("site_no", "day").agg(F.max("value").alias("gauge_flow")))


def upstream_flow_lag(flow_rows: DataFrame, daily_values: DataFrame, gauge: str = "11999501",
                      most_days: int = 10) -> DataFrame:
    """Correlation of each weir's bypass flow with the gauge's flow 0 to ``most_days`` days earlier.

    ``is_best`` marks the lag of the largest correlation, the shortest on ties;
    correlations that differ by less than 1e-12 tie.  The gauge's record has one
    row per day, so the planner broadcasts it when its size allows.
    """
    bypass = daily_flow(flow_rows).where("flow IS NOT NULL")
    g = (largest_daily_flow(daily_values.where(F.col("site_no") == gauge))
         .select(F.col("day").alias("gauge_day"), "gauge_flow"))
    shifted = bypass.select("site_no", "day", "flow", F.explode(F.sequence(F.lit(0), F.lit(most_days))).alias("lag_days"))
    pairs = (shifted.join(g, F.date_sub("day", F.col("lag_days")) == F.col("gauge_day"), "left")
             .withColumn("flow", F.when(F.col("gauge_flow").isNotNull(), F.col("flow"))))
    varies = (F.min("flow") < F.max("flow")) & (F.min("gauge_flow") < F.max("gauge_flow"))
    # F.corr fails on constant flows.
    correlation = F.try_divide(F.covar_pop("flow", "gauge_flow"), F.stddev_pop("flow") * F.stddev_pop("gauge_flow"))
    lags = pairs.groupBy("site_no", "lag_days").agg(
        F.count("flow").alias("n_pairs"), F.when(varies, correlation).alias("correlation"))
    best = Window.partitionBy("site_no").orderBy(F.round("correlation", 12).desc_nulls_last(), "lag_days")
    return lags.select("*", ((F.row_number().over(best) == 1) & F.col("correlation").isNotNull()).alias("is_best"))


def daily_flow_statistics(daily_values: DataFrame) -> DataFrame:
    """Range, mean and percentiles of each gauge's flow on every calendar day, over all years.

    A group holds one flow per year, so exact percentiles stay small.
    """
    q = F.percentile("gauge_flow", list(PERCENTILES.values()))
    return (largest_daily_flow(daily_values)
            .groupBy("site_no", F.month("day").alias("month"), F.dayofmonth("day").alias("day_of_month"))
            .agg(F.count(F.lit(1)).alias("n_years"), F.min("gauge_flow").alias("min"), q.alias("_q"),
                 F.max("gauge_flow").alias("max"), F.avg("gauge_flow").alias("mean"))
            .select("site_no", "month", "day_of_month", "n_years", "min",
                    *[F.col("_q")[i].alias(name) for i, name in enumerate(PERCENTILES)], "max", "mean"))
