"""Water-year summaries of the daily inundation table.

All groupings here are by weir and water year (or weir alone) over daily
rows, so they read data that is already hash partitioned by weir after the
counter's window; Spark reuses that partitioning where it can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.calendar import day_of_water_year, water_calendar, water_year
from gaugeflow.operators.inundation import DEFAULT_CREST

KEYS = ("site_no",)


def with_water_year(daily: DataFrame) -> DataFrame:
    return daily.withColumn("wy", water_year("day"))


def annual_max_duration(daily: DataFrame, keys=KEYS) -> DataFrame:
    """Largest counter value per weir and water year; dry years give 0."""
    return (with_water_year(daily).groupBy(*keys, "wy")
            .agg(F.max("inund_days").cast("long").alias("max_inund_days")))


def annual_inundated_days(daily: DataFrame, keys=KEYS) -> DataFrame:
    """Number of inundated days (sum of the flag) and of days per water year."""
    return (with_water_year(daily).groupBy(*keys, "wy")
            .agg(F.sum("inundation").cast("long").alias("inundated_days"),
                 F.count(F.lit(1)).alias("n_days")))


def overtopping_summary(daily: DataFrame, crest: float = DEFAULT_CREST, keys=KEYS) -> DataFrame:
    """Count, first and last day with stage strictly above the crest, flow days only."""
    return (with_water_year(daily).where(F.col("stage") > F.lit(crest))
            .groupBy(*keys, "wy")
            .agg(F.count(F.lit(1)).alias("n_days"),
                 F.min("day").alias("first_day"), F.max("day").alias("last_day")))


def inundation_summary(daily: DataFrame, keys=KEYS) -> DataFrame:
    """Count, first and last inundated day per weir and water year; dry years absent."""
    return (with_water_year(daily).where(F.col("inund_days") > 0)
            .groupBy(*keys, "wy")
            .agg(F.count(F.lit(1)).alias("n_days"),
                 F.min("day").alias("first_day"), F.max("day").alias("last_day")))


def inundated_days(daily: DataFrame, crest: float = DEFAULT_CREST) -> DataFrame:
    """Inundated daily rows; ``by_tail`` marks days held only by the flow tail."""
    return (daily.where(F.col("inund_days") > 0)
            .withColumn("by_tail", F.col("stage") < F.lit(crest)))


def annual_peak_ties(daily: DataFrame, keys=KEYS) -> DataFrame:
    """Every day whose flow equals its water year's largest flow, ties kept.

    A year with any missing flow has no defined maximum and gives no rows.
    """
    w = Window.partitionBy(*keys, "wy")
    ranked = (with_water_year(daily)
              .withColumn("_max", F.max("flow").over(w))
              .withColumn("_nulls", F.count_if(F.col("flow").isNull()).over(w)))
    ties = ranked.where((F.col("_nulls") == 0) & (F.col("flow") == F.col("_max")))
    return (ties.withColumn("n_tied", F.count(F.lit(1)).over(w))
            .select(*keys, "wy", "day", "flow", "stage", "inund_days", "n_tied"))


def flood_peaks(daily: DataFrame, skip_nulls: bool = False, keys=KEYS) -> DataFrame:
    """The day of peak flow per weir and water year, with calendar labels.

    Ties go to the earliest day.  By default a year with a missing flow has no
    peak at all (the maximum is undefined); ``skip_nulls=True`` ignores
    missing flows instead.
    """
    w = Window.partitionBy(*keys, "wy")
    order = Window.partitionBy(*keys, "wy").orderBy(F.col("flow").desc_nulls_last(), "day")
    ranked = (with_water_year(daily)
              .withColumn("_nulls", F.count_if(F.col("flow").isNull()).over(w))
              .withColumn("_rank", F.row_number().over(order)))
    keep = (F.col("_rank") == 1) & F.col("flow").isNotNull()
    if not skip_nulls:
        keep = keep & (F.col("_nulls") == 0)
    cal = water_calendar("day")
    return ranked.where(keep).select(
        *keys, "wy", "day", "flow", "stage", "inund_days", "inundation",
        cal["year_label"].alias("year_label"), cal["doy"].alias("doy"),
        cal["dowy"].alias("dowy"))


def annual_flood_summary(daily: DataFrame, peaks: DataFrame, event_counts: DataFrame,
                         keys=KEYS) -> DataFrame:
    """Inundated days, timing, the peak day's values and the event count per year.

    Years need at least one inundated day and a peak row (inner join); the
    event count is attached with a left join and stays NULL without events.
    """
    wet = (with_water_year(daily).where(F.col("inundation") == 1)
           .groupBy(*keys, "wy")
           .agg(F.count(F.lit(1)).alias("days_inund"),
                F.min("day").alias("first_date_inund"), F.max("day").alias("last_date_inund")))
    peak = peaks.select(*keys, "wy", F.col("day").alias("date_peak"),
                        F.col("flow").alias("flow_peak"), F.col("stage").alias("stage_peak"),
                        F.col("inund_days").alias("inund_days_peak"))
    return (wet.join(peak, [*keys, "wy"], "inner")
            .join(event_counts.select(*keys, "wy", "n_events"), [*keys, "wy"], "left"))


def inundation_episodes(daily: DataFrame, crest: float = DEFAULT_CREST, keys=KEYS) -> DataFrame:
    """Maximal runs of consecutive inundated rows (date gaps ignored) per weir.

    Rows of one run share the running count of dry rows before them.
    """
    w = (Window.partitionBy(*keys).orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    dry = F.when(F.col("inund_days") > 0, 0).otherwise(1)
    tagged = daily.withColumn("_episode", F.sum(dry).over(w)).where(F.col("inund_days") > 0)
    return (tagged.groupBy(*keys, "_episode")
            .agg(F.min("day").alias("start_day"), F.max("day").alias("end_day"),
                 F.count(F.lit(1)).alias("n_days"),
                 F.max("inund_days").cast("long").alias("max_inund_days"),
                 F.max("flow").alias("peak_flow"), F.max("stage").alias("max_stage"),
                 F.count_if(F.col("stage") < F.lit(crest)).cast("long").alias("n_tail_days"))
            .drop("_episode"))


def inundation_timing_by_dowy(daily: DataFrame, keys=KEYS) -> DataFrame:
    """Share of a weir's years in which each day of the water year was inundated."""
    return (daily.withColumn("dowy", day_of_water_year("day"))
            .groupBy(*keys, "dowy")
            .agg(F.count(F.lit(1)).alias("n_years"),
                 F.sum("inundation").cast("long").alias("n_inundated"))
            .withColumn("share", F.col("n_inundated") / F.col("n_years")))


def record_extent(daily_internal: DataFrame, keys=KEYS) -> DataFrame:
    """First and last day, day count, largest counter and filled-stage days per weir.

    Needs the internal ``stage_is_filled`` flag of
    :func:`gaugeflow.operators.inundation.inundation_table`.
    """
    return (daily_internal.groupBy(*keys)
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count(F.lit(1)).alias("n_days"),
                 F.max("inund_days").cast("long").alias("max_inund_days"),
                 F.count_if("stage_is_filled").cast("long").alias("n_filled")))
