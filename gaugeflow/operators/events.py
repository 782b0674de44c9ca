"""Overtopping days and events, from the whole daily stage record.

An overtopping day is a weir day whose daily maximum stage reaches the crest.
Unlike the inundation counter, events look at calendar dates: a run of
overtopping days on consecutive calendar days is one event, and any missing
or low day ends it.  An event belongs to the water year it starts in.

By default the site's first overtopping day never counts as an event start
(its "previous day" comparison is undefined); ``count_first_event=True``
counts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.calendar import day_of_water_year, water_calendar, water_year
from gaugeflow.operators.inundation import DEFAULT_CREST


def overtopping_days(daily_stage: DataFrame, crest: float = DEFAULT_CREST,
                     keys: tuple[str, ...] = ("site_no",)) -> DataFrame:
    """Days with ``max_stage >= crest``, calendar labels and a ``consecutive`` flag.

    ``consecutive`` is true when the weir's previous overtopping day is the
    calendar day before, false when it is further back and NULL on the weir's
    first overtopping day.
    """
    w = Window.partitionBy(*keys).orderBy("day")
    days = daily_stage.where(F.col("max_stage") >= F.lit(crest))
    return (days
            .select(*keys, "day", F.col("max_stage").alias("stage"))
            .withColumns(water_calendar("day"))
            .withColumn("consecutive", F.datediff("day", F.lag("day").over(w)) == 1))


def event_starts(over_days: DataFrame, count_first_event: bool = False) -> DataFrame:
    """Overtopping days that start a counted event."""
    if count_first_event:
        cond = F.col("consecutive").isNull() | ~F.col("consecutive")
    else:
        # A NULL flag (the first day) fails the filter, as in the annual tables.
        cond = ~F.col("consecutive")
    return over_days.where(cond)


def overtopping_event_count(over_days: DataFrame, count_first_event: bool = False,
                            keys: tuple[str, ...] = ("site_no",)) -> DataFrame:
    """Counted event starts per weir and water year of the start."""
    return (event_starts(over_days, count_first_event)
            .groupBy(*keys, "wy")
            .agg(F.count(F.lit(1)).alias("n_events")))


def overtopping_events(daily_stage: DataFrame, crest: float = DEFAULT_CREST,
                       keys: tuple[str, ...] = ("site_no",)) -> DataFrame:
    """One row per event: maximal run of overtopping days on consecutive dates.

    Days of one run share ``day - row_number``; grouping on that
    gaps-and-islands key gives each run.  ``counted`` is false for the weir's
    first event, as in the annual event count.
    """
    w = Window.partitionBy(*keys).orderBy("day")
    days = (daily_stage.where(F.col("max_stage") >= F.lit(crest))
            .withColumn("island", F.date_sub("day", F.row_number().over(w))))
    events = (days.groupBy(*keys, "island")
              .agg(F.min("day").alias("start_day"), F.max("day").alias("end_day"),
                   F.count(F.lit(1)).alias("n_days"), F.max("max_stage").alias("peak_stage")))
    first = F.min("start_day").over(Window.partitionBy(*keys))
    return events.select(*keys, "start_day", "end_day", "n_days", "peak_stage",
                         water_year("start_day").alias("wy"),
                         (F.col("start_day") != first).alias("counted"))


def overtopping_timing(daily_stage: DataFrame, crest: float = DEFAULT_CREST,
                       keys: tuple[str, ...] = ("site_no",)) -> DataFrame:
    """First and last overtopping day (inclusive crest) per weir and water year."""
    days = (daily_stage.where(F.col("max_stage") >= F.lit(crest))
            .withColumn("wy", water_year("day")))
    return (days.groupBy(*keys, "wy")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count(F.lit(1)).alias("n_days"))
            .select(*keys, "wy", "first_day", "last_day",
                    day_of_water_year("first_day").alias("first_dowy"),
                    day_of_water_year("last_day").alias("last_dowy"), "n_days"))
