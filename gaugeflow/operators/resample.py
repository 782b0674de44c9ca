"""Hourly, daily and monthly means of station readings.

Buckets are labelled by their start in UTC and only buckets holding readings
appear (no gap filling).  Each grain is a mean of the raw readings in the
bucket, never a mean of finer means.  By default one missing value voids the
bucket's mean for that measure (see :func:`gaugeflow.functions.aggregates.strict_mean`).

At scale the work is a hash aggregation with map-side partial aggregation, so
a station that delivers a large share of all readings is reduced inside each
scan task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.aggregates import mean, mean_from_partials
from gaugeflow.functions.calendar import floor_time, month_start_date, utc_clock
from gaugeflow.sources.tables import ROLLUP_MEASURES

GRAINS = ("hour", "day", "month")
BUCKET_NAMES = {"hour": "hour_start", "day": "day", "month": "month_start"}


def bucket_expr(grain: str, ts_col: str = "date_time"):
    clock = utc_clock(ts_col)
    if grain == "day":
        return clock.cast("date")
    return floor_time(clock, grain)


def resample(readings: DataFrame, grain: str, skip_nulls: bool = False,
             keys: tuple[str, ...] = ("site_no",), ts_col: str = "date_time",
             measures=ROLLUP_MEASURES) -> DataFrame:
    """Mean of each measure per key and UTC ``grain`` bucket (hour, day or month).

    The bucket column is ``hour_start`` / ``month_start`` (TIMESTAMP_NTZ) or
    ``day`` (DATE).
    """
    name = BUCKET_NAMES[grain]
    aggs = [mean(src, skip_nulls).alias(dst) for src, dst in measures]
    return readings.groupBy(*keys, bucket_expr(grain, ts_col).alias(name)).agg(*aggs)


def hourly_partials(readings: DataFrame, keys: tuple[str, ...] = ("site_no",),
                    ts_col: str = "date_time", measures=ROLLUP_MEASURES) -> DataFrame:
    """Per key and UTC hour: row count and, per measure, sum and non-null count.

    Sums and counts add up exactly across buckets, so days and months can be
    rolled up from these partials and still equal the mean over raw readings.
    """
    aggs = [F.count(F.lit(1)).alias("n_readings")]
    for src, dst in measures:
        aggs.append(F.sum(src).alias(f"{dst}__sum"))
        aggs.append(F.count(src).alias(f"{dst}__n"))
    return (readings
            .groupBy(*keys, floor_time(utc_clock(ts_col), "hour").alias("bucket_start"))
            .agg(*aggs))


def _finish(partials: DataFrame, grain: str, keys, measures, skip_nulls: bool) -> DataFrame:
    cols = [*keys, F.lit(grain).alias("grain"), "bucket_start", "n_readings"]
    for _, dst in measures:
        cols.append(mean_from_partials(f"{dst}__sum", f"{dst}__n", "n_readings",
                                       skip_nulls).alias(dst))
    return partials.select(*cols)


def _roll_up(hourly: DataFrame, grain: str, keys, measures) -> DataFrame:
    aggs = [F.sum("n_readings").alias("n_readings")]
    for _, dst in measures:
        aggs.append(F.sum(f"{dst}__sum").alias(f"{dst}__sum"))
        aggs.append(F.sum(f"{dst}__n").alias(f"{dst}__n"))
    return (hourly.groupBy(*keys, floor_time("bucket_start", grain).alias("bucket_start"))
            .agg(*aggs))


def station_rollups(readings: DataFrame, skip_nulls: bool = False,
                    keys: tuple[str, ...] = ("site_no",), ts_col: str = "date_time",
                    measures=ROLLUP_MEASURES) -> DataFrame:
    """Hourly, daily and monthly means in one long table keyed by ``grain``.

    One scan of the readings feeds all three grains: the hourly partial
    aggregate is shared (Spark reuses its exchange) and days and months are
    rolled up from its sums and counts, which keeps them means of the raw
    readings.
    """
    return rollups_from_hours(hourly_partials(readings, keys, ts_col, measures), skip_nulls, keys, measures)


def rollups_from_hours(hourly: DataFrame, skip_nulls: bool = False, keys: tuple[str, ...] = ("site_no",),
                       measures=ROLLUP_MEASURES) -> DataFrame:
    """The rollups of :func:`station_rollups` from what :func:`hourly_partials` returned."""
    parts = [_finish(hourly, "hour", keys, measures, skip_nulls)]
    for grain in ("day", "month"):
        parts.append(_finish(_roll_up(hourly, grain, keys, measures), grain, keys, measures,
                             skip_nulls))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resample_monthly_weir_stage(stage_readings: DataFrame, skip_nulls: bool = False,
                                keys: tuple[str, ...] = ("site_no",)) -> DataFrame:
    """Monthly mean of raw weir points, by the logger's own calendar month."""
    return (stage_readings
            .groupBy(*keys, month_start_date("reading_time").alias("month_start"))
            .agg(mean("point", skip_nulls).alias("mean_stage"),
                 F.count(F.lit(1)).alias("n_rows")))
