"""Data-quality profiles of raw readings, weir stage and the daily tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.aggregates import count_null, count_null_or_nan
from gaugeflow.functions.calendar import month_start_date, utc_clock, water_year
from gaugeflow.functions.timeparse import nan_to_null, parse_mdy_hms
from gaugeflow.operators.stations import series_long
from gaugeflow.sources.tables import READING_CODES

QUARTILES = (0.25, 0.5, 0.75)


def distinct_quality_codes(raw_stage: DataFrame) -> DataFrame:
    """Distinct quality codes and remarks per weir, NULL kept as a value."""
    items = F.array(
        F.struct(F.lit("qual").alias("column_name"), F.col("qual").cast("string").alias("value")),
        F.struct(F.lit("remark").alias("column_name"), F.col("remark").alias("value")))
    return raw_stage.select("site_no", F.inline(items)).distinct()


def quality_code_counts(raw_stage: DataFrame) -> DataFrame:
    """Rows per weir and non-null quality code, and how many lack a point."""
    return (raw_stage.where(F.col("qual").isNotNull())
            .groupBy("site_no", "qual")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 count_null_or_nan("point").alias("n_missing_point")))


def missing_stage_count(raw_stage: DataFrame) -> DataFrame:
    """Per weir: rows, rows without a point and rows without a readable time."""
    return (raw_stage.groupBy("site_no")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 count_null_or_nan("point").alias("n_missing_point"),
                 F.count_if(parse_mdy_hms("date_text").isNull()).cast("long")
                 .alias("n_bad_time")))


def _profile_long(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    items = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(*keys, F.inline(items))


def column_profile(df: DataFrame, columns: Sequence[str] = ("flow", "stage", "inund_days"),
                   keys: Sequence[str] = ("site_no",)) -> DataFrame:
    """Min, interpolated quartiles, mean, max and missing count per key and column.

    Quartiles are exact (``percentile`` interpolates between order statistics),
    which holds each group's distinct values in memory: use it on daily
    tables, whose groups are bounded by the calendar, and
    :func:`column_profile_approx` on raw readings.
    """
    long = _profile_long(df, keys, columns)
    q = F.percentile("value", list(QUARTILES))
    return (long.groupBy(*keys, "column_name")
            .agg(F.min("value").alias("min"), q.alias("_q"), F.avg("value").alias("mean"),
                 F.max("value").alias("max"), count_null("value").alias("n_missing"))
            .select(*keys, "column_name", "min",
                    F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"), "mean", "max", "n_missing"))


def column_profile_approx(df: DataFrame,
                          columns: Sequence[str] = ("x_00060_00000", "x_00065_00000"),
                          keys: Sequence[str] = ("site_no",), accuracy: int = 10000) -> DataFrame:
    """Exact min, mean, max and missing count with approximate quartiles.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    aggregation stays partial on the map side and a group's memory does not
    grow with its row count.  Rank error is at most ``1/accuracy`` of n.
    """
    long = _profile_long(df, keys, columns)
    q = F.percentile_approx("value", list(QUARTILES), accuracy)
    return (long.groupBy(*keys, "column_name")
            .agg(F.min("value").alias("min"), q.alias("_q"), F.avg("value").alias("mean"),
                 F.max("value").alias("max"), count_null("value").alias("n_missing"))
            .select(*keys, "column_name", "min",
                    F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"), "mean", "max", "n_missing"))


PROFILE_STATISTICS = ("min", "q1", "median", "mean", "q3", "max")


def table_profile(df: DataFrame, table_name: str, columns: Sequence[str],
                  keys: Sequence[str] = ("site_no",)) -> DataFrame:
    """One row per key, number or date column and statistic, its value typed like the column.

    NaN counts as missing.  Statistics of dates are days: a mean or quartile
    between two days gives the earlier one.  Equal values are counted before the
    quartiles are taken, so what a group holds in memory grows with its distinct
    values, not its rows.
    """
    dates = {name for name, kind in df.dtypes if kind == "date"}
    items = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.lit(c in dates).alias("_is_date"),
        (F.unix_date(c).cast("double") if c in dates else nan_to_null(F.col(c).cast("double"))).alias("value"))
        for c in columns])
    counted = df.select(*keys, F.inline(items)).groupBy(*keys, "column_name", "_is_date", "value").agg(
        F.count(F.lit(1)).alias("_n"))
    known = F.col("value").isNotNull()
    stats = counted.groupBy(*keys, "column_name", "_is_date").agg(
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.percentile("value", list(QUARTILES), F.col("_n")).alias("_q"),
        (F.sum(F.col("value") * F.col("_n")) / F.sum(F.when(known, F.col("_n")))).alias("mean"),
        F.coalesce(F.sum(F.when(~known, F.col("_n"))), F.lit(0)).alias("n_missing"))
    stats = stats.withColumns({"q1": F.col("_q")[0], "median": F.col("_q")[1], "q3": F.col("_q")[2]})
    rows = [F.struct(F.lit(name).alias("statistic"), F.when(~F.col("_is_date"), F.col(name)).alias("number_value"),
                     F.when(F.col("_is_date"), F.date_from_unix_date(F.floor(name).cast("int"))).alias("date_value"))
            for name in PROFILE_STATISTICS]
    rows.append(F.struct(F.lit("n_missing").alias("statistic"), F.col("n_missing").cast("double").alias("number_value"),
                         F.lit(None).cast("date").alias("date_value")))
    return stats.select(F.lit(table_name).alias("table_name"), *keys, "column_name", F.inline(F.array(*rows)))


def site_water_year_coverage(readings: DataFrame) -> DataFrame:
    """Rows, days with data, missing values and time span per station and water year.

    Days are counted from a per-day aggregate instead of a distinct aggregate.
    """
    day = utc_clock("date_time").cast("date")
    per_day = (readings.groupBy("site_no", day.alias("day"))
               .agg(F.count(F.lit(1)).alias("n"),
                    count_null("x_00010_00000").alias("mt"),
                    count_null("x_00060_00000").alias("md"),
                    count_null("x_00065_00000").alias("ms"),
                    F.min("date_time").alias("t0"), F.max("date_time").alias("t1")))
    return (per_day.groupBy("site_no", water_year("day").alias("wy"))
            .agg(F.sum("n").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_days"),
                 F.sum("mt").cast("long").alias("n_missing_temp"),
                 F.sum("md").cast("long").alias("n_missing_discharge"),
                 F.sum("ms").cast("long").alias("n_missing_stage"),
                 F.min("t0").alias("first_time"), F.max("t1").alias("last_time")))


def missing_months_report(readings: DataFrame) -> DataFrame:
    """UTC calendar months inside each station's record without any reading.

    The months present are reduced to one row per station and month before
    the per-station month range is generated, so the work after the scan is
    proportional to station-months.
    """
    present = (readings.groupBy("site_no", month_start_date(utc_clock("date_time"))
                                .alias("month_start")).agg(F.count(F.lit(1)).alias("_n")))
    spans = present.groupBy("site_no").agg(F.min("month_start").alias("m0"),
                                           F.max("month_start").alias("m1"))
    every = spans.select("site_no", F.explode(
        F.sequence("m0", "m1", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    return every.join(present.select("site_no", "month_start"), ["site_no", "month_start"],
                      "left_anti")


READING_KEY = ("site_no", "date_time")


def repeated_reading_keys(readings: DataFrame) -> DataFrame:
    """Station instants with two or more rows, and how many.

    Only the two key columns are shuffled, after a map-side partial count, so
    this pass costs a small fraction of moving the full readings.
    """
    return (readings.groupBy(*READING_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") >= 2))


def duplicate_reading_keys(readings: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Station instants delivered more than once, and how many distinct versions.

    The full rows of repeated keys only (``repeated``, from
    :func:`repeated_reading_keys`) are brought together.  The versions are
    then counted on those rows, shuffled once on (station, instant), with both
    groupings reusing that partitioning.  Grouping treats NULLs as equal and
    compares text exactly.
    """
    cols = readings.columns
    if repeated is None:
        repeated = repeated_reading_keys(readings)
    keys = repeated.select(*(F.col(k).alias(f"_k_{k}") for k in READING_KEY))
    match = [readings[k].eqNullSafe(keys[f"_k_{k}"]) for k in READING_KEY]
    rows = readings.join(keys, match, "left_semi").repartition(*READING_KEY)
    versions = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy(*READING_KEY)
            .agg(F.sum("_n").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_versions"))
            .withColumn("is_revision", F.col("n_versions") > 1))


def reading_qualifier_counts(readings: DataFrame,
                             codes: Sequence[str] = READING_CODES) -> DataFrame:
    """Rows per station, parameter and qualifier (NULL its own group) and null values."""
    long = series_long(readings, codes, keep=("site_no",))
    return (long.groupBy("site_no", "parameter_cd", "qualifier")
            .agg(F.count(F.lit(1)).alias("n_rows"), count_null("value").alias("n_null_value")))


def stage_flow_coverage(stage_readings: DataFrame, flow_rows: DataFrame,
                        sites: DataFrame) -> DataFrame:
    """Per weir of ``sites``: flow days, stage days, days with both and days with only one.

    A weir without a readable day has zeros.
    """
    fd = flow_rows.groupBy("site_no", "day").agg(F.lit(True).alias("has_flow"))
    sd = stage_readings.groupBy("site_no", "day").agg(F.lit(True).alias("has_stage"))
    both = fd.join(sd, ["site_no", "day"], "full")
    f = F.coalesce("has_flow", F.lit(False))
    s = F.coalesce("has_stage", F.lit(False))
    counts = both.groupBy("site_no").agg(
        F.count_if(f).alias("n_flow_days"), F.count_if(s).alias("n_stage_days"),
        F.count_if(f & s).alias("n_both"), F.count_if(f & ~s).alias("n_flow_only"),
        F.count_if(s & ~f).alias("n_stage_only"))
    site = sites.select(F.col("site_no").alias("site")).distinct()
    return (site.join(counts, site["site"].eqNullSafe(counts["site_no"]), "left")
            .select(F.col("site").alias("site_no"),
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in counts.columns[1:]]))
