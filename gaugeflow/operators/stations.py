"""Station readings: selection, labelling, catalogues and the modelling table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.calendar import utc_clock, water_year
from gaugeflow.sources.tables import READING_CODES, qualifier_column, value_column

# Readable labels of the parameter codes used for column names
# (code: label), as in the public water-data conventions.
PARAMETER_LABELS = {
    "00010": "Wtemp",
    "00060": "Flow",
    "00065": "GH",
    "00095": "SpecCond",
    "72137": "TDA_Flow",
    "72295": "Velocity",
    "63680": "Turb",
}
# Suffix of instantaneous values; daily means carry no suffix.
INSTANT_SUFFIX = "_Inst"


def instant_label(code: str) -> str:
    """Column label of an instantaneous parameter, such as ``Flow_Inst``."""
    return PARAMETER_LABELS[code] + INSTANT_SUFFIX


def series_long(readings: DataFrame, codes: Sequence[str] = READING_CODES,
                keep: Sequence[str] = ("site_no", "date_time")) -> DataFrame:
    """Unpivot the wide readings to one row per reading and parameter.

    Columns: ``keep``, ``parameter_cd``, ``value``, ``qualifier``.
    """
    items = F.array(*[
        F.struct(F.lit(c).alias("parameter_cd"), F.col(value_column(c)).alias("value"),
                 F.col(qualifier_column(c)).alias("qualifier"))
        for c in codes])
    return readings.select(*keep, F.inline(items))


def clean_station_readings(readings: DataFrame) -> DataFrame:
    """Per-reading table with water year and labelled temperature, flow and stage."""
    cols = [F.col("site_no"), F.col("agency_cd"), utc_clock("date_time").alias("date_time"),
            water_year(utc_clock("date_time").cast("date")).alias("water_year")]
    for code in ("00010", "00060", "00065"):
        label = instant_label(code).lower()
        cols.append(F.col(value_column(code)).alias(label))
        cols.append(F.col(qualifier_column(code)).alias(f"{label}_cd"))
    return readings.select(*cols)


def select_readings(readings: DataFrame, site_codes: Sequence[str] | None = None,
                    codes: Sequence[str] = ("00010", "00060", "00065"),
                    start: str | None = None, end: str | None = None) -> DataFrame:
    """Readings of chosen sites and UTC date range; a value and qualifier per code.

    Empty bounds are open.  The inclusive UTC dates become the instant range
    [start 00:00Z, day after end 00:00Z) on ``date_time`` itself, which folds to
    constants, so both the site list and the time range reach the Parquet scan
    as pushed filters and row groups outside them are skipped.
    """
    out = readings
    if site_codes:
        out = out.where(F.col("site_no").isin(list(site_codes)))
    if start:
        out = out.where(F.col("date_time") >= utc_midnight(start))
    if end:
        out = out.where(F.col("date_time") < utc_midnight(end, days_after=1))
    cols = ["site_no", "date_time"]
    for c in codes:
        cols += [value_column(c), qualifier_column(c)]
    return out.select(*cols)


def utc_midnight(day: str, days_after: int = 0):
    """The instant starting a UTC day given as ``YYYY-MM-DD`` text, whatever the session zone."""
    d = F.date_add(F.lit(day).cast("date"), days_after)
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0),
                            F.lit(0), F.lit("UTC"))


def series_catalog(readings: DataFrame, codes: Sequence[str] = READING_CODES) -> DataFrame:
    """Per site and parameter with a value: first and last UTC date and count."""
    long = series_long(readings, codes).where(F.col("value").isNotNull())
    day = utc_clock("date_time").cast("date")
    return (long.groupBy("site_no", "parameter_cd")
            .agg(F.min(day).alias("begin_date"), F.max(day).alias("end_date"),
                 F.count(F.lit(1)).alias("n")))


def station_inventory(sites: DataFrame, readings: DataFrame,
                      codes: Sequence[str] = READING_CODES) -> DataFrame:
    """Every catalogued site with its series; sites without series appear once."""
    catalog = series_catalog(readings, codes)
    base = sites.select("site_no", "station_nm", "site_tp_cd", "dec_lat_va", "dec_long_va")
    return (base.join(catalog, "site_no", "left")
            .withColumn("n", F.coalesce("n", F.lit(0)).cast("long")))


def select_daily_values(daily_values: DataFrame, parameter_codes: DataFrame,
                        site_codes: Sequence[str] | None = None,
                        parameter_cd: str = "00060", stat_cd: str = "00003") -> DataFrame:
    """Published daily values of chosen gauges and parameter, labelled, repeats once.

    The parameter catalogue is small, but nothing bounds it, so the join is
    left to the adaptive planner: it broadcasts the catalogue only when its
    measured size is under the broadcast threshold.
    """
    rows = daily_values.where((F.col("parameter_cd") == parameter_cd)
                              & (F.col("stat_cd") == stat_cd))
    if site_codes:
        rows = rows.where(F.col("site_no").isin(list(site_codes)))
    labels = parameter_codes.select("parameter_cd", F.col("short_label").alias("label"))
    return (rows.distinct()
            .join(labels, "parameter_cd", "left")
            .select("site_no", "agency_cd", "obs_date",
                    water_year("obs_date").alias("water_year"), "label", "value", "value_cd"))


def daily_values_catalog(daily_values: DataFrame) -> DataFrame:
    """Per gauge, parameter and statistic: period, days with a value and row count.

    Distinct days are counted by a two-level aggregation (per day first) rather
    than a distinct aggregate, which would expand every row.
    """
    per_day = (daily_values
               .groupBy("site_no", "parameter_cd", "stat_cd", "obs_date")
               .agg(F.count(F.lit(1)).alias("rows"), F.count("value").alias("values")))
    return (per_day.groupBy("site_no", "parameter_cd", "stat_cd")
            .agg(F.min("obs_date").alias("begin_date"), F.max("obs_date").alias("end_date"),
                 F.count_if(F.col("values") > 0).cast("long").alias("n_days"),
                 F.sum("rows").cast("long").alias("n_rows")))


def _earliest_at_max(value: str, when: str):
    """Aggregate giving the earliest ``when`` among rows holding the largest ``value``."""
    return F.min_by(F.col(when), F.struct((-F.col(value)).alias("neg"), F.col(when)))


def annual_peak_daily_discharge(daily_values: DataFrame) -> DataFrame:
    """Largest daily mean discharge per gauge and water year, and its earliest day."""
    rows = daily_values.where((F.col("parameter_cd") == "00060") & (F.col("stat_cd") == "00003")
                              & F.col("value").isNotNull())
    per_day = rows.groupBy("site_no", "obs_date").agg(F.max("value").alias("value"))
    return (per_day.withColumn("wy", water_year("obs_date"))
            .groupBy("site_no", "wy")
            .agg(_earliest_at_max("value", "obs_date").alias("peak_date"),
                 F.max("value").alias("peak_value"),
                 F.count(F.lit(1)).alias("n_days")))


def annual_peak_instantaneous_discharge(readings: DataFrame) -> DataFrame:
    """Largest instantaneous discharge per station and water year, and its earliest time."""
    q = value_column("00060")
    rows = readings.where(F.col(q).isNotNull())
    wy = water_year(utc_clock("date_time").cast("date"))
    return (rows.groupBy("site_no", wy.alias("wy"))
            .agg(_earliest_at_max(q, "date_time").alias("peak_time"),
                 F.max(q).alias("peak_discharge"),
                 F.count(F.lit(1)).alias("n_readings")))


def gauge_daily_flow(daily_values: DataFrame, gauge: str) -> DataFrame:
    """One gauge's daily mean discharge rows, exact repeats once."""
    return (daily_values
            .where((F.col("site_no") == gauge) & (F.col("parameter_cd") == "00060")
                   & (F.col("stat_cd") == "00003"))
            .distinct()
            .select(F.col("obs_date").alias("day"), F.col("value").alias("gauge_flow")))


def model_table(daily: DataFrame, daily_values: DataFrame, gauge: str = "11999501") -> DataFrame:
    """Daily inundation rows with the upstream gauge's flow on the same day.

    The gauge side is one station's daily record; the join is left to the
    adaptive planner, which broadcasts it when its measured size is small and
    falls back to a sort-merge join otherwise.
    """
    g = gauge_daily_flow(daily_values, gauge)
    return (daily.join(g, "day", "left")
            .select("site_no", "day", "flow", "stage", "inund_days", "inundation",
                    F.lit(gauge).alias("gauge_site_no"),
                    water_year("day").alias("gauge_wy"), "gauge_flow"))


def readings_preview(readings: DataFrame, n: int = 6) -> DataFrame:
    """The first ``n`` readings of each station in time order, ranked from 1.

    ``row_number() <= n`` lets Spark insert a per-task group limit before the
    shuffle, so each task sends at most ``n`` rows per station.
    """
    w = Window.partitionBy("site_no").orderBy("date_time")
    return (readings.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("site_no", "rank", "date_time", value_column("00010"),
                    value_column("00060"), value_column("00065")))
