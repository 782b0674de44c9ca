"""CSV exports of station data and reading them back.

Per-station exports write one folder per station with Spark's partitioned
writer; no task ever gathers a whole station.  Monthly means are bounded by
the calendar (twelve rows per station-year), so each station's months go
through one task and make exactly one file in month order.  Raw and labelled
readings are rebalanced on the station instead: adaptive execution splits a
busy station over several tasks of the advisory size and packs small stations
together, with no sampling pass over the input, and every file is sorted in
time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow.operators import resample, stations
from gaugeflow.plans.common import prepare
from gaugeflow.session import new_run_dir
from gaugeflow.sources import tables
from gaugeflow.sources.csv import read_csv, write_csv


def iso_utc_text(c: str):
    """UTC instant or zone-less UTC clock time as ``YYYY-MM-DDTHH:MM:SS[.ffffff]Z``."""
    ts = F.col(c)
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    frac = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    micros = F.unix_micros(ts.cast("timestamp"))
    return F.when(micros % 1_000_000 == 0, whole).otherwise(frac)


MEANS_COLUMNS = ["mean_temp", "mean_discharge", "mean_stage"]


def _means_schema(time_col: str, time_type: T.DataType = T.StringType()) -> T.StructType:
    return T.StructType([T.StructField(time_col, time_type)]
                        + [T.StructField(c, T.DoubleType()) for c in MEANS_COLUMNS])


MONTHLY_CSV_SCHEMA = _means_schema("date_time")
HOURLY_CSV_SCHEMA = _means_schema("date_time")
DAILY_CSV_SCHEMA = _means_schema("date", T.DateType())


def write_station_means_csv(means: DataFrame, time_text, time_col: str, out_dir: str) -> str:
    """One CSV per station (folder ``site_no=<code>``) of means in time order.

    ``time_text`` is the column expression written as the file's first
    column, ``time_col``.  A station's rows are bounded by the calendar (one
    per hour, day or month of its record), whatever the number of raw
    readings behind them, so each station's rows go through one task and
    make exactly one file.
    """
    rows = (means
            .select("site_no", time_text.alias(time_col), *MEANS_COLUMNS)
            .repartition("site_no")
            .sortWithinPartitions("site_no", time_col))
    return write_csv(rows, out_dir, partition_by=["site_no"])


def read_station_means_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField("site_no", T.StringType())])
    return read_csv(spark, path, full).select("site_no", *schema.fieldNames())


def write_monthly_means_csv(monthly: DataFrame, out_dir: str) -> str:
    """One CSV per station of monthly means, month starts as ISO UTC text."""
    return write_station_means_csv(monthly, iso_utc_text("month_start"), "date_time", out_dir)


def read_monthly_means_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_station_means_csv(spark, path, MONTHLY_CSV_SCHEMA)


def export_monthly_means_csv(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Write each station's monthly means as CSV and return the files' rows."""
    prepare(spark)
    out = out_dir or new_run_dir(spark, "monthly_means_csv")
    monthly = resample.resample(tables.uv_readings(spark, data_dir), "month")
    write_monthly_means_csv(monthly, out)
    return read_monthly_means_csv(spark, out)


def export_hourly_means_csv(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Write each station's hourly means as CSV and return the files' rows.

    Hour starts are ISO UTC text (``YYYY-MM-DDTHH:00:00Z``); a mean is ``NA``
    when any reading of the hour lacks the measure.
    """
    prepare(spark)
    out = out_dir or new_run_dir(spark, "hourly_means_csv")
    hourly = resample.resample(tables.uv_readings(spark, data_dir), "hour")
    write_station_means_csv(hourly, iso_utc_text("hour_start"), "date_time", out)
    return read_station_means_csv(spark, out, HOURLY_CSV_SCHEMA)


def export_daily_means_csv(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Write each station's daily means as CSV (UTC days as ``YYYY-MM-DD``)."""
    prepare(spark)
    out = out_dir or new_run_dir(spark, "daily_means_csv")
    daily = resample.resample(tables.uv_readings(spark, data_dir), "day")
    write_station_means_csv(daily, F.col("day"), "date", out)
    return read_station_means_csv(spark, out, DAILY_CSV_SCHEMA)


def raw_export_schema() -> T.StructType:
    fields = []
    for f in tables.SCHEMAS["uv_readings"].fields:
        dtype = T.StringType() if f.name == "date_time" else f.dataType
        fields.append(T.StructField(f.name, dtype))
    return T.StructType(fields)


def write_raw_readings_gzip(readings: DataFrame, out_dir: str) -> str:
    """Gzip CSV of every reading, one folder per station (``station=<code>``).

    The files keep every column, ``site_no`` included, so each file stands
    alone; the folder name repeats the station for partition pruning.
    """
    cols = [iso_utc_text(c).alias(c) if c == "date_time" else F.col(c)
            for c in readings.columns]
    rows = (readings.hint("rebalance", "site_no")
            .sortWithinPartitions("site_no", "date_time")
            .select(*cols, F.col("site_no").alias("station")))
    return write_csv(rows, out_dir, partition_by=["station"], compression="gzip")


def read_raw_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    schema = raw_export_schema()
    return read_csv(spark, path, schema).select(*schema.fieldNames())


def export_raw_readings_gzip(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Export all readings as per-station gzip CSV and return the files' rows."""
    prepare(spark)
    out = out_dir or new_run_dir(spark, "raw_readings_csv")
    write_raw_readings_gzip(tables.uv_readings(spark, data_dir), out)
    return read_raw_readings_csv(spark, out)


CLEAN_CSV_SCHEMA = T.StructType([
    T.StructField("site_no", T.StringType()), T.StructField("agency_cd", T.StringType()),
    T.StructField("date_time", T.TimestampNTZType()), T.StructField("water_year", T.IntegerType()),
    T.StructField("wtemp_inst", T.DoubleType()), T.StructField("wtemp_inst_cd", T.StringType()),
    T.StructField("flow_inst", T.DoubleType()), T.StructField("flow_inst_cd", T.StringType()),
    T.StructField("gh_inst", T.DoubleType()), T.StructField("gh_inst_cd", T.StringType()),
])


def write_clean_readings_gzip(clean: DataFrame, out_dir: str) -> str:
    """Gzip CSV of the labelled readings, one folder per station, in time order.

    UTC clock times are written as ISO text without a zone suffix.  A busy
    station is split over several tasks, and its files follow each other in time.
    """
    rows = (clean.repartitionByRange("site_no", "date_time")
            .sortWithinPartitions("site_no", "date_time")
            .withColumn("station", F.col("site_no")))
    return write_csv(rows, out_dir, partition_by=["station"], compression="gzip")


def export_clean_readings_gzip(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Write the labelled per-reading table as per-station gzip CSV; return the files' rows.

    Missing values are written as ``NA``; reading back, ``NA`` and empty
    fields are missing.
    """
    prepare(spark)
    out = out_dir or new_run_dir(spark, "clean_readings_csv")
    write_clean_readings_gzip(stations.clean_station_readings(tables.uv_readings(spark, data_dir)),
                              out)
    return read_csv(spark, out, CLEAN_CSV_SCHEMA).select(*CLEAN_CSV_SCHEMA.fieldNames())


GAUGE_FLOW_CSV_SCHEMA = T.StructType([
    T.StructField("site_no", T.StringType()), T.StructField("agency_cd", T.StringType()),
    T.StructField("obs_date", T.DateType()), T.StructField("water_year", T.IntegerType()),
    T.StructField("label", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("value_cd", T.StringType()),
])


def export_gauge_daily_flow_csv(spark: SparkSession, data_dir: str, gauge: str = "11999501",
                                out_dir: str | None = None) -> DataFrame:
    """Write one gauge's published daily mean discharge as CSV; return the files' rows.

    The rows are those of ``select_daily_values`` for the gauge (labelled,
    with water year, exact repeats once), range partitioned on the day so the
    part files in order hold the record in date order.
    """
    prepare(spark)
    out = out_dir or new_run_dir(spark, "gauge_daily_flow_csv")
    rows = stations.select_daily_values(tables.daily_values(spark, data_dir),
                                        tables.parameter_codes(spark, data_dir), [gauge])
    write_csv(rows.repartitionByRange("obs_date").sortWithinPartitions("obs_date"), out)
    return read_csv(spark, out, GAUGE_FLOW_CSV_SCHEMA)


def read_csv_with_na(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Round trip of the published daily values through a CSV export.

    The export writes ``NA`` for missing values; reading it back with the
    declared schema gives NULL for ``NA`` and empty fields and keeps codes
    such as ``00060`` and ``06000001`` as text.
    """
    prepare(spark)
    out = out_dir or new_run_dir(spark, "daily_values_csv")
    write_csv(tables.daily_values(spark, data_dir), out)
    return read_csv(spark, out, tables.SCHEMAS["daily_values"])
