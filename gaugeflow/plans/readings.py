"""Station reading jobs: rollups, catalogues, profiles and published daily values.

Every function takes ``(spark, data_dir)`` and reads ``uv_readings`` (and the
small catalogues) from ``data_dir``.  The readings are the large table: each
job scans only the columns it needs and aggregates with map-side partial
aggregation, so a station holding a large share of all rows is reduced in
every scan task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.functions.calendar import day_of_water_year, water_year
from gaugeflow.operators import quality, resample, stations
from gaugeflow.plans.common import prepare, write_and_reload
from gaugeflow.session import new_run_dir
from gaugeflow.sources import tables


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return tables.uv_readings(spark, data_dir)


def resample_hourly(spark: SparkSession, data_dir: str, skip_nulls: bool = False) -> DataFrame:
    return resample.resample(readings(spark, data_dir), "hour", skip_nulls)


def resample_daily(spark: SparkSession, data_dir: str, skip_nulls: bool = False) -> DataFrame:
    return resample.resample(readings(spark, data_dir), "day", skip_nulls)


def resample_monthly(spark: SparkSession, data_dir: str, skip_nulls: bool = False) -> DataFrame:
    return resample.resample(readings(spark, data_dir), "month", skip_nulls)


def write_rollups(rollups: DataFrame, out_dir: str) -> str:
    """Write the rollups as one table per grain (``grain=hour|day|month`` folders)."""
    rollups.write.mode("overwrite").partitionBy("grain").parquet(out_dir)
    return out_dir


def read_rollups(spark: SparkSession, path: str) -> DataFrame:
    schema = ("site_no STRING, bucket_start TIMESTAMP_NTZ, n_readings BIGINT, "
              "mean_temp DOUBLE, mean_discharge DOUBLE, mean_stage DOUBLE, grain STRING")
    return spark.read.schema(schema).parquet(path).select(
        "site_no", "grain", "bucket_start", "n_readings", "mean_temp", "mean_discharge",
        "mean_stage")


def station_rollups(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly, daily and monthly means of all stations, written as three tables."""
    out = out_dir or new_run_dir(spark, "station_rollups")
    write_rollups(resample.station_rollups(readings(spark, data_dir)), out)
    return read_rollups(spark, out)


def clean_station_readings(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Write the readable per-reading table and return it as written."""
    clean = stations.clean_station_readings(readings(spark, data_dir))
    return write_and_reload(spark, clean, "clean_station_readings", out_dir)


def daily_means_with_water_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = resample.resample(readings(spark, data_dir), "day")
    return daily.select("site_no", "day", water_year("day").alias("wy"),
                        day_of_water_year("day").alias("dowy"),
                        "mean_temp", "mean_discharge", "mean_stage")


def site_water_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.site_water_year_coverage(readings(spark, data_dir))


def missing_months_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_months_report(readings(spark, data_dir))


def duplicate_reading_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station instants delivered more than once, telling repeats from revisions.

    The repeated keys are found first on the key columns alone and written to
    the shared folder, so the join with the full readings is planned from their size.
    """
    r = readings(spark, data_dir)
    repeated = write_and_reload(spark, quality.repeated_reading_keys(r), "repeated_reading_keys")
    return quality.duplicate_reading_keys(r, repeated)


def reading_qualifier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reading_qualifier_counts(readings(spark, data_dir))


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_profile_approx(readings(spark, data_dir))


def annual_peak_instantaneous_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.annual_peak_instantaneous_discharge(readings(spark, data_dir))


def readings_preview(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    return stations.readings_preview(readings(spark, data_dir), n)


def select_readings(spark: SparkSession, data_dir: str, site_codes: Sequence[str] | None = None,
                    codes: Sequence[str] = ("00010", "00060", "00065"),
                    start: str | None = None, end: str | None = None) -> DataFrame:
    return stations.select_readings(readings(spark, data_dir), site_codes, codes, start, end)


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.series_catalog(readings(spark, data_dir))


def station_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.station_inventory(tables.sites(spark, data_dir), readings(spark, data_dir))


def select_daily_values(spark: SparkSession, data_dir: str,
                        site_codes: Sequence[str] | None = None,
                        parameter_cd: str = "00060", stat_cd: str = "00003") -> DataFrame:
    prepare(spark)
    return stations.select_daily_values(tables.daily_values(spark, data_dir),
                                        tables.parameter_codes(spark, data_dir),
                                        site_codes, parameter_cd, stat_cd)


def daily_values_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.daily_values_catalog(tables.daily_values(spark, data_dir))


def annual_peak_daily_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.annual_peak_daily_discharge(tables.daily_values(spark, data_dir))


def snake_case_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned names of every column of the daily inundation table and the raw tables' files.

    One row per table and column position: the original name and its
    snake_case form, collisions within a table made unique.
    """
    from gaugeflow.operators.columns import clean_names
    from gaugeflow.plans.inundation import daily_inundation
    frames = {name: spark.read.parquet(tables.table_path(data_dir, name))
              for name in ("uv_readings", "weir_stage", "bypass_flow", "daily_values")}
    frames["inundation_days"] = daily_inundation(spark, data_dir)
    rows = []
    for table, df in frames.items():
        for pos, (orig, clean) in enumerate(zip(df.columns, clean_names(df.columns)), start=1):
            rows.append((table, pos, orig, clean))
    return spark.createDataFrame(
        rows, "table_name STRING, position INT, column_name STRING, clean_name STRING")
