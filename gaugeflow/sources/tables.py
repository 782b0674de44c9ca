"""Readers for the landed gauge tables, always with an explicit schema.

Schema inference is never used: it turns site codes such as ``06000001`` and
parameter codes such as ``00060`` into numbers and loses the leading zeros.
Each table is one Parquet dataset (a file or a folder) named ``<table>.parquet``
inside a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Measures carried by the instantaneous readings: parameter code and column stem.
READING_CODES = ("00010", "00060", "00065", "72137")
# Measures the rollups average: temperature, discharge and stage.
ROLLUP_MEASURES = (
    ("x_00010_00000", "mean_temp"),
    ("x_00060_00000", "mean_discharge"),
    ("x_00065_00000", "mean_stage"),
)


def value_column(code: str) -> str:
    """Name of the value column of a parameter code in ``uv_readings``."""
    return f"x_{code}_00000"


def qualifier_column(code: str) -> str:
    """Name of the qualifier column of a parameter code in ``uv_readings``."""
    return f"x_{code}_00000_cd"


def _reading_fields():
    fields = [
        T.StructField("site_no", T.StringType()),
        T.StructField("agency_cd", T.StringType()),
        T.StructField("date_time", T.TimestampType()),
        T.StructField("tz_cd", T.StringType()),
    ]
    for code in READING_CODES:
        fields.append(T.StructField(value_column(code), T.DoubleType()))
        fields.append(T.StructField(qualifier_column(code), T.StringType()))
    return fields


SCHEMAS: dict[str, T.StructType] = {
    "uv_readings": T.StructType(_reading_fields()),
    "uv_deliveries": T.StructType([
        T.StructField("site_no", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("date_time", T.TimestampType()),
        *[T.StructField(column, T.DoubleType()) for column, _ in ROLLUP_MEASURES],
    ]),
    "weir_stage": T.StructType([
        T.StructField("site_no", T.StringType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("point", T.DoubleType()),
        T.StructField("qual", T.IntegerType()),
        T.StructField("remark", T.StringType()),
    ]),
    "bypass_flow": T.StructType([
        T.StructField("site_no", T.StringType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("flow", T.DoubleType()),
        T.StructField("flow_cd", T.StringType()),
        T.StructField("agency_cd", T.StringType()),
    ]),
    "daily_values": T.StructType([
        T.StructField("site_no", T.StringType()),
        T.StructField("agency_cd", T.StringType()),
        T.StructField("parameter_cd", T.StringType()),
        T.StructField("stat_cd", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("value_cd", T.StringType()),
    ]),
    "sites": T.StructType([
        T.StructField("site_no", T.StringType()),
        T.StructField("agency_cd", T.StringType()),
        T.StructField("station_nm", T.StringType()),
        T.StructField("site_tp_cd", T.StringType()),
        T.StructField("dec_lat_va", T.DoubleType()),
        T.StructField("dec_long_va", T.DoubleType()),
        T.StructField("tz_cd", T.StringType()),
        T.StructField("drain_area_va", T.DoubleType()),
    ]),
    "parameter_codes": T.StructType([
        T.StructField("parameter_cd", T.StringType()),
        T.StructField("parameter_nm", T.StringType()),
        T.StructField("parameter_unit", T.StringType()),
        T.StructField("short_label", T.StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one gauge table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def uv_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "uv_readings")


def weir_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weir_stage")


def bypass_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bypass_flow")


def daily_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_values")


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sites")


def parameter_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "parameter_codes")
