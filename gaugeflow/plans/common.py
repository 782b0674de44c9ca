"""Helpers shared by the jobs: reading parsed inputs and writing tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators.weir import bypass_flow_days, weir_stage_readings
from gaugeflow.session import new_run_dir, use_utc
from gaugeflow.sources import tables


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings every job relies on (UTC calendar)."""
    return use_utc(spark)


def stage_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed weir stage readings (unreadable time text dropped)."""
    return weir_stage_readings(tables.weir_stage(spark, data_dir))


def flow_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed bypass flow rows (unreadable day text dropped)."""
    return bypass_flow_days(tables.bypass_flow(spark, data_dir))


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  mode: str = "overwrite") -> str:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_and_reload(spark: SparkSession, df: DataFrame, name: str,
                     out_dir: str | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table as written.

    ``out_dir`` defaults to a new folder under the shared checkpoint root.
    The reloaded table has no lineage back to the inputs, so later stages
    never recompute the job after an executor loss.
    """
    path = out_dir or new_run_dir(spark, name)
    write_parquet(df, path, partition_by)
    # The declared schema keeps partition values such as site codes as text.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
