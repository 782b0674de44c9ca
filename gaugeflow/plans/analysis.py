"""Analyses of floods, tides and upstream flow, and profiles of the tables behind them.

Every function takes ``(spark, data_dir)`` (plus optional parameters) and
returns a DataFrame.  Raw readings are reduced to station-hours, station-years or
weir-days before anything is windowed, joined or fitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators import (columns, datum, discharge, inundation_model, quality, rating, record_extension, response,
                                 spikes, stations, weir)
from gaugeflow.operators import flood_frequency as frequency
from gaugeflow.operators.inundation import INUNDATION_COLUMNS, inundation_counter, join_flow_stage
from gaugeflow.plans.common import flow_rows, prepare, stage_readings, write_and_reload, write_parquet
from gaugeflow.plans.inundation import daily_inundation
from gaugeflow.session import new_run_dir
from gaugeflow.sources import tables


def tidally_filtered_discharge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every station's hourly discharge with the tide removed, and return it as written."""
    prepare(spark)
    filtered = discharge.tidally_filtered(tables.uv_readings(spark, data_dir))
    return write_and_reload(spark, filtered, "tidally_filtered_discharge", out_dir)


def flood_frequency(spark: SparkSession, data_dir: str, least_peaks: int = frequency.LEAST_PEAKS) -> DataFrame:
    """Discharge that each station's yearly flood peak exceeds once in 2 to 100 years on average."""
    prepare(spark)
    return frequency.flood_frequency(tables.uv_readings(spark, data_dir), least_peaks)


def gap_free_daily_stage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each weir's daily stage with outages bridged between measured days, and return it as written."""
    prepare(spark)
    bridged = weir.gap_free_daily_stage(weir.daily_max_stage(stage_readings(spark, data_dir)))
    return write_and_reload(spark, bridged, "gap_free_daily_stage", out_dir)


def upstream_flow_lag(spark: SparkSession, data_dir: str, gauge: str = "11999501") -> DataFrame:
    """How well each weir's bypass flow follows the upstream gauge's flow of 0 to 10 days earlier."""
    prepare(spark)
    return discharge.upstream_flow_lag(flow_rows(spark, data_dir), tables.daily_values(spark, data_dir), gauge)


def daily_flow_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gauge's usual range of discharge on every calendar day, to judge current flow against."""
    return discharge.daily_flow_statistics(tables.daily_values(spark, data_dir))


def extended_gauge_flow(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        least_days: int = record_extension.LEAST_DAYS,
                        least_correlation: float = record_extension.LEAST_CORRELATION) -> DataFrame:
    """Write every gauge's daily discharge with missing days estimated from another gauge, and return it as written.

    The record is written to ``<out_dir>/record``, the gauges that it borrows from to ``<out_dir>/donors``.
    """
    prepare(spark)
    out = out_dir or new_run_dir(spark, "extended_gauge_flow")
    # Both written, since the record and the donors come from them.
    flows = write_and_reload(spark, discharge.largest_daily_flow(tables.daily_values(spark, data_dir)), "flows",
                             f"{out}/flows")
    estimates = write_and_reload(spark, record_extension.estimate_missing_flow(flows, least_days, least_correlation),
                                 "estimates", f"{out}/estimates")
    write_parquet(record_extension.donors_used(estimates), f"{out}/donors")
    return write_and_reload(spark, record_extension.complete_record(flows, estimates), "record", f"{out}/record")


def level_stage_records(spark: SparkSession, readings: DataFrame, out_dir: str | None = None,
                        period_cost: float = datum.PERIOD_COST) -> DataFrame:
    """Write each station's daily stage on the level of its last period, and return it as written.

    The daily table is written to ``<out_dir>/stage``, the day and size of each jump to ``<out_dir>/jumps``.
    """
    prepare(spark)
    out = out_dir or new_run_dir(spark, "level_stage_records")
    levelled = write_and_reload(spark, datum.one_datum(datum.daily_mean_stage(readings), period_cost), "stage",
                                f"{out}/stage")
    write_parquet(datum.datum_jumps(levelled), f"{out}/jumps")
    return levelled


def inundation_probability_model(spark: SparkSession, data_dir: str, gauge: str = "11999501",
                                 out_dir: str | None = None) -> DataFrame:
    """Each weir day's probability of inundation by a model that has not seen its water year.

    The fits are written to ``<out_dir>/fits``.
    """
    out = out_dir or new_run_dir(spark, "inundation_probability_model")
    # Written, since the days are fitted and then predicted.
    days = write_and_reload(spark, inundation_model.days_with_gauge_flow(
        daily_inundation(spark, data_dir), tables.daily_values(spark, data_dir), gauge), "days", f"{out}/days")
    fits = write_and_reload(spark, inundation_model.fit_inundation_models(days), "fits", f"{out}/fits")
    return inundation_model.inundation_probability(days, fits)


def inundation_station_response(spark: SparkSession, data_dir: str, station_codes: Sequence[str] = ("11999017",),
                                days_around: int = 14) -> DataFrame:
    """Water temperature, discharge and stage at chosen stations before, during and after each inundation."""
    # Written, since episodes and inundated days both come from it.
    daily = write_and_reload(spark, daily_inundation(spark, data_dir), "inundation_days")
    return response.station_response(daily, tables.uv_readings(spark, data_dir), station_codes, days_around)


def discharge_from_stage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all readings' stage and discharge, missing discharge estimated from stage, and return them as written.

    Each station's rating is written to ``<out_dir>/ratings``.
    """
    prepare(spark)
    out = out_dir or new_run_dir(spark, "discharge_from_stage")
    readings = tables.uv_readings(spark, data_dir)
    ratings = write_and_reload(spark, rating.station_ratings(readings, tables.sites(spark, data_dir)), "ratings",
                               f"{out}/ratings")
    return write_and_reload(spark, rating.fill_discharge(readings, ratings), "readings", f"{out}/readings")


def stage_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single stage readings to be checked before they distort means and peaks."""
    prepare(spark)
    return spikes.stage_spikes(tables.uv_readings(spark, data_dir))


def table_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, quartiles, mean, maximum and missing values of four weir tables' number and date columns."""
    prepare(spark)
    stage = stage_readings(spark, data_dir)
    # Written, since both the profile and the modelling table need it.
    stage_days = write_and_reload(spark, weir.daily_max_stage(stage), "daily_stage")
    flow = flow_rows(spark, data_dir)
    daily = inundation_counter(join_flow_stage(weir.daily_flow(flow), stage_days)).select(*INUNDATION_COLUMNS)
    model = write_and_reload(spark, stations.model_table(daily, tables.daily_values(spark, data_dir)), "model_table")
    profiles = [
        quality.table_profile(stage, "weir_stage_ingest", ["day", "point", "qual"]),
        quality.table_profile(stage_days, "daily_max_stage", ["day", "stage_filled"]),
        quality.table_profile(flow, "bypass_flow_ingest", ["day", "flow"]),
        quality.table_profile(model, "model_table", ["day", "flow", "stage", "inund_days", "inundation", "gauge_flow"]),
    ]
    out = profiles[0]
    for profile in profiles[1:]:
        out = out.unionByName(profile)
    return out


def trim_reading_columns(spark: SparkSession, data_dir: str, positions: Sequence[int] = (1,), first: str = "agency_cd",
                         last: str = "x_00060_00000_cd",
                         names: Sequence[str] = ("site", "agency", "reading_time", "zone")) -> DataFrame:
    """Raw readings cut to chosen columns in the order their files store them, the leading ones renamed."""
    prepare(spark)
    stored = spark.read.parquet(tables.table_path(data_dir, "uv_readings"))
    return columns.trim_columns(stored, positions, first, last, names)
