"""Weir jobs: ingest, daily stage, the inundation table and its annual summaries.

Every function takes ``(spark, data_dir)`` (plus optional parameters), reads
the weir tables from ``data_dir`` and returns a DataFrame.  Jobs whose purpose
is a written table write it under the shared checkpoint root (or ``out_dir``)
and return the table as written.

Plan shape at scale: raw stage lines are reduced to weir-days by a partial
aggregation before the first shuffle; the flow join and both windows work on
weir-days hash partitioned by weir, so the expensive part of every job is one
scan of ``weir_stage`` with pushed-down column pruning.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow.functions.calendar import water_calendar
from gaugeflow.operators import annual, events, quality, resample, stations
from gaugeflow.operators.inundation import (DEFAULT_CREST, DEFAULT_TAIL_FLOW,
                                            INUNDATION_COLUMNS, inundation_counter,
                                            inundation_table, join_flow_stage, run_length)
from gaugeflow.operators.weir import (DEFAULT_FILL, STAGE_COLUMNS, FLOW_COLUMNS,
                                      daily_max_stage as daily_max_stage_op, daily_flow,
                                      tag_bypass_flow, tag_weir_stage)
from gaugeflow.plans.common import flow_rows, prepare, stage_readings, write_and_reload
from gaugeflow.session import new_run_dir
from gaugeflow.sources import tables
from gaugeflow.sources.csv import read_csv, write_csv, write_numbered_csv

log = logging.getLogger(__name__)


@dataclass
class IngestResult:
    """Where an ingest wrote its tables and how many rows it quarantined."""

    parsed_path: str
    quarantine_path: str
    n_quarantined: int


def _ingest(tagged: DataFrame, out_dir: str) -> IngestResult:
    # One pass over the input writes both outcomes, split into two folders.
    status = F.when(F.col("parsed"), "parsed").otherwise("quarantined")
    tagged.withColumn("status", status).drop("parsed").write.mode("overwrite") \
        .partitionBy("status").parquet(out_dir)
    spark = tagged.sparkSession
    parsed_path = f"{out_dir}/status=parsed"
    quarantine_path = f"{out_dir}/status=quarantined"
    n_bad = spark.read.schema("status STRING").parquet(out_dir).where("status = 'quarantined'").count()
    return IngestResult(parsed_path, quarantine_path, n_bad)


def ingest_weir_stage(spark: SparkSession, raw: DataFrame, out_dir: str) -> IngestResult:
    """Parse weir stage lines, writing parsed rows and quarantined lines in one pass."""
    result = _ingest(tag_weir_stage(raw), out_dir)
    log.info("weir_stage: %d lines with unreadable time quarantined", result.n_quarantined)
    return result


def ingest_bypass_flow(spark: SparkSession, raw: DataFrame, out_dir: str) -> IngestResult:
    """Parse bypass flow rows, writing parsed rows and quarantined rows in one pass."""
    result = _ingest(tag_bypass_flow(raw), out_dir)
    log.info("bypass_flow: %d rows with unreadable day quarantined", result.n_quarantined)
    return result


def _reload_parsed(spark: SparkSession, out_dir: str, raw_schema, cols: list[str]) -> DataFrame:
    # Filtering the whole table also holds where no row was parsed and its folder is missing.
    extra = {"reading_time": T.TimestampNTZType(), "day": T.DateType(), "status": T.StringType()}
    fields = list(raw_schema.fields) + [T.StructField(k, v) for k, v in extra.items()]
    rows = spark.read.schema(T.StructType(fields)).parquet(out_dir)
    return rows.where(F.col("status") == "parsed").select(*cols)


def weir_stage_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed weir stage table (written), with unreadable lines quarantined."""
    prepare(spark)
    out = out_dir or new_run_dir(spark, "weir_stage_ingest")
    ingest_weir_stage(spark, tables.weir_stage(spark, data_dir), out)
    return _reload_parsed(spark, out, tables.SCHEMAS["weir_stage"], STAGE_COLUMNS)


def bypass_flow_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed bypass flow table (written), with unreadable days quarantined."""
    prepare(spark)
    out = out_dir or new_run_dir(spark, "bypass_flow_ingest")
    ingest_bypass_flow(spark, tables.bypass_flow(spark, data_dir), out)
    return _reload_parsed(spark, out, tables.SCHEMAS["bypass_flow"], FLOW_COLUMNS)


def daily_stage(spark: SparkSession, data_dir: str, fill: float = DEFAULT_FILL) -> DataFrame:
    prepare(spark)
    return daily_max_stage_op(stage_readings(spark, data_dir), fill)


def daily_max_stage(spark: SparkSession, data_dir: str, fill: float = DEFAULT_FILL) -> DataFrame:
    """Daily maximum stage per weir, filled when no valid reading exists."""
    return daily_stage(spark, data_dir, fill)


DAILY_STAGE_CSV_SCHEMA_DDL = ("site_no STRING, day DATE, max_stage DOUBLE, stage_filled DOUBLE, "
                              "n_rows BIGINT, n_missing BIGINT")


def export_daily_max_stage_csv(spark: SparkSession, data_dir: str, fill: float = DEFAULT_FILL,
                               out_dir: str | None = None) -> DataFrame:
    """Write the daily maximum and filled stage per weir as CSV; return the files' rows.

    This is the table to inspect before the counter: days whose readings
    were all missing show ``NA`` as maximum and the fill value as filled
    stage.  Rows are range partitioned on weir and day, so the part files in
    order hold the table in weir and day order.
    """
    path = out_dir or new_run_dir(spark, "daily_max_stage_csv")
    days = daily_stage(spark, data_dir, fill)
    write_csv(days.repartitionByRange("site_no", "day").sortWithinPartitions("site_no", "day"),
              path)
    return read_csv(spark, path, T.StructType.fromDDL(DAILY_STAGE_CSV_SCHEMA_DDL))


def daily_table(spark: SparkSession, data_dir: str, crest: float = DEFAULT_CREST,
                tail_flow: float = DEFAULT_TAIL_FLOW, fill: float = DEFAULT_FILL) -> DataFrame:
    """The daily inundation table with the internal ``stage_is_filled`` flag."""
    prepare(spark)
    return inundation_table(stage_readings(spark, data_dir), flow_rows(spark, data_dir),
                            crest, tail_flow, fill)


def daily_inundation(spark: SparkSession, data_dir: str, crest: float = DEFAULT_CREST,
                     tail_flow: float = DEFAULT_TAIL_FLOW, fill: float = DEFAULT_FILL) -> DataFrame:
    """The daily inundation table, not written."""
    return daily_table(spark, data_dir, crest, tail_flow, fill).select(*INUNDATION_COLUMNS)


def inundation_days(spark: SparkSession, data_dir: str, crest: float = DEFAULT_CREST,
                    tail_flow: float = DEFAULT_TAIL_FLOW, fill: float = DEFAULT_FILL,
                    out_dir: str | None = None) -> DataFrame:
    """Write the daily inundation table and return it as written."""
    daily = daily_inundation(spark, data_dir, crest, tail_flow, fill)
    return write_and_reload(spark, daily, "inundation_days", out_dir)


INUNDATION_CSV_SCHEMA_DDL = ("site_no STRING, day DATE, flow DOUBLE, stage DOUBLE, run BIGINT, "
                             "inund_days BIGINT, inundation INT")


def export_inundation_days_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               **params) -> DataFrame:
    """Write the daily inundation table as CSV for analysts and return the files' rows.

    Header, days as ``YYYY-MM-DD`` and ``NA`` for a missing flow.  Rows are
    range partitioned on weir and day, so the part files read in order give
    the table in weir and day order, and a weir with a long record is split
    over several tasks instead of one.
    """
    path = out_dir or new_run_dir(spark, "inundation_days_csv")
    daily = daily_inundation(spark, data_dir, **params)
    write_csv(daily.repartitionByRange("site_no", "day").sortWithinPartitions("site_no", "day"),
              path)
    return read_csv(spark, path, T.StructType.fromDDL(INUNDATION_CSV_SCHEMA_DDL))


def overtopping_run_length(spark: SparkSession, data_dir: str, crest: float = DEFAULT_CREST,
                           fill: float = DEFAULT_FILL) -> DataFrame:
    """Consecutive days up to each weir day with stage at or above the crest."""
    prepare(spark)
    days = join_flow_stage(daily_flow(flow_rows(spark, data_dir)),
                           daily_max_stage_op(stage_readings(spark, data_dir), fill), fill)
    return (run_length(days, crest)
            .select("site_no", "day", "stage", (F.col("stage") >= F.lit(crest)).alias("at_crest"),
                    F.col("run").cast("long").alias("run")))


def annual_max_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual.annual_max_duration(daily_inundation(spark, data_dir))


def annual_inundated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual.annual_inundated_days(daily_inundation(spark, data_dir))


def overtopping_summary(spark: SparkSession, data_dir: str, crest: float = DEFAULT_CREST) -> DataFrame:
    return annual.overtopping_summary(daily_inundation(spark, data_dir), crest)


def inundation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual.inundation_summary(daily_inundation(spark, data_dir))


def inundated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual.inundated_days(daily_inundation(spark, data_dir))


def annual_peak_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual.annual_peak_ties(daily_inundation(spark, data_dir))


def inundation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual.inundation_episodes(daily_inundation(spark, data_dir))


def inundation_timing_by_dowy(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual.inundation_timing_by_dowy(daily_inundation(spark, data_dir))


def record_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual.record_extent(daily_table(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact profile of flow, stage and counter of the daily table, per weir."""
    return quality.column_profile(daily_inundation(spark, data_dir))


def overtopping_timing(spark: SparkSession, data_dir: str, crest: float = DEFAULT_CREST) -> DataFrame:
    return events.overtopping_timing(daily_stage(spark, data_dir), crest)


def overtopping_days(spark: SparkSession, data_dir: str, crest: float = DEFAULT_CREST) -> DataFrame:
    return events.overtopping_days(daily_stage(spark, data_dir), crest)


def overtopping_event_count(spark: SparkSession, data_dir: str, crest: float = DEFAULT_CREST,
                            count_first_event: bool = False) -> DataFrame:
    over = events.overtopping_days(daily_stage(spark, data_dir), crest)
    return events.overtopping_event_count(over, count_first_event)


def overtopping_events(spark: SparkSession, data_dir: str, crest: float = DEFAULT_CREST) -> DataFrame:
    return events.overtopping_events(daily_stage(spark, data_dir), crest)


def water_calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar labels of every distinct weir flow day."""
    prepare(spark)
    days = flow_rows(spark, data_dir).select("site_no", "day").distinct()
    return days.withColumns(water_calendar("day"))


def flood_peak_rows(spark: SparkSession, data_dir: str, skip_nulls: bool = False) -> DataFrame:
    return annual.flood_peaks(daily_inundation(spark, data_dir), skip_nulls)


def flood_peaks(spark: SparkSession, data_dir: str, skip_nulls: bool = False,
                out_dir: str | None = None) -> DataFrame:
    """Write the annual peak table and return it as written."""
    peaks = flood_peak_rows(spark, data_dir, skip_nulls)
    return write_and_reload(spark, peaks, "flood_peaks", out_dir)


FLOOD_PEAKS_CSV_SCHEMA_DDL = ("row_id BIGINT, site_no STRING, wy INT, day DATE, flow DOUBLE, "
                              "stage DOUBLE, inund_days BIGINT, inundation INT, "
                              "year_label STRING, doy INT, dowy INT")


def export_flood_peaks_numbered(spark: SparkSession, data_dir: str, skip_nulls: bool = False,
                                out_dir: str | None = None) -> DataFrame:
    """Write the annual peak table as one CSV with a leading 1-based row number.

    Rows are numbered in weir and water-year order; the table holds one row
    per weir and year, so numbering it in one ordered pass stays small.
    Returns the file's rows, row number included.
    """
    path = out_dir or new_run_dir(spark, "flood_peaks_csv")
    write_numbered_csv(flood_peak_rows(spark, data_dir, skip_nulls), path, ["site_no", "wy"])
    return read_csv(spark, path, T.StructType.fromDDL(FLOOD_PEAKS_CSV_SCHEMA_DDL))


def annual_summary_rows(spark: SparkSession, data_dir: str, crest: float = DEFAULT_CREST,
                        tail_flow: float = DEFAULT_TAIL_FLOW, fill: float = DEFAULT_FILL,
                        count_first_event: bool = False) -> DataFrame:
    """Per weir and water year: inundated days, timing, peak day and event count.

    The summary needs the daily stage twice (for the inundation table and for
    the event count) and the inundation table twice (for the inundated days
    and for the peaks).  Both are written once to the shared folder and read
    back, so the raw stage lines are scanned once, and a lost executor costs
    only the stage that read from these tables.
    """
    prepare(spark)
    stage_days = write_and_reload(
        spark, daily_max_stage_op(stage_readings(spark, data_dir), fill), "daily_stage")
    joined = join_flow_stage(daily_flow(flow_rows(spark, data_dir)), stage_days, fill)
    daily = write_and_reload(
        spark, inundation_counter(joined, crest, tail_flow).select(*INUNDATION_COLUMNS),
        "inundation_days")
    peaks = annual.flood_peaks(daily)
    over = events.overtopping_days(stage_days, crest)
    counts = events.overtopping_event_count(over, count_first_event)
    return annual.annual_flood_summary(daily, peaks, counts)


def annual_flood_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         **params) -> DataFrame:
    """Write the annual summary as a numbered CSV file and return its rows.

    The CSV holds a leading ``row_id`` in weir and water-year order; the
    returned rows are those of the summary without the id.
    """
    path = out_dir or new_run_dir(spark, "annual_flood_summary")
    rows = annual_summary_rows(spark, data_dir, **params)
    numbered = export_numbered_summary(spark, rows, path)
    return numbered.drop("row_id")


SUMMARY_SCHEMA_DDL = ("row_id BIGINT, site_no STRING, wy INT, days_inund BIGINT, "
                      "first_date_inund DATE, last_date_inund DATE, date_peak DATE, "
                      "flow_peak DOUBLE, stage_peak DOUBLE, inund_days_peak BIGINT, "
                      "n_events BIGINT")


def export_numbered_summary(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write the summary as one numbered CSV file and read it back."""
    from gaugeflow.sources.csv import read_csv
    write_numbered_csv(rows, path, ["site_no", "wy"])
    return read_csv(spark, path, T.StructType.fromDDL(SUMMARY_SCHEMA_DDL))


def export_annual_summary_numbered(spark: SparkSession, data_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """The annual summary CSV with row numbers, read back from the file."""
    path = out_dir or new_run_dir(spark, "annual_summary_csv")
    return export_numbered_summary(spark, annual_summary_rows(spark, data_dir), path)


def model_table(spark: SparkSession, data_dir: str, gauge: str = "11999501",
                out_dir: str | None = None) -> DataFrame:
    """Write the modelling table (daily inundation plus gauge flow) and return it."""
    daily = daily_inundation(spark, data_dir)
    out = stations.model_table(daily, tables.daily_values(spark, data_dir), gauge)
    return write_and_reload(spark, out, "model_table", out_dir)


MODEL_CSV_SCHEMA_DDL = ("site_no STRING, day DATE, flow DOUBLE, stage DOUBLE, inund_days BIGINT, "
                        "inundation INT, gauge_site_no STRING, gauge_wy INT, gauge_flow DOUBLE")


def export_model_table_csv(spark: SparkSession, data_dir: str, gauge: str = "11999501",
                           out_dir: str | None = None) -> DataFrame:
    """Write the modelling table as CSV (``NA`` for missing) and return the files' rows.

    Range partitioned on weir and day: the part files in order hold the table
    in weir and day order.
    """
    path = out_dir or new_run_dir(spark, "model_table_csv")
    out = stations.model_table(daily_inundation(spark, data_dir),
                               tables.daily_values(spark, data_dir), gauge)
    write_csv(out.repartitionByRange("site_no", "day").sortWithinPartitions("site_no", "day"),
              path)
    return read_csv(spark, path, T.StructType.fromDDL(MODEL_CSV_SCHEMA_DDL))


def resample_monthly_weir_stage(spark: SparkSession, data_dir: str,
                                skip_nulls: bool = False) -> DataFrame:
    prepare(spark)
    return resample.resample_monthly_weir_stage(stage_readings(spark, data_dir), skip_nulls)


def stage_flow_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return quality.stage_flow_coverage(stage_readings(spark, data_dir),
                                       flow_rows(spark, data_dir),
                                       tables.weir_stage(spark, data_dir).select("site_no").unionByName(
                                           tables.bypass_flow(spark, data_dir).select("site_no")))


def distinct_quality_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distinct_quality_codes(tables.weir_stage(spark, data_dir))


def quality_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_code_counts(tables.weir_stage(spark, data_dir))


def missing_stage_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_stage_count(tables.weir_stage(spark, data_dir))
