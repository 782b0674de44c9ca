"""Weir stage and bypass flow: parsing, quarantine and daily reduction.

Raw weir stage arrives hourly (or faster) as logger lines with the time as
text.  Everything downstream works on one row per weir and day, so the first
step of every weir job is a partial-then-final aggregation to days: the
map-side partial aggregate collapses the raw lines before the shuffle, which
keeps the shuffle proportional to weir-days and not to raw lines, however
unevenly the lines are spread over weirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.aggregates import count_null_or_nan
from gaugeflow.functions.timeparse import nan_to_null, parse_mdy_hms, parse_ymd

DEFAULT_FILL = 10.0

STAGE_COLUMNS = ["site_no", "reading_time", "day", "point", "qual", "remark"]
FLOW_COLUMNS = ["site_no", "day", "flow", "flow_cd", "agency_cd"]


def tag_weir_stage(raw: DataFrame) -> DataFrame:
    """Raw stage lines with ``reading_time``, ``day`` and a ``parsed`` flag.

    Unreadable time text leaves ``reading_time`` NULL and ``parsed`` false;
    those lines belong in the quarantine, with their text kept.
    """
    ts = parse_mdy_hms("date_text")
    return (raw
            .withColumn("reading_time", ts)
            .withColumn("day", F.col("reading_time").cast("date"))
            .withColumn("point", nan_to_null("point"))
            .withColumn("parsed", F.col("reading_time").isNotNull()))


def weir_stage_readings(raw: DataFrame) -> DataFrame:
    """Parsed stage readings, one per readable input line, repeats kept."""
    return tag_weir_stage(raw).where("parsed").select(*STAGE_COLUMNS)


def weir_stage_rejects(raw: DataFrame) -> DataFrame:
    """Lines whose time text cannot be read, with their original text."""
    return (tag_weir_stage(raw).where(~F.col("parsed"))
            .select("site_no", "date_text", "point", "qual", "remark"))


def tag_bypass_flow(raw: DataFrame) -> DataFrame:
    return (raw
            .withColumn("day", parse_ymd("date_text"))
            .withColumn("flow", nan_to_null("flow"))
            .withColumn("parsed", F.col("day").isNotNull()))


def bypass_flow_days(raw: DataFrame) -> DataFrame:
    """Parsed daily flow rows, one per readable input row, repeats kept."""
    return tag_bypass_flow(raw).where("parsed").select(*FLOW_COLUMNS)


def bypass_flow_rejects(raw: DataFrame) -> DataFrame:
    return (tag_bypass_flow(raw).where(~F.col("parsed"))
            .select("site_no", "date_text", "flow", "flow_cd", "agency_cd"))


def daily_max_stage(stage: DataFrame, fill: float = DEFAULT_FILL,
                    keys: tuple[str, ...] = ("site_no",)) -> DataFrame:
    """Daily maximum stage per weir from parsed readings.

    ``max_stage`` is the largest non-null point of the day whatever the
    quality code says; ``stage_filled`` replaces a missing maximum with
    ``fill``.  ``n_rows`` and ``n_missing`` count the day's lines.
    """
    return (stage
            .groupBy(*keys, "day")
            .agg(F.max("point").alias("max_stage"),
                 F.count(F.lit(1)).alias("n_rows"),
                 count_null_or_nan("point").alias("n_missing"))
            .select(*keys, "day", "max_stage",
                    F.coalesce("max_stage", F.lit(float(fill))).alias("stage_filled"),
                    "n_rows", "n_missing"))


def daily_flow(flow_rows: DataFrame, keys: tuple[str, ...] = ("site_no",)) -> DataFrame:
    """One flow value per weir and day: the largest non-null of the day's rows.

    Exact repeats therefore count once, and a day with conflicting revisions
    keeps its highest flow.
    """
    return flow_rows.groupBy(*keys, "day").agg(F.max("flow").alias("flow"))


def gap_free_daily_stage(daily_stage: DataFrame, keys: tuple[str, ...] = ("site_no",)) -> DataFrame:
    """One row per weir and calendar day of its measured record, outages bridged by straight lines.

    ``gap_days`` is 0 on a measured day and otherwise the number of days without
    a measurement between the two measured days around it.  Each measured day
    generates the days up to the next one, so the absent days need no join.
    """
    w = Window.partitionBy(*keys).orderBy("day")
    measured = (daily_stage.where("max_stage IS NOT NULL").select(*keys, "day", "max_stage")
                .withColumn("_next", F.lead("max_stage").over(w))
                .withColumn("_days", F.coalesce(F.datediff(F.lead("day").over(w), "day"), F.lit(1))))
    days = measured.select("*", F.explode(F.sequence(F.lit(0), F.col("_days") - 1)).alias("_k"))
    line = F.col("max_stage") + (F.col("_next") - F.col("max_stage")) * F.col("_k") / F.col("_days")
    # Rounding must not leave the range of the two measured stages.
    within = F.greatest(F.least("max_stage", "_next"), F.least(line, F.greatest("max_stage", "_next")))
    return days.select(*keys, F.date_add("day", F.col("_k")).alias("day"),
                       F.when(F.col("_k") == 0, F.col("max_stage")).otherwise(within).alias("stage"),
                       F.when(F.col("_k") == 0, 0).otherwise(F.col("_days") - 1).cast("long").alias("gap_days"))
