"""The floodplain inundation counter.

Per weir and day, in date order (gaps between dates are ignored and water
years do not reset anything), with both values 0 before the first day::

    run[i]   = run[i-1] + 1     if stage[i] >= crest                        else 0
    inund[i] = inund[i-1] + 1   if flow[i] >= tail_flow and inund[i-1] > 0  else run[i]

High flow cannot start a flood but can prolong one without limit, and the
counter falls back to ``run`` on any overtopping day with low flow.  Missing
flow counts as low.

The recurrence has a closed form in window functions, so it stays inside the
JVM with no Python:

* ``rn``  = row number of the day in the weir's series;
* ``run`` = ``rn`` minus the row number of the latest day below the crest;
* ``seg`` = running count of low-flow days: each low-flow day starts a segment
  in which the counter can only grow by one per row once it is positive;
* ``inund`` = ``rn + max(run - rn)`` over the segment's rows so far with
  ``run > 0`` (``run - rn`` never increases, so its maximum is its value at the
  segment's first overtopping row), else 0.

Both windows are partitioned by the weir: the second one adds ``seg`` to the
partition key, which the first one's hash partitioning already satisfies, so
the plan has a single exchange of daily rows.  A weir's series holds one row
per calendar day, so a task holds at most a few ten thousand rows per weir
whatever the volume of raw readings behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.operators.weir import DEFAULT_FILL, daily_flow, daily_max_stage

DEFAULT_CREST = 33.5
DEFAULT_TAIL_FLOW = 4000.0

INUNDATION_COLUMNS = ["site_no", "day", "flow", "stage", "run", "inund_days", "inundation"]


def join_flow_stage(flow_days: DataFrame, stage_days: DataFrame, fill: float = DEFAULT_FILL,
                    keys: tuple[str, ...] = ("site_no",)) -> DataFrame:
    """Attach daily stage to each flow day; the flow table decides which days exist.

    Days without a stage row, or whose stage rows are all missing, get ``fill``.
    ``stage_is_filled`` records that.
    """
    joined = flow_days.join(stage_days.select(*keys, "day", "max_stage"), [*keys, "day"], "left")
    return (joined
            .withColumn("stage_is_filled", F.col("max_stage").isNull())
            .withColumn("stage", F.coalesce("max_stage", F.lit(float(fill))))
            .drop("max_stage"))


def run_length(daily: DataFrame, crest: float = DEFAULT_CREST,
               keys: tuple[str, ...] = ("site_no",), order: str = "day") -> DataFrame:
    """Add ``rn`` and ``run``: consecutive rows up to each row with stage >= crest."""
    w = Window.partitionBy(*keys).orderBy(order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = F.when(F.col("stage") < F.lit(crest), F.col("rn"))
    return (daily
            .withColumn("rn", F.row_number().over(w).cast("long"))
            .withColumn("run", F.col("rn") - F.coalesce(F.max(below).over(upto), F.lit(0))))


def inundation_counter(daily: DataFrame, crest: float = DEFAULT_CREST,
                       tail_flow: float = DEFAULT_TAIL_FLOW,
                       keys: tuple[str, ...] = ("site_no",), order: str = "day") -> DataFrame:
    """Add ``run``, ``inund_days`` and ``inundation`` to a daily table.

    ``daily`` needs one row per key and ``order`` value, with ``stage`` (never
    null) and ``flow``.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    low_flow = F.when(F.col("flow") >= F.lit(tail_flow), 0).otherwise(1)
    with_run = (run_length(daily, crest, keys, order)
                .withColumn("seg", F.sum(low_flow).over(upto)))
    ws = (Window.partitionBy(*keys, "seg").orderBy(order)
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    offset = F.max(F.when(F.col("run") > 0, F.col("run") - F.col("rn"))).over(ws)
    return (with_run
            .withColumn("inund_days", F.coalesce(F.col("rn") + offset, F.lit(0)).cast("long"))
            .withColumn("inundation", (F.col("inund_days") > 0).cast("int"))
            .drop("rn", "seg"))


def inundation_table(stage_readings: DataFrame, flow_rows: DataFrame,
                     crest: float = DEFAULT_CREST, tail_flow: float = DEFAULT_TAIL_FLOW,
                     fill: float = DEFAULT_FILL, keys: tuple[str, ...] = ("site_no",)) -> DataFrame:
    """Daily inundation table with the internal ``stage_is_filled`` flag.

    ``stage_readings`` are parsed weir readings and ``flow_rows`` parsed bypass
    flow rows (see :mod:`gaugeflow.operators.weir`).
    """
    stage_days = daily_max_stage(stage_readings, fill, keys)
    flow_days = daily_flow(flow_rows, keys)
    joined = join_flow_stage(flow_days, stage_days, fill, keys)
    return inundation_counter(joined, crest, tail_flow, keys)


def inundation_days(stage_readings: DataFrame, flow_rows: DataFrame,
                    crest: float = DEFAULT_CREST, tail_flow: float = DEFAULT_TAIL_FLOW,
                    fill: float = DEFAULT_FILL) -> DataFrame:
    """The daily inundation table: flow, stage, run, counter and 0/1 flag per weir day."""
    return inundation_table(stage_readings, flow_rows, crest, tail_flow, fill).select(
        *INUNDATION_COLUMNS)
