"""Alerts for every time a weir's water rises to the crest, corrected as late readings arrive.

A late reading can start, lengthen, join or split alerts, or show that one never
was.  So the state keeps stages, not alerts: ``applyInPandasWithState`` holds the
largest stage of each reading time, keyed by weir and month.  A month's state is
bounded by its hours, and a late reading rewrites one month, however long the
weir's record.  Each change emits the month's runs of stages on one side of the
crest; they replace the month's earlier runs in the update log, which withdraws
every alert that no longer holds.

Alerts are the runs at or above the crest, joined across months.  There are few
runs per month, so the joining windows are small.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from gaugeflow.operators.inundation import DEFAULT_CREST
from gaugeflow.operators.weir import weir_stage_readings
from gaugeflow.session import new_run_dir, use_utc
from gaugeflow.streaming.sources import run_to_end, table_stream
from gaugeflow.streaming.update_log import read_latest, write_updates

STATE_SCHEMA = "times ARRAY<BIGINT>, stages ARRAY<DOUBLE>"
RUN_SCHEMA = "site_no STRING, month INT, start_us BIGINT, at_crest BOOLEAN, peak_stage DOUBLE, n_times BIGINT"
ALERT_COLUMNS = ["site_no", "start_time", "end_time", "peak_stage", "n_times"]

# Functions of this module run in Python workers; ship them by value so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def stage_runs(times: np.ndarray, stages: np.ndarray, crest: float) -> pd.DataFrame:
    """Maximal runs of ordered stages on one side of the crest."""
    at_crest = stages >= crest
    starts = np.flatnonzero(np.diff(at_crest, prepend=~at_crest[:1]))
    return pd.DataFrame({"start_us": times[starts], "at_crest": at_crest[starts],
                         "peak_stage": np.maximum.reduceat(stages, starts),
                         "n_times": np.diff(starts, append=len(times))})


def _updater(crest: float):
    def update(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        # Each Arrow batch is reduced as it arrives; the state counts like one more.
        parts = [b.groupby("time_us")["point"].max() for b in batches]
        if state.exists:
            times, stages = state.get
            parts.append(pd.Series(stages, index=times, dtype=float))
        series = pd.concat(parts).groupby(level=0).max().sort_index()
        state.update((series.index.tolist(), series.tolist()))
        runs = stage_runs(series.index.to_numpy(np.int64), series.to_numpy(float), crest)
        yield runs.assign(site_no=key[0], month=key[1])[["site_no", "month", *runs.columns]]
    return update


def monthly_runs(raw_stage: DataFrame, crest: float = DEFAULT_CREST) -> DataFrame:
    """Stream of the runs of every weir and month that new stage lines touch."""
    stages = (weir_stage_readings(raw_stage).where("point IS NOT NULL")
              .select("site_no", (F.year("day") * 100 + F.month("day")).cast("int").alias("month"),
                      F.unix_micros(F.col("reading_time").cast("timestamp")).alias("time_us"), "point"))
    return stages.groupBy("site_no", "month").applyInPandasWithState(
        _updater(crest), RUN_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def join_runs(runs: DataFrame) -> DataFrame:
    """Alerts from monthly runs: neighbouring runs at or above the crest are one alert.

    An alert ends at the first later stage below the crest, which starts the next run.
    """
    w = Window.partitionBy("site_no").orderBy("start_us")
    numbered = (runs.withColumn("_new", F.coalesce(F.col("at_crest") != F.lag("at_crest").over(w), F.lit(True)))
                .withColumn("_run", F.sum(F.col("_new").cast("int")).over(w)))
    joined = numbered.groupBy("site_no", "_run", "at_crest").agg(
        F.min("start_us").alias("start_us"), F.max("peak_stage").alias("peak_stage"),
        F.sum("n_times").cast("long").alias("n_times"))
    following = F.lead("start_us").over(Window.partitionBy("site_no").orderBy("_run"))
    times = {"start_time": F.col("start_us"), "end_time": following}
    return (joined.withColumns({name: F.timestamp_micros(us).cast("timestamp_ntz") for name, us in times.items()})
            .where("at_crest").select(*ALERT_COLUMNS))


def read_alerts(spark: SparkSession, out_dir: str, upto_batch: int | None = None) -> DataFrame:
    """The alerts that hold now, or held after micro-batch ``upto_batch``."""
    return join_runs(read_latest(spark, f"{out_dir}/runs", RUN_SCHEMA, ("site_no", "month"), upto_batch))


def alert_changes(spark: SparkSession, out_dir: str, since_batch: int) -> DataFrame:
    """Alerts ``given`` and ``withdrawn`` after micro-batch ``since_batch``; a changed alert is one of each."""
    before, now = read_alerts(spark, out_dir, since_batch), read_alerts(spark, out_dir)
    return (now.exceptAll(before).withColumn("change", F.lit("given"))
            .unionByName(before.exceptAll(now).withColumn("change", F.lit("withdrawn"))))


def start_crest_alerts(stage_stream: DataFrame, out_dir: str, crest: float = DEFAULT_CREST,
                       available_now: bool = True) -> StreamingQuery:
    writer = (monthly_runs(stage_stream, crest).writeStream.outputMode("update")
              .option("checkpointLocation", f"{out_dir}/_checkpoint")
              .foreachBatch(write_updates(f"{out_dir}/runs")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_crest_alerts(spark: SparkSession, landing_dir: str, out_dir: str | None = None,
                        crest: float = DEFAULT_CREST, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the ``weir_stage`` files in ``landing_dir``; return the alerts that hold afterwards."""
    use_utc(spark)
    out = out_dir or new_run_dir(spark, "stream_crest_alerts")
    stage = table_stream(spark, landing_dir, "weir_stage", max_files_per_trigger=max_files_per_trigger)
    run_to_end(start_crest_alerts(stage, out, crest))
    return read_alerts(spark, out)
