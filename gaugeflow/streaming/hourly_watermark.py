"""Hourly station means emitted once per hour, after a lateness bound.

An hour is final, and emitted, once its station has delivered a reading from
``lateness`` hours after its end.  Each station has its own clock, so one that
delivers its record later than the others loses nothing; readings that arrive
after their hour was emitted are dropped.  (:mod:`gaugeflow.streaming.late_readings`
keeps those too, where times of arrival are known.)

Readings are reduced to sums and counts per station and hour before the shuffle.
``applyInPandasWithState`` keeps a station's newest instant and its open hours only.
The Parquet file sink commits with the checkpoint, so restarts neither lose nor
repeat hours.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from gaugeflow.functions.aggregates import mean_from_partials
from gaugeflow.session import new_run_dir, use_utc
from gaugeflow.sources.tables import ROLLUP_MEASURES
from gaugeflow.streaming.sources import read_written, run_to_end, table_stream

HOUR_US = 3_600_000_000
SINK_SCHEMA = ("site_no STRING, hour_start TIMESTAMP_NTZ, n_readings BIGINT, "
               "mean_temp DOUBLE, mean_discharge DOUBLE, mean_stage DOUBLE")
MEASURES = [dst for _, dst in ROLLUP_MEASURES]
PARTIALS = ["n_readings", *[f"{m}__{part}" for m in MEASURES for part in ("sum", "n")]]
PARTIAL_SCHEMA = "site_no STRING, hour_us BIGINT, newest_us BIGINT, " + ", ".join(f"{p} DOUBLE" for p in PARTIALS)
HOUR_SCHEMA = "site_no STRING, hour_us BIGINT, " + ", ".join(f"{p} DOUBLE" for p in PARTIALS)
# ``partials`` holds those of all open hours in a row.
STATE_SCHEMA = "newest_us BIGINT, hours ARRAY<BIGINT>, partials ARRAY<DOUBLE>"

# Functions of this module run in Python workers; ship them by value so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reduce_to_hours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums and counts per station and hour within one Arrow batch."""
    for pdf in batches:
        if len(pdf):
            parts = {"hour_us": pdf["time_us"] // HOUR_US * HOUR_US, "newest_us": pdf["time_us"], "n_readings": 1.0}
            for m in MEASURES:
                parts |= {f"{m}__sum": pdf[m].fillna(0.0), f"{m}__n": pdf[m].notna().astype(float)}
            grouped = pdf[["site_no"]].assign(**parts).groupby(["site_no", "hour_us"], as_index=False, dropna=False)
            yield grouped.agg({"newest_us": "max"} | dict.fromkeys(PARTIALS, "sum"))


def _closer(lateness_us: int):
    def close(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        new = pd.concat([b.groupby("hour_us").agg({"newest_us": "max"} | dict.fromkeys(PARTIALS, "sum")) for b in batches])
        newest, open_hours = int(new["newest_us"].max()), new[PARTIALS]
        if state.exists:
            before, hours, partials = state.get
            in_time = open_hours.index + HOUR_US + lateness_us > before
            kept = pd.DataFrame(np.reshape(partials, (-1, len(PARTIALS))), index=hours, columns=PARTIALS)
            newest, open_hours = max(newest, before), pd.concat([kept, open_hours[in_time]])
        open_hours = open_hours.groupby(level=0).sum()
        done = open_hours.index + HOUR_US + lateness_us <= newest
        left = open_hours[~done]
        state.update((newest, [int(h) for h in left.index], left.to_numpy(float).ravel().tolist()))
        closed = open_hours[done]
        yield closed.assign(site_no=key[0], hour_us=closed.index)[["site_no", "hour_us", *PARTIALS]]
    return close


def hourly_means_in_time(readings: DataFrame, lateness_hours: float = 2) -> DataFrame:
    """Stream of final hourly means from a stream of readings."""
    rows = (readings.where("date_time IS NOT NULL")
            .select("site_no", F.unix_micros("date_time").alias("time_us"), *[F.col(src).alias(dst) for src, dst in ROLLUP_MEASURES]))
    hours = (rows.mapInPandas(_reduce_to_hours, PARTIAL_SCHEMA).groupBy("site_no").applyInPandasWithState(
        _closer(int(lateness_hours * HOUR_US)), HOUR_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout))
    means = [mean_from_partials(f"{m}__sum", f"{m}__n", "n_readings").alias(m) for m in MEASURES]
    return hours.select("site_no", F.timestamp_micros("hour_us").cast("timestamp_ntz").alias("hour_start"),
                        F.col("n_readings").cast("long").alias("n_readings"), *means)


def start_hourly_means(readings_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                       lateness_hours: float = 2, available_now: bool = True) -> StreamingQuery:
    writer = (hourly_means_in_time(readings_stream, lateness_hours).writeStream
              .format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out_dir)


def stream_hourly_means_watermark(spark: SparkSession, landing_dir: str,
                                  out_dir: str | None = None, lateness_hours: float = 2,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``uv_readings`` files and return the hours emitted so far."""
    use_utc(spark)
    out = out_dir or new_run_dir(spark, "stream_hourly_means")
    stream = table_stream(spark, landing_dir, "uv_readings",
                          max_files_per_trigger=max_files_per_trigger)
    run_to_end(start_hourly_means(stream, f"{out}/table", f"{out}/_checkpoint", lateness_hours))
    return read_written(spark, SINK_SCHEMA, f"{out}/table")
