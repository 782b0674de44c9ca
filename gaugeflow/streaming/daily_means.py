"""Daily station means kept current while readings stream in.

A streaming aggregation keyed by station and UTC day keeps row counts and
per-measure sums and non-null counts in the checkpointed state store; no
watermark is set, because a reading however late must still change its day.
State therefore holds one small row per station-day.  Each micro-batch emits
the days it changed (update mode); ``foreachBatch`` writes them into an
update log under ``batch=<id>`` with overwrite, so a replayed batch replaces
its own output instead of doubling it.  The current table is the latest
update of each station-day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.functions.aggregates import mean_from_partials
from gaugeflow.functions.calendar import utc_clock
from gaugeflow.session import new_run_dir, use_utc
from gaugeflow.sources.tables import ROLLUP_MEASURES
from gaugeflow.streaming.sources import run_to_end, table_stream
from gaugeflow.streaming.update_log import read_latest, write_updates

RESULT_COLUMNS = ["site_no", "day", "n_readings", "mean_temp", "mean_discharge", "mean_stage"]


def daily_partials(readings: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n_readings")]
    for src, dst in ROLLUP_MEASURES:
        aggs += [F.sum(src).alias(f"{dst}__sum"), F.count(src).alias(f"{dst}__n")]
    partial = readings.groupBy("site_no", utc_clock("date_time").cast("date").alias("day")).agg(*aggs)
    means = [mean_from_partials(f"{dst}__sum", f"{dst}__n", "n_readings").alias(dst)
             for _, dst in ROLLUP_MEASURES]
    return partial.select("site_no", "day", "n_readings", *means)


def start_daily_means(readings_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    writer = (daily_partials(readings_stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(write_updates(out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


RESULT_SCHEMA = ("site_no STRING, day DATE, n_readings BIGINT, mean_temp DOUBLE, "
                 "mean_discharge DOUBLE, mean_stage DOUBLE")


def read_current(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest update of each station-day."""
    return read_latest(spark, out_dir, RESULT_SCHEMA, ("site_no", "day")).select(*RESULT_COLUMNS)


def stream_daily_means(spark: SparkSession, landing_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every ``uv_readings`` file in ``landing_dir``; return the current table."""
    use_utc(spark)
    out = out_dir or new_run_dir(spark, "stream_daily_means")
    stream = table_stream(spark, landing_dir, "uv_readings",
                          max_files_per_trigger=max_files_per_trigger)
    run_to_end(start_daily_means(stream, f"{out}/updates", f"{out}/_checkpoint"))
    return read_current(spark, f"{out}/updates")
