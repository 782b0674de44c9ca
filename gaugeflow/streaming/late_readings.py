"""Hourly means of deliveries, and the readings that came too late for them.

A reading is too late if its station had by then delivered a reading from so long
after its hour that the hour counted as closed.  Each station has its own clock, so
one that delivers its record months after the others loses nothing.

The stream logs each micro-batch's readings and, reduced to one row per message,
the newest instant that each message brought.  What a reading found on arrival
follows from the times of arrival alone, so the outcome doesn't depend on how rows
were dealt over files, batches and restarts: a message that turns up behind
its successors corrects their readings too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.functions.aggregates import strict_mean
from gaugeflow.functions.calendar import floor_time, utc_clock
from gaugeflow.plans.common import write_and_reload
from gaugeflow.session import new_run_dir, use_utc
from gaugeflow.sources.tables import ROLLUP_MEASURES, SCHEMAS
from gaugeflow.streaming.sources import read_written, run_to_end, table_stream
from gaugeflow.streaming.update_log import write_updates

LATENESS_HOURS = 6
READING_COLUMNS = SCHEMAS["uv_deliveries"].fieldNames()
READING_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["uv_deliveries"].fields)
MESSAGE_SCHEMA = "site_no STRING, received_at TIMESTAMP, newest TIMESTAMP"


def messages(deliveries: DataFrame) -> DataFrame:
    """The newest reading's instant per station and time of arrival."""
    return deliveries.groupBy("site_no", "received_at").agg(F.max("date_time").alias("newest"))


def newest_before(message_log: DataFrame) -> DataFrame:
    """Per message, ``newest_time``: the newest instant that the station had delivered before it.

    The maximum runs over the days of arrival first and then within each day, so
    no task holds a station's whole list of messages.
    """
    m = (message_log.groupBy("site_no", "received_at").agg(F.max("newest").alias("newest"))
         .withColumn("_day", F.col("received_at").cast("date")))
    earlier = (Window.unboundedPreceding, -1)
    by_day = Window.partitionBy("site_no").orderBy("_day").rowsBetween(*earlier)
    days = (m.groupBy("site_no", "_day").agg(F.max("newest").alias("_day_newest"))
            .select("site_no", "_day", F.max("_day_newest").over(by_day).alias("_carried")))
    within = F.max("newest").over(Window.partitionBy("site_no", "_day").orderBy("received_at").rowsBetween(*earlier))
    return (m.withColumn("_within", within).join(days, ["site_no", "_day"])
            .select("site_no", "received_at", F.greatest("_within", "_carried").alias("newest_time")))


def with_lateness(deliveries: DataFrame, newest: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Add ``newest_time`` and ``is_late`` to each delivered reading."""
    allowed = F.date_trunc("hour", "date_time") + F.make_dt_interval(hours=F.lit(1 + lateness_hours))
    return (deliveries.join(newest, ["site_no", "received_at"], "left")
            .withColumn("is_late", F.coalesce(allowed <= F.col("newest_time"), F.lit(False))))


def hourly_means(readings: DataFrame) -> DataFrame:
    """Mean of each measure per station and hour, void if a reading lacks it, and the number of readings."""
    return (readings.groupBy("site_no", floor_time(utc_clock("date_time"), "hour").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n_readings"), *[strict_mean(src).alias(dst) for src, dst in ROLLUP_MEASURES]))


def start_delivery_log(deliveries: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Log the readings and messages of each micro-batch; a replayed batch replaces its own."""
    def log(batch: DataFrame, batch_id: int) -> None:
        write_updates(f"{out_dir}/readings")(batch, batch_id)
        logged = batch.sparkSession.read.schema(READING_SCHEMA).parquet(f"{out_dir}/readings/batch={batch_id}")
        write_updates(f"{out_dir}/messages")(messages(logged), batch_id)
    writer = deliveries.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoint").foreachBatch(log)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def settle_deliveries(spark: SparkSession, out_dir: str,
                      lateness_hours: int = LATENESS_HOURS) -> tuple[DataFrame, DataFrame]:
    """Write the hourly means of all logged readings in time; return them and the readings that were too late."""
    # Written, so that Spark plans the joins from its size.
    newest = write_and_reload(spark, newest_before(read_written(spark, MESSAGE_SCHEMA, f"{out_dir}/messages")),
                              "newest-readings")
    tagged = with_lateness(read_written(spark, READING_SCHEMA, f"{out_dir}/readings"), newest, lateness_hours)
    means = write_and_reload(spark, hourly_means(tagged.where("NOT is_late")), "hourly_means", f"{out_dir}/hourly_means")
    return means, tagged.where("is_late").select(*READING_COLUMNS, "newest_time")


def hourly_means_late_readings(spark: SparkSession, landing_dir: str, out_dir: str | None = None,
                               lateness_hours: int = LATENESS_HOURS,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the ``uv_deliveries`` files in ``landing_dir``; return the readings that came too late.

    All others make up the hourly means, written to ``<out_dir>/hourly_means``.
    """
    use_utc(spark)
    out = out_dir or new_run_dir(spark, "hourly_means_late_readings")
    stream = table_stream(spark, landing_dir, "uv_deliveries", max_files_per_trigger=max_files_per_trigger)
    run_to_end(start_delivery_log(stream, out))
    return settle_deliveries(spark, out, lateness_hours)[1]
