"""Streaming ingest of weir stage lines with quarantine.

Parsed lines and quarantined lines go to one Parquet file sink partitioned
by ``status``.  The file sink commits each micro-batch in its metadata log
together with the checkpoint, so a stop and restart neither loses nor repeats
rows; readers must read the sink folder itself (which honours that log) and
filter on ``status``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.operators.weir import STAGE_COLUMNS, tag_weir_stage
from gaugeflow.session import new_run_dir, use_utc
from gaugeflow.streaming.sources import read_written, run_to_end, table_stream

SINK_SCHEMA = ("site_no STRING, date_text STRING, point DOUBLE, qual INT, remark STRING, "
               "reading_time TIMESTAMP_NTZ, day DATE, status STRING")


def start_weir_ingest(raw_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start the ingest of a raw ``weir_stage`` stream into ``out_dir``."""
    status = F.when(F.col("parsed"), "parsed").otherwise("quarantined")
    tagged = tag_weir_stage(raw_stream).withColumn("status", status).drop("parsed")
    writer = (tagged.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).partitionBy("status"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out_dir)


def read_ingested(spark: SparkSession, out_dir: str, status: str = "parsed") -> DataFrame:
    """Committed rows of the sink with the given status."""
    rows = read_written(spark, SINK_SCHEMA, out_dir).where(F.col("status") == status)
    return rows.select(*STAGE_COLUMNS) if status == "parsed" else rows.drop("status")


def stream_weir_ingest(spark: SparkSession, landing_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest every ``weir_stage`` file in ``landing_dir`` and return the parsed rows."""
    use_utc(spark)
    out = out_dir or new_run_dir(spark, "stream_weir_ingest")
    raw = table_stream(spark, landing_dir, "weir_stage",
                       max_files_per_trigger=max_files_per_trigger)
    run_to_end(start_weir_ingest(raw, f"{out}/table", f"{out}/_checkpoint"))
    return read_ingested(spark, f"{out}/table")
