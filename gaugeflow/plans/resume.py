"""Station rollups that can be stopped and resumed without redoing finished work.

Stations are split into ``n_buckets`` groups by a hash of the site code.
A first pass over the readings reduces them to sums and counts per station and
hour and writes these into ``staged/bucket=<b>``: a small fraction of the
readings, from which days and months add up exactly.  A ``_staged`` marker
written after it lets a restart skip the pass.  Each group is then one unit of
work: its rollups are written with dynamic partition overwrite into
``data/bucket=<b>/grain=<g>``, and only then is a ledger entry listing the
group's finished stations appended to ``_ledger``.  A restart reads the ledger
and skips finished groups; a group that was cut off before its ledger entry is
simply overwritten.  Readers see a group only once it is in the ledger, so
partial output is never visible.

The readings are read once, whatever the number of groups and restarts, so the
groups can be made small (many groups) for fine-grained restarts.  A station
that holds a large share of all readings is reduced to its hours in the scan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators.resample import hourly_partials, rollups_from_hours
from gaugeflow.plans.common import prepare
from gaugeflow.session import new_run_dir
from gaugeflow.sources import tables
from gaugeflow.streaming.sources import read_written

log = logging.getLogger(__name__)

DATA_SCHEMA = ("site_no STRING, bucket_start TIMESTAMP_NTZ, n_readings BIGINT, "
               "mean_temp DOUBLE, mean_discharge DOUBLE, mean_stage DOUBLE, "
               "bucket INT, grain STRING")
LEDGER_SCHEMA = "bucket INT, site_no STRING"
MARKER_SCHEMA = "n_buckets INT"
STAGED_SCHEMA = ("site_no STRING, bucket_start TIMESTAMP_NTZ, n_readings BIGINT, "
                 + "".join(f"{name}__sum DOUBLE, {name}__n BIGINT, " for _, name in tables.ROLLUP_MEASURES)
                 + "bucket INT")


def station_bucket(n_buckets: int):
    return F.pmod(F.xxhash64("site_no"), F.lit(n_buckets)).cast("int")


def finished_buckets(spark: SparkSession, out_dir: str) -> set[int]:
    """Groups recorded in the ledger (at most ``n_buckets`` small rows)."""
    ledger = read_written(spark, LEDGER_SCHEMA, f"{out_dir}/_ledger")
    return {r.bucket for r in ledger.select("bucket").distinct().collect()}


def staged_groups(spark: SparkSession, out_dir: str) -> int | None:
    """Number of groups of a finished first pass, or None if there is none."""
    marker = read_written(spark, MARKER_SCHEMA, f"{out_dir}/_staged").first()
    return marker and marker[0]


def stage_hours(spark: SparkSession, readings: DataFrame, out_dir: str, n_buckets: int) -> None:
    """Write the hourly sums and counts once, one folder per station group, then mark them."""
    staged = staged_groups(spark, out_dir)
    if staged == n_buckets:
        return
    if staged is not None:
        raise ValueError(f"{out_dir} was staged with {staged} groups, not {n_buckets}")
    (hourly_partials(readings).withColumn("bucket", station_bucket(n_buckets)).hint("rebalance", "bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(f"{out_dir}/staged"))
    spark.createDataFrame([(n_buckets,)], MARKER_SCHEMA).write.mode("overwrite").parquet(
        f"{out_dir}/_staged")


def run_resumable_rollups(spark: SparkSession, readings: DataFrame, out_dir: str,
                          n_buckets: int = 8, max_buckets: int | None = None) -> int:
    """Process unfinished station groups; return how many were done in this run.

    ``max_buckets`` limits the groups done in this run (for incremental runs);
    the next run continues where this one stopped.
    """
    stage_hours(spark, readings, out_dir, n_buckets)
    staged = spark.read.schema(STAGED_SCHEMA).parquet(f"{out_dir}/staged")
    done = finished_buckets(spark, out_dir)
    ran = 0
    for b in range(n_buckets):
        if b in done:
            continue
        if max_buckets is not None and ran >= max_buckets:
            break
        # The bucket filter prunes to the group's staged folder.
        part = staged.where(F.col("bucket") == b).drop("bucket")
        (rollups_from_hours(part).withColumn("bucket", F.lit(b))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "grain").parquet(f"{out_dir}/data"))
        written = (spark.read.schema(DATA_SCHEMA).parquet(f"{out_dir}/data")
                   .where(F.col("bucket") == b).select("bucket", "site_no").distinct())
        # A group without stations gets a row too, so that no later run repeats it.
        entry = spark.createDataFrame([(b,)], "bucket INT").join(written, "bucket", "left")
        entry.coalesce(1).write.mode("append").parquet(f"{out_dir}/_ledger")
        log.info("station group %d of %d finished", b + 1, n_buckets)
        ran += 1
    return ran


def read_finished_rollups(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rollups of the groups recorded in the ledger only."""
    data = spark.read.schema(DATA_SCHEMA).parquet(f"{out_dir}/data")
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{out_dir}/_ledger")
    return (data.join(ledger.select("bucket").distinct(), "bucket", "left_semi")
            .select("site_no", "grain", "bucket_start", "n_readings", "mean_temp",
                    "mean_discharge", "mean_stage"))


def resume_station_rollups(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           n_buckets: int = 8) -> DataFrame:
    """Run the rollups in two sittings (stopping half way) and return the result."""
    prepare(spark)
    out = out_dir or new_run_dir(spark, "resume_station_rollups")
    readings = tables.uv_readings(spark, data_dir)
    run_resumable_rollups(spark, readings, out, n_buckets, max_buckets=n_buckets // 2)
    run_resumable_rollups(spark, readings, out, n_buckets)
    return read_finished_rollups(spark, out)
