"""Station rollups that stop and go on: nothing missing, nothing twice, nothing redone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from gaugeflow.plans import resume
from gaugeflow.sources.tables import SCHEMAS, value_column

GROUPS = 3


def test_stop_before_the_ledger_entry_and_groups_without_stations(spark, tmp_path):
    # Made-up readings of one station, so that two of the three groups stay empty.
    readings = spark.createDataFrame(
        [{"site_no": "S1", "agency_cd": "A", "tz_cd": "UTC", value_column("00060"): value,
          "date_time": datetime(2001, 3, 1, hour, minute, tzinfo=timezone.utc)}
         for hour, minute, value in [(0, 0, 1.0), (0, 30, 3.0), (5, 0, 8.0)]], SCHEMAS["uv_readings"])
    out = str(tmp_path / "rollups")
    # What a stop leaves: a group's data, not all of it and with a wrong mean, but no ledger entry.
    left = spark.createDataFrame([("S1", datetime(2001, 3, 1), 1, None, 99.0, None, 0, "hour")],
                                 resume.DATA_SCHEMA)
    (left.withColumn("bucket", resume.station_bucket(GROUPS))
     .write.partitionBy("bucket", "grain").parquet(f"{out}/data"))

    done = [resume.run_resumable_rollups(spark, readings, out, GROUPS, max_buckets=1) for _ in range(GROUPS)]
    assert done == [1] * GROUPS
    assert resume.run_resumable_rollups(spark, readings, out, GROUPS) == 0
    rows = resume.read_finished_rollups(spark, out).where(F.col("n_readings") > 0).collect()
    assert sorted((r.n_readings, r.bucket_start.hour, r.mean_discharge) for r in rows) == [
        (1, 5, 8.0), (2, 0, 2.0), (3, 0, 4.0), (3, 0, 4.0)]
