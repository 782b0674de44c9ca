"""Tables delivered as folders of part files, empty tables and tables where nothing parses."""

from __future__ import annotations

import collections

import pytest

from gaugeflow.functions.timeparse import parse_mdy_hms, parse_ymd
from gaugeflow.plans import exports, inundation, readings
from gaugeflow.session import shared_root
from gaugeflow.sources import tables
from gaugeflow.streaming.daily_means import stream_daily_means
from gaugeflow.streaming.inundation_update import stream_inundation_update
from gaugeflow.streaming.weir_ingest import stream_weir_ingest


def bag(df):
    return collections.Counter(str(r) for r in df.collect())


@pytest.fixture(scope="module")
def folder_dir(spark, small_dir, tmp_path_factory):
    """The smallest tables, each as a folder of part files."""
    out = str(tmp_path_factory.mktemp("folders"))
    for name in ("weir_stage", "bypass_flow", "uv_readings"):
        tables.read_table(spark, small_dir, name).repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


def test_streams_read_folders_of_part_files(spark, folder_dir):
    assert bag(stream_weir_ingest(spark, folder_dir)) == bag(inundation.weir_stage_ingest(spark, folder_dir))
    days = inundation.inundation_days(spark, folder_dir)
    assert bag(stream_inundation_update(spark, folder_dir).select(*days.columns)) == bag(days)
    means = stream_daily_means(spark, folder_dir).select("site_no", "day")
    assert bag(means) == bag(readings.resample_daily(spark, folder_dir).select("site_no", "day"))


def test_streams_over_an_empty_landing_folder_have_no_rows(spark, tmp_path):
    assert stream_weir_ingest(spark, str(tmp_path)).count() == 0
    assert stream_daily_means(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("stage", [[], [("W1", "#VALUE!", 3.0, 1, None)]])
def test_ingest_and_coverage_where_nothing_parses(spark, tmp_path, stage):
    flow = [("W2", "someday", 1.0, "A", "X")] if stage else []
    spark.createDataFrame(stage, tables.SCHEMAS["weir_stage"]).write.parquet(f"{tmp_path}/weir_stage.parquet")
    spark.createDataFrame(flow, tables.SCHEMAS["bypass_flow"]).write.parquet(f"{tmp_path}/bypass_flow.parquet")
    assert inundation.weir_stage_ingest(spark, str(tmp_path)).count() == 0
    assert inundation.bypass_flow_ingest(spark, str(tmp_path)).count() == 0
    got = [tuple(r) for r in inundation.stage_flow_coverage(spark, str(tmp_path)).orderBy("site_no").collect()]
    assert got == ([("W1", 0, 0, 0, 0, 0), ("W2", 0, 0, 0, 0, 0)] if stage else [])


def test_text_that_ends_in_a_line_break_is_no_time(spark):
    row = spark.createDataFrame([("1/2/1999 1:00:00\n", "1999-01-02\n")], "a string, b string")
    assert tuple(row.select(parse_mdy_hms("a"), parse_ymd("b")).first()) == (None, None)


def test_files_of_a_split_station_follow_in_time(spark, tmp_path):
    rows = spark.range(4000).selectExpr(
        "'S1' site_no", "'X' agency_cd", "timestamp_ntz'2001-01-01' + make_dt_interval(0, 0, int((id * 7919) % 4000)) date_time",
        "2001 water_year", "1.0D wtemp_inst", "'A' wtemp_inst_cd", "1.0D flow_inst", "'A' flow_inst_cd", "1.0D gh_inst", "'A' gh_inst_cd")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        exports.write_clean_readings_gzip(rows, str(tmp_path / "csv"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted((tmp_path / "csv" / "station=S1").glob("*.csv.gz"))
    times = [r[0] for f in files for r in spark.read.option("header", True).csv(str(f)).select("date_time").collect()]
    assert len(files) > 1 and times == sorted(times) and len(times) == 4000


def test_a_cluster_without_a_shared_folder_is_an_error():
    class Context:
        master = "local-cluster[2,1,512]"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError):
        shared_root(Session())
