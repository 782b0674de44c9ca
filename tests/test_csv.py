"""CSV exports read back to the same rows: NA for missing values, codes with
leading zeros and blanks kept, and a numbered single-file export."""

from __future__ import annotations

import datetime
import glob
import gzip

from pyspark.sql import types as T

from gaugeflow.plans.exports import read_raw_readings_csv, write_raw_readings_gzip
from gaugeflow.sources.csv import read_csv, write_csv, write_numbered_csv
from gaugeflow.sources.tables import SCHEMAS

UTC = datetime.timezone.utc


def test_daily_values_round_trip(spark, tmp_path):
    schema = SCHEMAS["daily_values"]
    rows = [("06000001", "HYDS ", "00060", "00003", datetime.date(2000, 1, 1), 12.5, "A"),
            ("06000001", "HYDS", "00010", "00001", datetime.date(2000, 1, 2), None, None),
            ("11999501", "WRES", "00060", "00003", datetime.date(2000, 1, 3), -0.125, "P e")]
    df = spark.createDataFrame(rows, schema)
    path = write_csv(df, str(tmp_path / "dv"))
    text = "".join(open(p).read() for p in sorted(glob.glob(f"{path}/*.csv")))
    assert "NA" in text and "06000001" in text
    back = read_csv(spark, path, schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_raw_export_is_gzip_per_station(spark, tmp_path):
    t = datetime.datetime(2010, 5, 1, 8, 0, 0, 250000, tzinfo=UTC)
    rows = [("06000001", "HYDS", t, "UTC", 1.5, "A", None, "P Ice", None, None, None, None),
            ("06000001", "HYDS", t, "UTC", 1.5, "A", None, "P Ice", None, None, None, None),
            ("11999017", "HYDS ", t.replace(microsecond=0), "UTC", None, None, -3.0, "A",
             2.0, "A e", 700.0, "A")]
    df = spark.createDataFrame(rows, SCHEMAS["uv_readings"])
    out = write_raw_readings_gzip(df, str(tmp_path / "raw"))
    files = glob.glob(f"{out}/station=*/*.csv.gz")
    assert {f.split("station=")[1].split("/")[0] for f in files} == {"06000001", "11999017"}
    first = gzip.open(files[0], "rt").readline()
    assert first.startswith("site_no,agency_cd,date_time")
    back = sorted(read_raw_readings_csv(spark, out).collect())
    assert [r.date_time for r in back] == ["2010-05-01T08:00:00.250000Z"] * 2 + [
        "2010-05-01T08:00:00Z"]
    assert back[2].agency_cd == "HYDS " and back[0].x_00060_00000_cd == "P Ice"
    assert back[0].x_00060_00000 is None


def test_numbered_export(spark, tmp_path):
    df = spark.createDataFrame([("W2", 1999), ("W1", 2001), ("W1", 1998)],
                               "site_no STRING, wy INT")
    path = write_numbered_csv(df, str(tmp_path / "num"), ["site_no", "wy"])
    schema = T.StructType([T.StructField("row_id", T.LongType()),
                           T.StructField("site_no", T.StringType()),
                           T.StructField("wy", T.IntegerType())])
    assert len(glob.glob(f"{path}/*.csv")) == 1
    back = [tuple(r) for r in read_csv(spark, path, schema).collect()]
    assert back == [(1, "W1", 1998), (2, "W1", 2001), (3, "W2", 1999)]


def test_station_means_one_file_per_station_in_time_order(spark, tmp_path):
    from gaugeflow.operators.resample import resample
    from gaugeflow.plans.exports import HOURLY_CSV_SCHEMA, iso_utc_text, \
        read_station_means_csv, write_station_means_csv
    base = datetime.datetime(2012, 3, 1, tzinfo=UTC)
    rows = []
    for i in range(200):
        ts = base + datetime.timedelta(minutes=37 * (199 - i))
        temp = None if i % 17 == 0 else float(i)
        rows.append(("06000001" if i % 3 else "11999017", "HYDS", ts, "UTC", temp,
                     "A", float(i), "P", None, None, None, None))
    df = spark.createDataFrame(rows, SCHEMAS["uv_readings"]).repartition(5)
    hourly = resample(df, "hour")
    out = write_station_means_csv(hourly, iso_utc_text("hour_start"), "date_time",
                                  str(tmp_path / "hourly"))
    for site in ("06000001", "11999017"):
        files = glob.glob(f"{out}/site_no={site}/*.csv")
        assert len(files) == 1
        lines = open(files[0]).read().splitlines()
        assert lines[0] == "date_time,mean_temp,mean_discharge,mean_stage"
        times = [line.split(",")[0] for line in lines[1:]]
        assert times == sorted(times) and len(times) == len(set(times))
        assert all(line.endswith(",NA") for line in lines[1:])
    back = read_station_means_csv(spark, out, HOURLY_CSV_SCHEMA)
    assert back.count() == hourly.count()


def _csv_lines(path_glob, opener=open):
    out = []
    for p in sorted(glob.glob(path_glob)):
        with opener(p, "rt") as f:
            out.append(f.read().splitlines()[1:])
    return out


def test_labelled_readings_files_are_in_time_order(spark, tmp_path):
    from gaugeflow.operators.stations import clean_station_readings
    from gaugeflow.plans.exports import CLEAN_CSV_SCHEMA, write_clean_readings_gzip
    base = datetime.datetime(2015, 9, 30, 22, 0, tzinfo=UTC)
    rows = []
    for i in range(300):
        ts = base + datetime.timedelta(minutes=15 * ((i * 37) % 300))
        site = "11999101" if i % 3 else "11999102"
        rows.append((site, "HYDS", ts, "UTC", 14.0, "A", float(i), "P", None, None, 1.0, "A"))
    df = spark.createDataFrame(rows, SCHEMAS["uv_readings"]).repartition(5)
    out = write_clean_readings_gzip(clean_station_readings(df), str(tmp_path / "clean"))
    for site in ("11999101", "11999102"):
        for lines in _csv_lines(f"{out}/station={site}/*.csv.gz", gzip.open):
            times = [line.split(",")[2] for line in lines]
            assert times == sorted(times)
    back = read_csv(spark, out, CLEAN_CSV_SCHEMA).collect()
    assert len(back) == 300 and all(r.gh_inst is None and r.gh_inst_cd is None for r in back)
    assert {r.water_year for r in back} == {2015, 2016}


def test_inundation_csv_parts_in_weir_and_day_order(spark, small_dir, tmp_path):
    from gaugeflow.plans.inundation import export_inundation_days_csv
    out = str(tmp_path / "daily")
    back = export_inundation_days_csv(spark, small_dir, out_dir=out)
    keys = [tuple(line.split(",")[:2]) for part in _csv_lines(f"{out}/*.csv") for line in part]
    assert keys == sorted(keys) and len(keys) == back.count() > 0
    assert len(set(keys)) == len(keys)
