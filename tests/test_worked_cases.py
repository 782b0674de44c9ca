"""Small worked cases with hand-computed answers: the counter and annual summary of one
weir, strict means, peaks with a missing flow and interpolated quartiles."""

from __future__ import annotations

import datetime

from gaugeflow.operators import annual, events, quality, stations
from gaugeflow.operators.inundation import INUNDATION_COLUMNS, inundation_counter, join_flow_stage
from gaugeflow.operators.quality import column_profile
from gaugeflow.operators.resample import resample, station_rollups
from gaugeflow.sources.tables import SCHEMAS

D = datetime.date
UTC = datetime.timezone.utc

# One weir: day, daily maximum stage (None: no valid reading), flow, expected run and counter.
WEIR_DAYS = [
    (D(2000, 9, 26), 30.0, 5000.0, 0, 0),    # flow alone starts nothing
    (D(2000, 9, 27), 33.5, 1000.0, 1, 1),    # stage exactly at the crest
    (D(2000, 9, 28), 34.0, 6000.0, 2, 2),    # earlier of two tied peaks
    (D(2000, 9, 29), 32.0, 6000.0, 0, 3),    # held by the flow tail
    (D(2000, 9, 30), None, 4000.0, 0, 4),    # filled stage, flow exactly at the threshold
    (D(2000, 10, 1), 35.0, 4500.0, 1, 5),    # no reset at the new water year
    (D(2000, 10, 2), 35.0, 3999.0, 2, 2),    # counter falls back to the run
    (D(2000, 10, 4), 36.0, 9000.0, 3, 3),    # a date gap continues the counter
    (D(2000, 10, 5), 30.0, 3000.0, 0, 0),    # flood ends
    (D(2000, 10, 6), 30.0, 9500.0, 0, 0),    # peak flow on a dry day
    (D(2001, 10, 1), 20.0, 100.0, 0, 0),     # dry year
]


def _weir_tables(spark):
    flow = spark.createDataFrame([("W1", d, f) for d, _, f, _, _ in WEIR_DAYS],
                                 "site_no STRING, day DATE, flow DOUBLE")
    stage = spark.createDataFrame([("W1", d, s) for d, s, _, _, _ in WEIR_DAYS],
                                  "site_no STRING, day DATE, max_stage DOUBLE")
    daily = inundation_counter(join_flow_stage(flow, stage, fill=10.0)).select(
        *INUNDATION_COLUMNS)
    return stage, daily


def test_counter_of_the_worked_weir(spark):
    _, daily = _weir_tables(spark)
    got = [(r.day, r.run, r.inund_days) for r in daily.orderBy("day").collect()]
    assert got == [(d, run, inund) for d, _, _, run, inund in WEIR_DAYS]
    filled = daily.where("day = DATE'2000-09-30'").first()
    assert filled.stage == 10.0 and filled.inundation == 1


def test_annual_summary_of_the_worked_weir(spark):
    stage, daily = _weir_tables(spark)
    counts = events.overtopping_event_count(events.overtopping_days(stage))
    summary = annual.annual_flood_summary(daily, annual.flood_peaks(daily), counts)
    got = [tuple(r) for r in summary.orderBy("wy").select(
        "wy", "days_inund", "first_date_inund", "last_date_inund", "date_peak", "flow_peak",
        "stage_peak", "inund_days_peak", "n_events").collect()]
    assert got == [
        (2000, 4, D(2000, 9, 27), D(2000, 9, 30), D(2000, 9, 28), 6000.0, 34.0, 2, None),
        (2001, 3, D(2000, 10, 1), D(2000, 10, 4), D(2000, 10, 6), 9500.0, 30.0, 0, 2),
    ]


def test_first_row_already_over_the_crest_counts_one(spark):
    df = spark.createDataFrame([("W1", D(2000, 1, 1), 100.0, 34.0)],
                               "site_no STRING, day DATE, flow DOUBLE, stage DOUBLE")
    assert inundation_counter(df).first().inund_days == 1


def _readings(spark, values):
    rows = [("S1", "HYDS", t, "UTC", None, None, v, "A", None, None, None, None)
            for t, v in values]
    return spark.createDataFrame(rows, SCHEMAS["uv_readings"])


def test_one_missing_reading_voids_the_hour(spark):
    t = datetime.datetime(2001, 1, 2, 3, tzinfo=UTC)
    df = _readings(spark, [(t.replace(minute=m), v) for m, v in
                           [(0, 1.0), (15, 2.0), (30, None), (45, 3.0)]])
    assert resample(df, "hour").first().mean_discharge is None
    assert resample(df, "hour", skip_nulls=True).first().mean_discharge == 2.0


def test_monthly_mean_is_over_readings_not_days(spark):
    t = datetime.datetime(2001, 1, 2, tzinfo=UTC)
    df = _readings(spark, [(t.replace(hour=h), 1.0) for h in (1, 2, 3)]
                   + [(t.replace(day=3), 5.0)])
    assert resample(df, "month").first().mean_discharge == 2.0


def test_a_missing_flow_drops_the_peak_of_its_year(spark):
    daily = spark.createDataFrame(
        [("W1", D(2001, 1, d), f, 10.0, 0, 0, 0) for d, f in [(1, 5.0), (2, None), (3, 7.0)]],
        "site_no STRING, day DATE, flow DOUBLE, stage DOUBLE, run BIGINT, "
        "inund_days BIGINT, inundation INT")
    assert annual.flood_peaks(daily).count() == 0
    peak = annual.flood_peaks(daily, skip_nulls=True).first()
    assert (peak.day, peak.flow) == (D(2001, 1, 3), 7.0)


def test_profile_quartiles_interpolate(spark):
    df = spark.createDataFrame([("W1", float(v)) for v in (1, 2, 3, 10)],
                               "site_no STRING, flow DOUBLE")
    r = column_profile(df, columns=("flow",)).first()
    assert (r.min, r.q1, r.median, r.q3, r.max, r.mean) == (1.0, 1.75, 2.5, 4.75, 10.0, 4.0)


def rows_of(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_annual_tables_of_the_worked_weir(spark):
    stage, daily = _weir_tables(spark)
    # Exactly 33.5 on 27 September does not count as above the crest.
    assert rows_of(annual.overtopping_summary(daily), "wy") == [
        ("W1", 2000, 1, D(2000, 9, 28), D(2000, 9, 28)), ("W1", 2001, 3, D(2000, 10, 1), D(2000, 10, 4))]
    # It does count as reaching it.
    assert rows_of(events.overtopping_timing(stage), "wy") == [
        ("W1", 2000, D(2000, 9, 27), D(2000, 9, 28), 363, 364, 2), ("W1", 2001, D(2000, 10, 1), D(2000, 10, 4), 1, 4, 3)]
    assert rows_of(annual.annual_max_duration(daily), "wy") == [("W1", 2000, 4), ("W1", 2001, 5), ("W1", 2002, 0)]
    assert rows_of(annual.annual_peak_ties(daily).select("wy", "day", "flow", "n_tied"), "day") == [
        (2000, D(2000, 9, 28), 6000.0, 2), (2000, D(2000, 9, 29), 6000.0, 2),
        (2001, D(2000, 10, 6), 9500.0, 1), (2002, D(2001, 10, 1), 100.0, 1)]
    internal = daily.withColumn("stage_is_filled", daily["day"] == D(2000, 9, 30))
    assert rows_of(annual.record_extent(internal), "site_no") == [("W1", D(2000, 9, 26), D(2001, 10, 1), 11, 5, 1)]


def test_modelling_table_takes_every_differing_gauge_value(spark):
    _, daily = _weir_tables(spark)
    gauge = lambda day, value, site="11999501", stat="00003": (site, "WRES", "00060", stat, day, value, "A")
    values = spark.createDataFrame(
        [gauge(D(2000, 9, 30), 7.0)] * 2 + [gauge(D(2000, 10, 1), 8.0), gauge(D(2000, 10, 1), 9.0),
         gauge(D(2000, 10, 2), 1.0, site="11999502"), gauge(D(2000, 10, 4), 1.0, stat="00001")], SCHEMAS["daily_values"])
    got = stations.model_table(daily, values).select("day", "inund_days", "gauge_site_no", "gauge_wy", "gauge_flow")
    assert rows_of(got.where("day BETWEEN '2000-09-30' AND '2000-10-04'"), "day", "gauge_flow") == [
        (D(2000, 9, 30), 4, "11999501", 2000, 7.0), (D(2000, 10, 1), 5, "11999501", 2001, 8.0),
        (D(2000, 10, 1), 5, "11999501", 2001, 9.0), (D(2000, 10, 2), 2, "11999501", 2001, None),
        (D(2000, 10, 4), 3, "11999501", 2001, None)]
    codes = spark.createDataFrame([("00060", "discharge", "ft3/s", "Flow")], SCHEMAS["parameter_codes"])
    picked = stations.select_daily_values(values, codes, ["11999501"]).select("obs_date", "water_year", "label", "value")
    assert rows_of(picked, "obs_date", "value") == [
        (D(2000, 9, 30), 2000, "Flow", 7.0), (D(2000, 10, 1), 2001, "Flow", 8.0), (D(2000, 10, 1), 2001, "Flow", 9.0)]


def test_rollups_and_catalogue_of_a_worked_station(spark):
    T = datetime.datetime
    reading = lambda t, temp, q: ("S1", "HYDS", t.replace(tzinfo=UTC), "UTC", temp, "A", q, "A", None, None, None, None)
    rows = [reading(T(2000, 1, 31, 22, 0), 4.0, 10.0), reading(T(2000, 1, 31, 22, 45), 6.0, None),
            reading(T(2000, 1, 31, 23, 59), 11.0, 40.0), reading(T(2000, 2, 1, 0, 0), 1.0, -8.0)]
    df = spark.createDataFrame(rows, SCHEMAS["uv_readings"])
    got = station_rollups(df).select("grain", "bucket_start", "n_readings", "mean_temp", "mean_discharge", "mean_stage")
    assert rows_of(got, "grain", "bucket_start") == [
        ("day", T(2000, 1, 31), 3, 7.0, None, None), ("day", T(2000, 2, 1), 1, 1.0, -8.0, None),
        ("hour", T(2000, 1, 31, 22), 2, 5.0, None, None), ("hour", T(2000, 1, 31, 23), 1, 11.0, 40.0, None),
        ("hour", T(2000, 2, 1, 0), 1, 1.0, -8.0, None),
        ("month", T(2000, 1, 1), 3, 7.0, None, None), ("month", T(2000, 2, 1), 1, 1.0, -8.0, None)]
    assert rows_of(resample(df, "day").select("day", "mean_temp"), "day") == [(D(2000, 1, 31), 7.0), (D(2000, 2, 1), 1.0)]
    assert rows_of(stations.series_catalog(df), "parameter_cd") == [
        ("S1", "00010", D(2000, 1, 31), D(2000, 2, 1), 4), ("S1", "00060", D(2000, 1, 31), D(2000, 2, 1), 3)]


def test_quality_reports_of_worked_lines(spark):
    lines = spark.createDataFrame(
        [("W1", "1/1/2000 1:00:00", 3.0, 1, None), ("W1", "1/1/2000 2:00:00", None, 1, "ice"), ("W1", "", float("nan"), 151, "ice"),
         ("W1", "2/30/2000 1:00:00", 2.0, None, None)], SCHEMAS["weir_stage"])
    assert rows_of(quality.quality_code_counts(lines), "qual") == [("W1", 1, 2, 1), ("W1", 151, 1, 1)]
    assert rows_of(quality.missing_stage_count(lines), "site_no") == [("W1", 4, 2, 2)]
    assert rows_of(quality.distinct_quality_codes(lines), "column_name", "value") == [
        ("W1", "qual", None), ("W1", "qual", "1"), ("W1", "qual", "151"), ("W1", "remark", None), ("W1", "remark", "ice")]
