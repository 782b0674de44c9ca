"""Water-year labels and time-text parsing, checked day by day against Python."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from gaugeflow.functions.calendar import water_calendar
from gaugeflow.functions.timeparse import parse_mdy_hms, parse_ymd


def test_water_calendar_every_day_of_four_years(spark):
    start = datetime.date(1995, 9, 25)
    days = [start + datetime.timedelta(days=i) for i in range(4 * 366)]
    df = spark.createDataFrame([(d,) for d in days], "day DATE")
    got = {r.day: (r.year_label, r.doy, r.wy, r.dowy)
           for r in df.withColumns(water_calendar("day")).collect()}
    for d in days:
        wy = d.year + (1 if d.month >= 10 else 0)
        dowy = (d - datetime.date(wy - 1, 10, 1)).days + 1
        assert got[d] == (f"{d.year:04d}", d.timetuple().tm_yday, wy, dowy)
    assert got[datetime.date(1996, 9, 30)][3] == 366
    assert got[datetime.date(1997, 9, 30)][3] == 365


def test_logger_time_text(spark):
    # Made-up logger lines, including the kinds of broken text loggers write.
    texts = ["1/5/1996 13:00:00", " 12/31/2020 0:00:00 ", "2/29/1996 1:00:00",
             "2/30/1996 1:00:00", "2/29/1997 1:00:00", "3/1/1996", "", None, "#VALUE!",
             "1/1/1996 24:00:00", "1/1/1996 1:60:00", "1/1/1996 1:00:60", "13/1/1996 1:00:00",
             "001/5/1996 1:00:00", "1/5/96 1:00:00", "1/5/1996 1:0:00", "1/5/1996T1:00:00",
             "01/05/1996 01:02:03"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r.ts for r in df.select(parse_mdy_hms("t").alias("ts")).collect()]
    assert got == ([datetime.datetime(1996, 1, 5, 13), datetime.datetime(2020, 12, 31),
                    datetime.datetime(1996, 2, 29, 1)] + [None] * 14
                   + [datetime.datetime(1996, 1, 5, 1, 2, 3)])


def test_flow_day_text(spark):
    texts = ["1996-10-01", "2000-02-29", " 1996-1-5 ", "1999-02-29", "1996-13-01", "10/1/1996",
             "", None, "1996-10", "1996-10-01 00:00", "19961-10-01"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r.d for r in df.select(parse_ymd("t").alias("d")).collect()]
    assert got == [datetime.date(1996, 10, 1), datetime.date(2000, 2, 29),
                   datetime.date(1996, 1, 5)] + [None] * 8


def test_parsed_times_are_zone_less(spark):
    df = spark.createDataFrame([("7/1/2000 12:00:00",)], "t STRING")
    assert dict(df.select(parse_mdy_hms("t").alias("ts")).dtypes)["ts"] == "timestamp_ntz"
    assert df.select(F.hour(parse_mdy_hms("t"))).first()[0] == 12


def test_clock_times_ignore_the_session_zone(spark):
    # 2:30 on this day does not exist in Pacific time; a logger clock still reads it.
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("3/10/2019 2:30:00",)], "t STRING")
        got = df.select(parse_mdy_hms("t").alias("ts")).first().ts
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == datetime.datetime(2019, 3, 10, 2, 30)


def _python_parse(text):
    import re
    if text is None:
        return None
    t = text.strip(" ")
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})", t)
    if not m:
        return None
    mo, d, y, h, mi, s = (int(g) for g in m.groups())
    try:
        return datetime.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def test_logger_time_text_against_python(spark):
    from hypothesis import given, settings, strategies as st

    def pad(n, width):
        return st.sampled_from([str(n), str(n).zfill(width)])

    part = st.tuples(st.integers(0, 13), st.integers(0, 32), st.integers(1, 9999),
                     st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
                     st.sampled_from(["", " ", "  "]), st.sampled_from(["", " "]))
    text = part.flatmap(lambda p: st.tuples(pad(p[0], 2), pad(p[1], 2), pad(p[2], 4),
                                            pad(p[3], 2), st.just(str(p[4]).zfill(2)),
                                            st.just(str(p[5]).zfill(2)),
                                            st.just(p[6]), st.just(p[7])))
    texts = st.lists(text.map(lambda q: f"{q[6]}{q[0]}/{q[1]}/{q[2]} {q[3]}:{q[4]}:{q[5]}{q[7]}"),
                     min_size=50, max_size=200)

    @settings(max_examples=5, deadline=None)
    @given(texts)
    def check(batch):
        df = spark.createDataFrame([(t,) for t in batch], "t STRING")
        got = [r.ts for r in df.select(parse_mdy_hms("t").alias("ts")).collect()]
        assert got == [_python_parse(t) for t in batch]

    check()
