"""Streaming jobs: restarts neither lose nor repeat rows, late rows are handled.

Each test lands small Parquet files one after another in a landing folder
and restarts the stream on the same output folder between arrivals, then
compares with the batch job over all files landed.
"""

from __future__ import annotations

import collections
import datetime
import os
import random
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gaugeflow.operators.inundation import inundation_days
from gaugeflow.operators.weir import bypass_flow_days, weir_stage_readings
from gaugeflow.sources.tables import SCHEMAS
from gaugeflow.streaming.crest_alerts import alert_changes, stream_crest_alerts
from gaugeflow.streaming.daily_means import daily_partials, stream_daily_means
from gaugeflow.streaming.hourly_watermark import stream_hourly_means_watermark
from gaugeflow.streaming.inundation_update import stream_inundation_update
from gaugeflow.streaming.late_readings import hourly_means_late_readings
from gaugeflow.streaming.weir_ingest import read_ingested, stream_weir_ingest
from helpers import bag_difference

UTC = datetime.timezone.utc


def land(folder, table: str, n: int, rows: list[tuple]):
    schema = SCHEMAS[table]
    arrow_types = {"StringType()": pa.string(), "DoubleType()": pa.float64(),
                   "IntegerType()": pa.int32(), "TimestampType()": pa.timestamp("us", tz="UTC"),
                   "DateType()": pa.date32()}
    fields = [pa.field(f.name, arrow_types[repr(f.dataType)]) for f in schema.fields]
    cols = list(zip(*rows)) if rows else [[] for _ in fields]
    arrays = [pa.array(list(c), type=f.type) for c, f in zip(cols, fields)]
    path = folder / f"{table}_{n:03d}.parquet"
    pq.write_table(pa.Table.from_arrays(arrays, schema=pa.schema(fields)), str(path))
    # Files are picked up in modification-time order; space arrivals a minute apart.
    stamp = time.time() - 3600 + 60 * n
    os.utime(path, (stamp, stamp))


def reading(site, ts, temp=None, q=None, stage=None):
    return (site, "HYDS", ts, "UTC", temp, "A" if temp is not None else None, q,
            "A" if q is not None else None, stage, "A" if stage is not None else None, None, None)


def all_rows(spark, folder, table):
    return spark.read.schema(SCHEMAS[table]).parquet(str(folder / f"{table}_*.parquet"))


def stage_line(site, text, point, qual=1):
    return (site, text, point, qual, None)


def test_weir_ingest_resumes_without_loss_or_repeats(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    land(landing, "weir_stage", 1, [stage_line("W1", "1/1/2000 1:00:00", 30.0),
                                    stage_line("W1", "1/1/2000 2:00:00", None)])
    first = stream_weir_ingest(spark, str(landing), out).count()
    assert first == 2
    # Made-up broken logger text for the quarantine.
    land(landing, "weir_stage", 2, [stage_line("W1", "2/30/2000 1:00:00", 31.0),
                                    stage_line("W2", "1/2/2000 0:00:00", 34.0),
                                    stage_line("W2", "#VALUE!", 1.0)])
    got = stream_weir_ingest(spark, str(landing), out)
    expected = weir_stage_readings(all_rows(spark, landing, "weir_stage"))
    report = bag_difference(expected.collect(), got.collect())
    assert not report, report
    rejected = read_ingested(spark, f"{out}/table", "quarantined")
    assert sorted(r.date_text for r in rejected.collect()) == ["#VALUE!", "2/30/2000 1:00:00"]


def test_daily_means_take_late_readings(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    t0 = datetime.datetime(2001, 3, 1, 23, 45, tzinfo=UTC)
    land(landing, "uv_readings", 1, [reading("S1", t0, 10.0, 100.0, 2.0),
                                     reading("S1", t0 + datetime.timedelta(minutes=15), 11.0,
                                             None, 3.0)])
    stream_daily_means(spark, str(landing), out).collect()
    # A late reading for the first day, and a new day.
    land(landing, "uv_readings", 2, [reading("S1", t0 - datetime.timedelta(hours=5), 7.0,
                                             50.0, 1.0),
                                     reading("S2", t0, None, 5.0, None)])
    got = stream_daily_means(spark, str(landing), out)
    expected = daily_partials(all_rows(spark, landing, "uv_readings"))
    report = bag_difference(expected.collect(), got.collect())
    assert not report, report
    day1 = got.where((F.col("site_no") == "S1") & (F.col("day") == datetime.date(2001, 3, 1)))
    row = day1.first()
    assert row.n_readings == 2 and row.mean_temp == 8.5 and row.mean_discharge == 75.0


def test_hourly_means_drop_readings_beyond_the_lateness_bound(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    h = datetime.datetime(2005, 6, 1, 10, 0, tzinfo=UTC)
    minutes = datetime.timedelta(minutes=1)
    land(landing, "uv_readings", 1, [reading("S1", h + 5 * minutes, 10.0),
                                     reading("S1", h + 65 * minutes, 20.0)])
    # 15:00 moves the watermark to 13:00 (newest minus two hours) for the next batch;
    # 11:30 arrives before that and still counts.
    land(landing, "uv_readings", 2, [reading("S1", h + 300 * minutes, 30.0),
                                     reading("S1", h + 90 * minutes, 40.0)])
    # Hours 10 and 11 close in this batch and are emitted.
    land(landing, "uv_readings", 3, [reading("S1", h + 240 * minutes, 50.0)])
    # Too late: hour 10 has already been emitted, so the reading is dropped.
    # Another station delivers its older record only now, and loses nothing.
    year = datetime.timedelta(days=365)
    land(landing, "uv_readings", 4, [reading("S1", h + 30 * minutes, 99.0),
                                     reading("S2", h - year, 1.0), reading("S2", h - year + 59 * minutes, None, 4.0),
                                     reading("S2", h - year + 180 * minutes, 2.0)])
    got = stream_hourly_means_watermark(spark, str(landing), str(tmp_path / "out"),
                                        max_files_per_trigger=1)
    rows = {(r.site_no, r.hour_start.hour): (r.n_readings, r.mean_temp) for r in got.collect()}
    assert rows == {("S1", 10): (1, 10.0), ("S1", 11): (2, 30.0), ("S2", 10): (2, None)}


def test_inundation_update_recomputes_days_after_a_late_row(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    days = [datetime.date(2006, 1, 1) + datetime.timedelta(days=i) for i in range(10)]
    flows = [100.0, 100.0, 5000.0, 5000.0, 100.0, 5000.0, 100.0, 100.0, None, 100.0]
    flow_rows = [("W1", d.isoformat(), f, "A" if f is not None else None, "WRES")
                 for d, f in zip(days, flows)]
    stage = [("W1", f"{d.month}/{d.day}/{d.year} 12:00:00", s, 1, None)
             for d, s in zip(days, [10.0, 35.0, 10.0, 10.0, 10.0, 10.0, 34.0, 34.0, 10.0, 40.0])]
    land(landing, "bypass_flow", 1, flow_rows[:6])
    land(landing, "weir_stage", 1, stage[:6])
    stream_inundation_update(spark, str(landing), out).collect()
    # Late lines: day 5 overtops after all, and the rest of the record arrives.
    land(landing, "weir_stage", 2, [("W1", "1/5/2006 18:00:00", 33.5, 1, None)] + stage[6:])
    land(landing, "bypass_flow", 2, flow_rows[6:])
    got = stream_inundation_update(spark, str(landing), out)
    expected = inundation_days(weir_stage_readings(all_rows(spark, landing, "weir_stage")),
                               bypass_flow_days(all_rows(spark, landing, "bypass_flow")))
    report = bag_difference(expected.collect(), got.collect())
    assert not report, report
    counter = [r.inund_days for r in got.orderBy("day").collect()]
    assert counter == [0, 1, 2, 3, 1, 2, 1, 2, 0, 1]


def plain_alerts(lines, crest=33.5):
    """Alerts by walking through each site's largest stage per time."""
    stages = {}
    for site, text, point, *_ in lines:
        if point is not None:
            time_ = datetime.datetime.strptime(text, "%m/%d/%Y %H:%M:%S")
            stages[site, time_] = max(point, stages.get((site, time_), point))
    alerts = []
    last_site, run = None, None
    for (site, time_), stage in sorted(stages.items()):
        if site != last_site:
            last_site, run = site, None
        if stage >= crest:
            if run is None:
                run = [site, time_, None, stage, 0]
                alerts.append(run)
            run[3], run[4] = max(run[3], stage), run[4] + 1
        elif run:
            run[2], run = time_, None
    return [tuple(a) for a in alerts]


def test_alerts_are_given_and_withdrawn_as_lines_arrive(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()

    def line(hour, point):  # hours count from 22:00 on the last day of a month
        t = datetime.datetime(2006, 1, 31, 22) + datetime.timedelta(hours=hour)
        return stage_line("W1", f"{t.month}/{t.day}/{t.year} {t.hour}:00:00", point)

    def alerts(rows):
        start = datetime.datetime(2006, 1, 31, 22)
        hours = lambda t: t and int((t - start).total_seconds() / 3600)
        return sorted((hours(r.start_time), hours(r.end_time), r.peak_stage, r.n_times) for r in rows.collect())

    land(landing, "weir_stage", 1, [line(0, 34.0), line(1, 35.0), line(4, 33.5), line(5, 30.0)])
    assert alerts(stream_crest_alerts(spark, str(landing), out)) == [(0, 5, 35.0, 3)]
    # A late low stage splits the alert across the month's end.
    land(landing, "weir_stage", 2, [line(2, 33.4)])
    assert alerts(stream_crest_alerts(spark, str(landing), out)) == [(0, 2, 35.0, 2), (4, 5, 33.5, 1)]
    # The same hour again, now at the crest, joins it; a later rise has no end yet.
    land(landing, "weir_stage", 3, [line(2, 36.0), line(9, 33.5), line(8, None)])
    assert alerts(stream_crest_alerts(spark, str(landing), out)) == [(0, 5, 36.0, 4), (9, None, 33.5, 1)]
    changes = alert_changes(spark, out, 1)
    assert alerts(changes.where("change = 'withdrawn'")) == [(0, 2, 35.0, 2), (4, 5, 33.5, 1)]
    assert alerts(changes.where("change = 'given'")) == [(0, 5, 36.0, 4), (9, None, 33.5, 1)]


def test_alerts_do_not_depend_on_the_order_of_arrival(spark, tmp_path):
    draw = random.Random(21)
    lines = []
    for _ in range(400):
        t = datetime.datetime(2006, 2, 20) + datetime.timedelta(hours=draw.randrange(400))
        lines.append(stage_line(draw.choice(["W1", "W2"]), f"{t.month}/{t.day}/{t.year} {t.hour}:00:00",
                                draw.choice([33.4, 33.5, 34.0, 32.0, None])))
    for run in range(2):
        landing, out = tmp_path / f"landing{run}", str(tmp_path / f"out{run}")
        landing.mkdir()
        draw.shuffle(lines)
        for n in range(4):
            land(landing, "weir_stage", n, lines[n::4])
            if n == 1:
                stream_crest_alerts(spark, str(landing), out, max_files_per_trigger=1)
        got = stream_crest_alerts(spark, str(landing), out, max_files_per_trigger=1)
        assert sorted(map(tuple, got.collect())) == sorted(plain_alerts(lines))


def test_late_readings_and_hourly_means_add_up_to_the_deliveries(spark, tmp_path):
    draw = random.Random(22)
    t0 = datetime.datetime(2012, 3, 1, tzinfo=UTC)
    minutes = lambda n: datetime.timedelta(minutes=n)
    rows = []
    for site, delay in (("S1", 0), ("S2", 90 * 24 * 60)):  # the second delivers all months later
        for i in range(150):
            late = draw.choice([0, 0, 0, 0, 500, 3000])
            received = t0 + minutes(30 * i + 20 - 30 * i % 120 + 120 + late + delay)
            rows.append((site, received, t0 + minutes(30 * i), draw.choice([None, 5.0, 7.0]), 1.0 * i, None))
    rows += rows[:5]
    newest = {}
    for r in rows:
        before = [o[2] for o in rows if o[0] == r[0] and o[1] < r[1]]
        newest[r[:2]] = max(before, default=None)
    hour_end = lambda t: t.replace(minute=0) + minutes(60)
    is_late = lambda r: newest[r[:2]] is not None and hour_end(r[2]) + minutes(360) <= newest[r[:2]]
    want = collections.Counter((*r, newest[r[:2]]) for r in rows if is_late(r))
    hours = collections.defaultdict(list)
    for r in rows:
        if not is_late(r):
            hours[r[0], r[2].replace(minute=0, tzinfo=None)].append(r)
    assert len(want) > 5
    for run in range(2):
        landing, out = tmp_path / f"landing{run}", str(tmp_path / f"out{run}")
        landing.mkdir()
        draw.shuffle(rows)
        for n in range(3):
            land(landing, "uv_deliveries", n, rows[n::3])
            if n == 0:
                hourly_means_late_readings(spark, str(landing), out)
        late = hourly_means_late_readings(spark, str(landing), out, max_files_per_trigger=1).collect()
        utc = lambda v: v.astimezone(UTC) if isinstance(v, datetime.datetime) else v
        assert collections.Counter(tuple(utc(v) for v in r) for r in late) == want
        means = {(r.site_no, r.hour_start): r for r in spark.read.parquet(f"{out}/hourly_means").collect()}
        assert {k: r.n_readings for k, r in means.items()} == {k: len(v) for k, v in hours.items()}
        for key, found in hours.items():
            temps = [r[3] for r in found]
            assert means[key].mean_temp == (None if None in temps else sum(temps) / len(temps))
