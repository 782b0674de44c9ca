"""Column profiles and the per-station preview, against brute force."""

from __future__ import annotations

import datetime
import random
from collections import Counter

from gaugeflow.operators.columns import clean_names, snake_case
from gaugeflow.operators.quality import column_profile_approx, duplicate_reading_keys
from gaugeflow.operators.stations import readings_preview, select_readings
from gaugeflow.sources.tables import SCHEMAS

UTC = datetime.timezone.utc


def readings(rng, site, n, start):
    # Made-up station readings for the tests, every 15 minutes from ``start``.
    out = []
    for i in range(n):
        q = None if rng.random() < 0.1 else rng.choice([rng.uniform(-50, 5000), 12.0])
        stage = None if site == "S3" else rng.uniform(0, 30)
        out.append((site, "HYDS", start + datetime.timedelta(minutes=15 * i), "UTC",
                    None, None, q, "A", stage, "A", None, None))
    return out


def test_approx_quartiles_within_rank_error(spark):
    rng = random.Random(3)
    start = datetime.datetime(2000, 1, 1, tzinfo=UTC)
    rows = readings(rng, "S1", 5000, start) + readings(rng, "S2", 7, start) \
        + readings(rng, "S3", 300, start)
    df = spark.createDataFrame(rows, SCHEMAS["uv_readings"])
    got = {(r.site_no, r.column_name): r for r in column_profile_approx(df).collect()}
    for site in ("S1", "S2", "S3"):
        for col, idx in (("x_00060_00000", 6), ("x_00065_00000", 8)):
            values = sorted(r[idx] for r in rows if r[0] == site and r[idx] is not None)
            p = got[(site, col)]
            assert p.n_missing == sum(1 for r in rows if r[0] == site and r[idx] is None)
            if not values:
                assert (p.min, p.q1, p.median, p.q3, p.mean, p.max) == (None,) * 6
                continue
            n = len(values)
            assert p.min == values[0] and p.max == values[-1]
            assert abs(p.mean - sum(values) / n) < 1e-9 * max(1.0, abs(p.mean))
            for prob, q in ((0.25, p.q1), (0.5, p.median), (0.75, p.q3)):
                ranks = [i + 1 for i, v in enumerate(values) if v == q]
                assert ranks, f"{q} is not a value of {site} {col}"
                assert min(abs(r - prob * n) for r in ranks) <= 0.01 * n + 1


def test_preview_takes_earliest_rows_per_station(spark):
    rng = random.Random(5)
    start = datetime.datetime(2000, 1, 1, tzinfo=UTC)
    rows = readings(rng, "S1", 50, start) + readings(rng, "S2", 4, start)
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMAS["uv_readings"]).repartition(4)
    got = sorted((r.site_no, r.rank, r.date_time) for r in readings_preview(df).collect())
    expected = []
    for site in ("S1", "S2"):
        times = sorted(r[2] for r in rows if r[0] == site)[:6]
        expected += [(site, i + 1, t) for i, t in enumerate(times)]
    assert [(s, k, t.astimezone(UTC)) for s, k, t in got] == expected


def test_snake_case_names():
    assert snake_case("Height.Sac") == "height_sac"
    assert snake_case("dateTime") == "date_time"
    assert snake_case("x_00060_00000_cd") == "x_00060_00000_cd"
    assert snake_case("Débit (ft3/s)") == "debit_ft3_s"
    assert snake_case("% Flow") == "percent_flow"
    assert snake_case("1st value") == "x1st_value"
    assert clean_names(["Flow", "flow", "FLOW", "flow_2"]) == ["flow", "flow_2", "flow_3",
                                                              "flow_2_2"]


def test_duplicate_keys_both_join_paths_match_brute_force(spark):
    rng = random.Random(7)
    t0 = datetime.datetime(2020, 1, 1, tzinfo=UTC)
    rows = readings(rng, "S1", 40, t0) + readings(rng, "S2", 30, t0)
    rows += rows[3:9]                                    # plain repeats
    rows += [rows[10][:6] + (999.0,) + rows[10][7:]]     # a revised value
    rows += [rows[12][:7] + ("a",) + rows[12][8:]]       # qualifier differing only in case
    rows += [(None, "HYDS", t0, "UTC") + (None,) * 8] * 2  # repeated row without site
    rows += [("S3", "HYDS", t0, "UTC") + (None,) * 8]
    df = spark.createDataFrame(rows, SCHEMAS["uv_readings"])
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[2]), []).append(r)
    want = {k: (len(v), len(set(v)), len(set(v)) > 1) for k, v in groups.items() if len(v) >= 2}
    got = {(r.site_no, r.date_time.replace(tzinfo=UTC)): (r.n_rows, r.n_versions, r.is_revision)
           for r in duplicate_reading_keys(df).collect()}
    assert got == want


def test_select_readings_date_bounds_are_utc_days(spark):
    t = [datetime.datetime(2001, 3, 1, 0, 0, tzinfo=UTC),
         datetime.datetime(2001, 2, 28, 23, 59, 59, 999999, tzinfo=UTC),
         datetime.datetime(2001, 3, 5, 23, 59, 59, 999999, tzinfo=UTC),
         datetime.datetime(2001, 3, 6, 0, 0, tzinfo=UTC),
         datetime.datetime(2001, 3, 3, 12, 0, tzinfo=UTC), None]
    rows = [(site, "HYDS", ts, "UTC", 1.0, "A", None, None, 2.0, "P", None, None)
            for site in ("S1", "S2") for ts in t]
    df = spark.createDataFrame(rows, SCHEMAS["uv_readings"])
    cases = [(["S1"], "2001-03-01", "2001-03-05"), (None, "2001-03-01", None),
             (None, None, "2001-03-05"), (["S2", "S9"], None, None)]
    for sites, start, end in cases:
        lo = datetime.datetime.fromisoformat(start).replace(tzinfo=UTC) if start else None
        hi = (datetime.datetime.fromisoformat(end).replace(tzinfo=UTC)
              + datetime.timedelta(days=1)) if end else None
        want = Counter((r[0], r[2]) for r in rows
                      if (not sites or r[0] in sites)
                      and (lo is None or (r[2] is not None and r[2] >= lo))
                      and (hi is None or (r[2] is not None and r[2] < hi)))
        got = Counter((r.site_no, r.date_time.replace(tzinfo=UTC) if r.date_time else None)
                      for r in select_readings(df, sites, start=start, end=end).collect())
        assert got == want, (sites, start, end)
