"""Extended discharge records and stage on one level, on small made-up records."""

from __future__ import annotations

import datetime
import itertools

import duckdb
import numpy as np
import pytest

from gaugeflow.operators import datum, discharge, record_extension
from gaugeflow.plans import analysis
from gaugeflow.plans.oracles import load_oracles
from gaugeflow.sources.tables import SCHEMAS
from helpers import bag_difference

UTC = datetime.timezone.utc
D = datetime.date


def daily_flows(scale=1.0):
    """Rows of gauges that follow one river more or less closely, with outages, ties, repeats and odd values."""
    draw = np.random.default_rng(21)
    river = 3 + 0.4 * np.sin(np.arange(1200) / 40) + 0.1 * draw.normal(size=1200)
    noise = {"a": 0.02, "b": 0.05, "c": 0.1, "d": 0.3, "far": 3.0}
    rows = []
    for k, (site, spread) in enumerate(noise.items()):
        flows = 10 ** (river * (1 + k / 5) + spread * draw.normal(size=1200))
        for i in range(60 * k, 1200 - 90 * k):
            if not 300 + 40 * k < i < 420 + 40 * k:
                rows.append((site, i, float(flows[i])))
    # A gauge with the flows of "b", one of constant flow, one too short, one that is dry or runs backwards.
    rows += [("b2", i, q) for site, i, q in rows if site == "b"]
    rows += [("flat", i, 70.0) for i in range(900)] + [("short", i, float(10 ** river[i])) for i in range(364)]
    rows += [("dry", i, -5.0 if i % 2 else 0.0) for i in range(500)] + [("a", 350, None), ("a", 351, float("nan")), ("a", 5, 0.01)]
    rows = [(site, i, q * scale if q is not None and site == "a" else q) for site, i, q in rows] + rows[-1200:-1100]
    day = lambda i: D(1999, 1, 1) + datetime.timedelta(days=i)
    return ([(site, "WRES", "00060", "00003", day(i), q, "A") for site, i, q in rows]
            + [("a", "WRES", "00060", "00001", day(350), 9e9, "A"), ("a", "WRES", "00010", "00003", day(350), 9e9, "A")])


@pytest.mark.parametrize("gauges_per_block", [1, 3, 128])
def test_missing_flow_comes_from_the_gauge_most_alike(spark, gauges_per_block):
    df = spark.createDataFrame(daily_flows(), SCHEMAS["daily_values"])
    flows = discharge.largest_daily_flow(df)
    estimates = record_extension.estimate_missing_flow(flows, gauges_per_block=gauges_per_block).cache()
    got = record_extension.complete_record(flows, estimates).collect()
    with duckdb.connect() as con:
        con.register("daily_values", df.toPandas())
        want = con.sql(load_oracles()["extended_gauge_flow"]).fetchall()
    assert not bag_difference(want, got)
    donors = {(r.site_no, r.donor_site_no): r for r in record_extension.donors_used(estimates).collect()}
    # "b" and "b2" are equally like "a"; the first by name is its donor. "b" itself lacks what "b2" lacks.
    assert ("a", "b") in donors and ("a", "b2") not in donors and ("b", "a") in donors
    assert not {"far", "flat", "short", "dry"} & set(itertools.chain(*donors))
    assert all(r.correlation >= 0.7 and r.shared_days >= 365 and r.estimated_days > 0 for r in donors.values())
    estimates.unpersist()


def test_estimates_scale_with_their_gauge(spark):
    plain, scaled = ({(r.site_no, r.day): r.flow for r in record_extension.estimate_missing_flow(
        discharge.largest_daily_flow(spark.createDataFrame(daily_flows(s), SCHEMAS["daily_values"]))).collect()} for s in (1, 250))
    assert {key: q * 250 if key[0] == "a" else q for key, q in plain.items()} == pytest.approx(scaled)


def test_extended_record_is_written_with_its_donors(spark, tmp_path):
    spark.createDataFrame(daily_flows(), SCHEMAS["daily_values"]).write.parquet(f"{tmp_path}/daily_values.parquet")
    record = analysis.extended_gauge_flow(spark, str(tmp_path), f"{tmp_path}/out")
    donors = spark.read.parquet(f"{tmp_path}/out/donors")
    assert record.where("donor_site_no IS NOT NULL").count() == donors.agg({"estimated_days": "sum"}).first()[0] > 0
    assert record.count() == record.select("site_no", "day").distinct().count()


def split_cost(stages, starts, period_cost):
    ends = [*starts[1:], len(stages)]
    return sum(np.abs(stages[a:b] - np.median(stages[a:b])).sum() + period_cost for a, b in zip(starts, ends))


def test_periods_are_the_best_of_all_splits():
    draw = np.random.default_rng(22)
    for n, period_cost in itertools.product((1, 2, 5, 9), (0.0, 0.5, 2.0, 50.0)):
        for _ in range(6):
            stages = draw.normal(size=n).round(1) + 3 * (np.arange(n) > draw.integers(n))
            best = min(split_cost(stages, [0, *cuts], period_cost)
                       for k in range(n) for cuts in itertools.combinations(range(1, n), k))
            starts = datum.split_periods(stages, period_cost)
            assert starts[0] == 0 and starts == sorted(set(starts))
            assert split_cost(stages, starts, period_cost) == pytest.approx(best)


def test_resets_are_taken_out_and_floods_stay(spark, tmp_path):
    t0, rows = datetime.datetime(2004, 1, 1, 6, tzinfo=UTC), []
    for i in range(700):
        if 100 <= i < 110:
            continue
        stage = 20.0 + i % 3 - (8 if i >= 400 else 0) + (15 if 200 <= i < 220 else 0)
        t = t0 + datetime.timedelta(days=i)
        rows += [("reset", t, stage - 1), ("reset", t + datetime.timedelta(hours=17), stage + 1), ("reset", t, None),
                 ("reset", t, float("nan")), ("steady", t, 5.0)]
    rows += [("none", t0, None), ("one", t0, 3.0)]
    readings = spark.createDataFrame([(s, "HYDS", t, "UTC", None, None, None, None, v, "A", None, None) for s, t, v in rows],
                                     SCHEMAS["uv_readings"])
    got = analysis.level_stage_records(spark, readings, str(tmp_path)).collect()
    assert len(got) == 690 + 690 + 1
    reset_on = D(2004, 1, 1) + datetime.timedelta(days=400)
    for r in got:
        if r.site_no == "reset":
            i = (r.day - D(2004, 1, 1)).days
            assert r.period_start == (reset_on if i >= 400 else D(2004, 1, 1))
            assert r.level == (13.0 if i >= 400 else 21.0)
            assert r.corrected_stage == pytest.approx(12.0 + i % 3 + (15 if 200 <= i < 220 else 0))
        else:
            assert r.stage == r.level == r.corrected_stage and r.period_start == D(2004, 1, 1)
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/jumps").collect()] == [("reset", reset_on, -8.0)]
