"""Floods, tides, bridged outages, upstream flow and inundation models, on small made-up records."""

from __future__ import annotations

import datetime
import math
import random
import time

import numpy as np
import pytest

from gaugeflow.operators import columns, discharge, inundation_model, quality, rating, spikes, weir
from gaugeflow.operators.flood_frequency import flood_frequency, frequency_factor, gamma_cdf, gamma_quantile
from gaugeflow.sources.tables import SCHEMAS

UTC = datetime.timezone.utc
HOUR = datetime.timedelta(hours=1)
D = datetime.date


def discharge_readings(spark, rows):
    return spark.createDataFrame([(site, "HYDS", t, "UTC", None, None, q, "A", None, None, None, None)
                                  for site, t, q in rows], SCHEMAS["uv_readings"])


# Frequency factors from published tables of the Pearson type III distribution: skew, probability, factor.
PUBLISHED = [(0.0, 0.5, 0.0), (0.0, 0.99, 2.32635), (1.0, 0.5, -0.16397), (1.0, 0.9, 1.34039), (1.0, 0.98, 2.54206),
             (1.0, 0.99, 3.02256), (-1.0, 0.5, 0.16397), (-1.0, 0.99, 1.58838), (0.5, 0.99, 2.68572), (2.0, 0.99, 3.60517)]


@pytest.mark.parametrize("skew, p, factor", PUBLISHED)
def test_frequency_factors_match_published_tables(skew, p, factor):
    assert frequency_factor(skew, p) == pytest.approx(factor, abs=6e-6)


def test_frequency_factors_of_any_skew():
    for p in (0.5, 0.8, 0.9, 0.96, 0.98, 0.99):
        # Skew 2 is an exponential distribution.
        assert frequency_factor(2.0, p) == pytest.approx(-math.log(1 - p) - 1, abs=1e-12)
        # The series near zero joins the exact quantile.
        for sign in (1, -1):
            assert frequency_factor(sign * 0.000999, p) == pytest.approx(frequency_factor(sign * 0.001001, p), abs=3e-6)
            factors = [frequency_factor(sign * g, p) for g in (0.01, 0.3, 1.5, 3.0, 5.0, 9.0)]
            assert all(map(math.isfinite, factors))
        for shape in (0.04, 0.5, 1.0, 7.0, 1e4, 1e6):
            for q in (p, 1 - p):
                assert gamma_cdf(shape, gamma_quantile(shape, q)) == pytest.approx(q, abs=1e-9)


def test_flood_frequency_of_stations(spark):
    draw = random.Random(11)
    peaks = {f"S{k}": [round(10 ** draw.gauss(3, 0.3), 1) for _ in range(10 + k)] for k in range(3)}
    peaks |= {"short": [5.0] * 9, "equal": [80.0] * 12, "below": [50.0] * 9 + [-3.0, 0.0]}
    rows = []
    for site, values in peaks.items():
        for year, q in enumerate(values, 1991):
            # The last hour of a water year, a lower reading, a repeat and readings without a value.
            t = datetime.datetime(year, 9, 30, 23, 0, tzinfo=UTC)
            rows += [(site, t, q), (site, t, q), (site, t - HOUR, q - 1), (site, t - 2 * HOUR, None), (site, t, float("nan"))]
    got = {(r.site_no, r.return_period): r for r in flood_frequency(discharge_readings(spark, rows)).collect()}
    assert {site for site, _ in got} == {"S0", "S1", "S2", "equal"}
    for site in ("S0", "S1", "S2"):
        x = np.log10(peaks[site])
        n, s = len(x), x.std(ddof=1)
        g = n * ((x - x.mean()) ** 3).sum() / ((n - 1) * (n - 2) * s ** 3)
        curve = [got[site, period].discharge for period in (2, 5, 10, 25, 50, 100)]
        assert curve == sorted(curve) and got[site, 2].n_peaks == n
        assert curve == pytest.approx([10 ** (x.mean() + s * frequency_factor(g, 1 - 1 / t)) for t in (2, 5, 10, 25, 50, 100)])
    assert got["equal", 100].discharge == pytest.approx(80.0)


def test_tide_filter_keeps_constants_and_leaves_gaps(spark):
    t0 = datetime.datetime(2010, 2, 1, tzinfo=UTC)
    draw = random.Random(12)
    series = {"const": [7.5] * 75, "wave": [draw.uniform(-900, 900) for _ in range(160)]}
    series["up"] = [q + 1000 for q in series["wave"]]
    rows = [(site, t0 + i * HOUR, q) for site, values in series.items() for i, q in enumerate(values)
            if not (site != "const" and i == 80)]
    rows += [("wave", t0 + 80 * HOUR, None), ("up", t0 + 80 * HOUR, float("nan")), ("short", t0, 1.0)]
    got = {(r.site_no, r.hour_start): r.filtered_discharge
           for r in discharge.tidally_filtered(discharge_readings(spark, rows)).collect()}
    weights = np.convolve(np.convolve(np.ones(24), np.ones(24)), np.ones(25)) / 14400
    want = {}
    for site, values in series.items():
        for i in range(35, len(values) - 35):
            if site == "const" or not i - 35 <= 80 <= i + 35:
                want[site, (t0 + i * HOUR).replace(tzinfo=None)] = float(np.dot(weights, values[i - 35:i + 36]))
    assert got == pytest.approx(want)
    assert len([k for k in got if k[0] == "wave"]) == 10 + 9
    for (site, hour), value in got.items():
        assert site != "const" or value == pytest.approx(7.5)
        assert site != "wave" or got["up", hour] == pytest.approx(value + 1000)


def test_outages_are_bridged_between_measured_days(spark):
    days = [("W1", D(2001, 5, 1), 30.0), ("W1", D(2001, 5, 4), 33.0), ("W1", D(2001, 5, 2), None),
            ("W1", D(2001, 5, 5), 31.0), ("W1", D(2001, 5, 9), None), ("W2", D(2001, 5, 1), None), ("W3", D(2001, 5, 1), 9.0)]
    df = spark.createDataFrame(days, "site_no string, day date, max_stage double")
    got = sorted(tuple(r) for r in weir.gap_free_daily_stage(df).collect())
    assert got == [("W1", D(2001, 5, 1), 30.0, 0), ("W1", D(2001, 5, 2), 31.0, 2), ("W1", D(2001, 5, 3), 32.0, 2),
                   ("W1", D(2001, 5, 4), 33.0, 0), ("W1", D(2001, 5, 5), 31.0, 0), ("W3", D(2001, 5, 1), 9.0, 0)]


def test_flow_lag_with_ties_and_constant_flows(spark):
    start, gauge = D(2003, 1, 1), [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, 5.0, 3.0, 5.0, 8.0]
    day = lambda i: start + datetime.timedelta(days=i)
    values = [("11999501", "WRES", "00060", "00003", day(i), q, "A") for i, q in enumerate(gauge)]
    values += [values[3], values[4][:5] + (None, None), ("11999501", "WRES", "00060", "00001", day(2), 99.0, "A")]
    flows = [("two", day(i + 2), 10 * q + 1) for i, q in enumerate(gauge)]
    flows += [("flat", day(i), 7.0) for i in range(5)] + [("away", D(1980, 1, 1), 1.0), ("none", day(1), None)]
    # A steady rise follows itself at every lag, so the shortest wins.
    steady = [("steady", day(i), float(i)) for i in range(12)]
    rows = spark.createDataFrame(flows, "site_no string, day date, flow double")
    df = discharge.upstream_flow_lag(rows, spark.createDataFrame(values, SCHEMAS["daily_values"]), most_days=4)
    got = {(r.site_no, r.lag_days): r for r in df.collect()}
    assert len(got) == 3 * 5
    assert [k for k, r in got.items() if r.is_best] == [("two", 2)]
    assert got["two", 2].correlation == pytest.approx(1.0) and got["two", 2].n_pairs == 12
    assert got["two", 3].correlation == pytest.approx(np.corrcoef(gauge[:11], [10 * q + 1 for q in gauge[1:]])[0, 1])
    assert got["flat", 0].correlation is None and got["flat", 0].n_pairs == 5 and got["away", 1].n_pairs == 0
    rising = [("11999501", "WRES", "00060", "00003", day(i), 3.0 * i, "A") for i in range(12)]
    df = discharge.upstream_flow_lag(spark.createDataFrame(steady, rows.schema), spark.createDataFrame(rising, SCHEMAS["daily_values"]))
    assert [r.lag_days for r in df.where("is_best").collect()] == [0]


def test_logistic_fit_is_the_minimum():
    draw = np.random.default_rng(13)
    x = draw.normal(size=400)
    for y in (draw.random(400) < 1 / (1 + np.exp(2 - 3 * x)), x > 1, x == x.max(), draw.random(400) < 0.5):
        a, b = inundation_model.fit_logistic(x, y.astype(float))
        p = 1 / (1 + np.exp(-(a + b * x)))
        assert abs(np.mean(p - y)) < 1e-9 and abs(np.mean((p - y) * x) + 0.02 * b) < 1e-9


def test_inundation_models_leave_out_the_predicted_year(spark):
    draw = random.Random(14)
    days = []
    for wy in (2001, 2002, 2003):
        for i in range(60):
            flow = None if i == 7 else draw.uniform(0, 9000)
            days.append(("W1", D(wy, 1, 1) + datetime.timedelta(days=i), wy, int((flow or 0) + draw.gauss(0, 1500) > 6000), flow))
    days += [("dry", D(2001, 1, 1) + datetime.timedelta(days=i), 2001 + i % 2, 0, 5.0 * i) for i in range(20)]
    schema = "site_no string, day date, wy int, inundation int, gauge_flow double"

    def predicted(factor):
        df = spark.createDataFrame([(*d[:4], d[4] and d[4] * factor) for d in days], schema)
        fits = inundation_model.fit_inundation_models(df)
        return {(r.site_no, r.day): r.probability for r in inundation_model.inundation_probability(df, fits).collect()}, fits.collect()

    got, fits = predicted(1.0)
    assert len(got) == len(days) and sorted(f.left_out_wy for f in fits) == [2001, 2002, 2003]
    assert all(got[d[:2]] is None for d in days if d[0] == "dry" or d[4] is None)
    flow, y = (np.array([d[k] for d in days if d[0] == "W1" and d[2] != 2002 and d[4] is not None], float) for k in (4, 3))
    a, b = inundation_model.fit_logistic((flow - flow.mean()) / flow.std(), y)
    one = next(d for d in days if d[2] == 2002 and d[4] is not None)
    assert got[one[:2]] == pytest.approx(1 / (1 + math.exp(-(a + b * (one[4] - flow.mean()) / flow.std()))))
    assert predicted(0.0283)[0] == pytest.approx(got, abs=1e-9)


def test_profiles_of_numbers_and_dates(spark):
    rows = [("W1", D(2000, 1, 1), 1.0), ("W1", D(2000, 1, 2), 2.0), ("W1", D(2000, 1, 4), 3.0), ("W1", None, 10.0),
            ("W1", None, float("nan")), ("W2", D(1969, 12, 30), None), ("W2", D(1969, 12, 31), None)]
    df = spark.createDataFrame(rows, "site_no string, day date, v double")
    got = {(r.site_no, r.column_name, r.statistic): (r.number_value, r.date_value)
           for r in quality.table_profile(df, "t", ["day", "v"]).collect()}
    assert len(got) == 4 * 7
    assert [got["W1", "v", s][0] for s in ("min", "q1", "median", "mean", "q3", "max", "n_missing")] == [1, 1.75, 2.5, 4, 4.75, 10, 1]
    assert [got["W1", "day", s][1] for s in ("min", "q1", "median", "mean", "q3", "max")] == [
        D(2000, 1, 1), D(2000, 1, 1), D(2000, 1, 2), D(2000, 1, 2), D(2000, 1, 3), D(2000, 1, 4)]
    assert got["W1", "day", "n_missing"] == (2, None) and got["W2", "v", "n_missing"] == (2, None)
    assert got["W2", "v", "mean"] == (None, None) and got["W2", "day", "mean"] == (None, D(1969, 12, 30))


def test_columns_by_position_and_run(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5)], "a int, b int, `c.d` int, e int, f int")
    trim = lambda *args: columns.trim_columns(df, *args)
    assert trim([5, 3], "b", "e", ["x", "y"]).columns == ["x", "y", "b", "e"]
    assert trim([5, 3], "b", "e", ["x", "y"]).first() == (5, 3, 2, 4)
    for wrong in (([0], "a", "b"), ([6], "a", "b"), ([-1], "a", "b"), ([1], "a", "z"), ([1], "c", "e"), ([1], "e", "b"),
                  ([1], "a", "b", ["B"]), ([1], "a", "b", ["x", "x"]), ([1], "a", "b", ["x", "y", "z"])):
        with pytest.raises(ValueError):
            trim(*wrong)


def test_rating_is_the_closest_rising_fit():
    draw = np.random.default_rng(15)
    for n in (1, 2, 7, 40):
        means, weights = draw.normal(size=n).round(1), draw.integers(1, 5, n).astype(float)
        mean = lambda i, j: np.average(means[i:j + 1], weights=weights[i:j + 1])
        # Each value is the largest over all starts of the smallest mean over all ends.
        want = [max(min(mean(i, j) for j in range(k, n)) for i in range(k + 1)) for k in range(n)]
        assert rating.rising_fit(means, weights) == pytest.approx(want)


def test_missing_discharge_comes_from_stage(spark):
    t = datetime.datetime(2011, 1, 1, tzinfo=UTC)
    rows = [("S1", 1.0, 10.0), ("S1", 2.0, 30.0), ("S1", 3.0, 20.0), ("S1", 3.0, 22.0), ("S1", 5.0, 100.0), ("S1", 2.0, None),
            ("S1", 4.0, None), ("S1", 4.0, None), ("S1", 0.5, None), ("S1", 5.5, float("nan")), ("S1", None, None), ("S1", None, 7.0),
            ("tide", 1.0, 5.0), ("tide", 1.0, None), ("new", 1.0, 5.0), ("new", 1.0, None), ("none", 1.0, None)]
    df = spark.createDataFrame([(site, "HYDS", t, "UTC", None, None, q, "A", stage, "A", None, None)
                                for site, stage, q in rows], SCHEMAS["uv_readings"])
    sites = spark.createDataFrame([(s, "HYDS", s, kind, 0.0, 0.0, "PST", None) for s, kind in (("S1", "ST"), ("tide", "ST-TS"))],
                                  SCHEMAS["sites"])
    filled = rating.fill_discharge(df, rating.station_ratings(df, sites))
    got = sorted(((r.site_no, r.stage, r.discharge) for r in filled.where("estimated").collect()))
    # Stages 2 and 3 are pooled: (30 + 20 + 22) / 3 = 24, and half way to 100 lies 62.
    assert got == [("S1", 2.0, 24.0), ("S1", 4.0, 62.0), ("S1", 4.0, 62.0), ("new", 1.0, 5.0)]
    rest = [(r.site_no, r.stage, r.discharge) for r in filled.where("NOT estimated").collect()]
    assert len(rest) == len(rows) - 4 and sum(q is None for _, _, q in rest) == 5


def test_spikes_are_found_across_stretches(spark):
    draw = random.Random(16)
    t0, rows = datetime.datetime(2011, 1, 1, tzinfo=UTC), []
    for site, seconds in (("slow", 900), ("fast", 97)):
        for i in range(250):
            stage = round(20 + draw.gauss(0, 0.02) + (draw.choice([3, -1, 0.2]) if draw.random() < 0.05 else 0), 2)
            rows += [(site, t0 + datetime.timedelta(hours=22, seconds=i * seconds), stage)] * draw.choice([1, 1, 2])
    df = spark.createDataFrame([(s, "HYDS", t, "UTC", None, None, None, None, v, "A", None, None) for s, t, v in rows],
                               SCHEMAS["uv_readings"])
    want = set()
    for site, t, v in set(rows):
        near = [o[2] for o in set(rows) if o[0] == site and abs(o[1] - t) <= 2 * HOUR]
        median = float(np.median(near))
        spread = float(np.median(np.abs(np.array(near) - median)))
        if len(near) >= 5 and abs(v - median) > max(3 * 1.4826 * spread, 0.1):
            want.add((site, t, v, round(median, 6), round(spread, 6), len(near)))
    got = {(r.site_no, r.date_time.astimezone(UTC), r.stage, round(r.local_median, 6), round(r.spread, 6), r.n_neighbours)
           for r in spikes.stage_spikes(df).collect()}
    assert got == want and {site for site, *_ in want} == {"slow", "fast"}


def test_spikes_among_hundreds_of_neighbours(spark):
    t0 = datetime.datetime(2011, 1, 1, tzinfo=UTC)
    high = {5: 30.0, 2000: 40.0, 4319: float("inf")}
    rows = [("S1", "HYDS", t0 + datetime.timedelta(seconds=10 * i), "UTC", None, None, None, None, high.get(i, 20 + i % 7 / 2), "A", None, None)
            for i in range(4320)]
    df = spark.createDataFrame(rows, SCHEMAS["uv_readings"])
    begun = time.monotonic()
    got = {(r.date_time.astimezone(UTC) - t0).total_seconds() / 10: (r.stage, r.local_median, r.spread, r.n_neighbours)
           for r in spikes.stage_spikes(df).collect()}
    # Neighbours are sorted once for each reading, not once for each neighbour.
    assert time.monotonic() - begun < 40
    assert got == {5: (30.0, 21.5, 1.0, 726), 2000: (40.0, 21.5, 1.0, 1441), 4319: (float("inf"), 21.5, 1.0, 721)}
