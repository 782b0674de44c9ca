"""Overtopping events and their yearly counts against a brute-force scan."""

from __future__ import annotations

import collections
import datetime
import random

from gaugeflow.operators.events import (overtopping_event_count, overtopping_days,
                                        overtopping_events)

CREST = 33.5


def brute_force_events(days_stage):
    """Runs of crest days on consecutive dates: (start, end, n_days)."""
    over = sorted(d for d, s in days_stage if s >= CREST)
    runs = []
    for d in over:
        if runs and (d - runs[-1][1]).days == 1:
            runs[-1] = (runs[-1][0], d, runs[-1][2] + 1)
        else:
            runs.append((d, d, 1))
    return runs


def water_year(d):
    return d.year + (1 if d.month >= 10 else 0)


def test_events_and_counts(spark):
    rng = random.Random(11)
    rows, expected_events, expected_counts = [], set(), collections.Counter()
    for site in ("W1", "W2"):
        day = datetime.date(1996, 9, 1)
        series = []
        for _ in range(600):
            day += datetime.timedelta(days=rng.choice([1, 1, 1, 3]))
            series.append((day, rng.choice([10.0, 33.0, CREST, 36.0])))
        rows += [(site, d, s) for d, s in series]
        runs = brute_force_events(series)
        expected_events |= {(site, a, b, n) for a, b, n in runs}
        for a, _, _ in runs[1:]:
            expected_counts[(site, water_year(a))] += 1
    df = spark.createDataFrame(rows, "site_no STRING, day DATE, max_stage DOUBLE")
    got_events = {(r.site_no, r.start_day, r.end_day, r.n_days)
                  for r in overtopping_events(df, CREST).collect()}
    assert got_events == expected_events
    counts = overtopping_event_count(overtopping_days(df, CREST))
    assert {(r.site_no, r.wy): r.n_events for r in counts.collect()} == dict(expected_counts)


def test_first_event_can_be_counted(spark):
    df = spark.createDataFrame(
        [("W1", datetime.date(2000, 1, 1), 40.0), ("W1", datetime.date(2000, 1, 5), 40.0)],
        "site_no STRING, day DATE, max_stage DOUBLE")
    over = overtopping_days(df)
    assert overtopping_event_count(over).first().n_events == 1
    assert overtopping_event_count(over, count_first_event=True).first().n_events == 2
