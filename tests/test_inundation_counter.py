"""The window-function inundation counter equals the day-by-day recurrence.

The recurrence, run in plain Python over each weir's days in date order, is
the definition; the Spark version is a closed form of it.  Series are
random but seeded, and include stage exactly at the crest, flow exactly at
the tail threshold, missing flow and gaps between dates.
"""

from __future__ import annotations

import datetime
import random

from gaugeflow.operators.inundation import inundation_counter, join_flow_stage

CREST = 33.5
TAIL = 4000.0


def brute_force(stage, flow):
    run = inund = 0
    out = []
    for s, f in zip(stage, flow):
        run = run + 1 if s >= CREST else 0
        if f is not None and f >= TAIL and inund > 0:
            inund += 1
        else:
            inund = run
        out.append((run, inund))
    return out


def random_series(rng: random.Random, n: int):
    stage_choices = [10.0, 20.0, 33.4, CREST, 33.6, 40.0]
    flow_choices = [None, 100.0, 3999.0, TAIL, 4001.0, 9000.0]
    day = datetime.date(1996, 9, 20)
    rows = []
    for _ in range(n):
        day += datetime.timedelta(days=rng.choice([1, 1, 1, 1, 2, 30]))
        rows.append((day, rng.choice(stage_choices), rng.choice(flow_choices)))
    return rows


def test_counter_matches_recurrence(spark):
    rng = random.Random(7)
    data, expected = [], {}
    for site in ("W000001", "W000002", "W000003"):
        series = random_series(rng, 400)
        for (day, s, f), (run, inund) in zip(series, brute_force([r[1] for r in series],
                                                                  [r[2] for r in series])):
            data.append((site, day, f, s))
            expected[(site, day)] = (run, inund, int(inund > 0))
    df = spark.createDataFrame(data, "site_no STRING, day DATE, flow DOUBLE, stage DOUBLE")
    got = {(r.site_no, r.day): (r.run, r.inund_days, r.inundation)
           for r in inundation_counter(df, CREST, TAIL).collect()}
    assert got == expected


def test_high_flow_prolongs_but_cannot_start_a_flood(spark):
    days = [datetime.date(2000, 1, d) for d in range(1, 8)]
    stage = [10.0, CREST, 10.0, 10.0, 10.0, 40.0, 10.0]
    flow = [9000.0, 9000.0, TAIL, 5000.0, 3999.0, None, 9000.0]
    df = spark.createDataFrame([("W1", d, f, s) for d, s, f in zip(days, stage, flow)],
                               "site_no STRING, day DATE, flow DOUBLE, stage DOUBLE")
    got = [r.inund_days for r in inundation_counter(df).orderBy("day").collect()]
    assert got == [0, 1, 2, 3, 0, 1, 2]


def test_missing_stage_takes_the_fill_value(spark):
    flow = spark.createDataFrame(
        [("W1", datetime.date(2000, 1, 1), 1.0), ("W1", datetime.date(2000, 1, 2), 2.0)],
        "site_no STRING, day DATE, flow DOUBLE")
    stage = spark.createDataFrame([("W1", datetime.date(2000, 1, 1), 35.0)],
                                  "site_no STRING, day DATE, max_stage DOUBLE")
    rows = join_flow_stage(flow, stage, fill=10.0).orderBy("day").collect()
    assert [(r.stage, r.stage_is_filled) for r in rows] == [(35.0, False), (10.0, True)]
