"""Properties every result must have, whatever the data: the counter never falls below
the run, the annual tables agree with each other, and nothing depends on row order,
partitioning or the other weirs in the input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gaugeflow.operators.inundation import inundation_days
from gaugeflow.operators.weir import bypass_flow_days, weir_stage_readings
from gaugeflow.plans import inundation as jobs
from gaugeflow.sources import tables


def _inputs(spark, data_dir):
    stage = weir_stage_readings(tables.weir_stage(spark, data_dir))
    flow = bypass_flow_days(tables.bypass_flow(spark, data_dir))
    return stage, flow


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_counter_never_below_run(spark, request, folder):
    daily = jobs.daily_inundation(spark, request.getfixturevalue(folder))
    assert daily.count() > 0
    assert daily.where(F.col("inund_days") < F.col("run")).count() == 0
    assert daily.where((F.col("inundation") == 1) != (F.col("inund_days") > 0)).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_inundated_days_agree_with_the_summary(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    totals = {(r.site_no, r.wy): r[2] for r in jobs.annual_inundated_days(spark, data_dir)
              .collect()}
    summary = jobs.inundation_summary(spark, data_dir).collect()
    assert summary
    for r in summary:
        assert totals[(r.site_no, r.wy)] == r[2]
    wet = {k for k, v in totals.items() if v > 0}
    assert wet == {(r.site_no, r.wy) for r in summary}


def test_daily_table_ignores_row_order_and_partitioning(spark, odd_dir):
    stage, flow = _inputs(spark, odd_dir)
    base = _rows(inundation_days(stage, flow))
    shuffled = inundation_days(stage.repartition(7).orderBy(F.rand(3)),
                               flow.repartition(5).orderBy(F.rand(4)))
    assert _rows(shuffled) == base
    one_task = inundation_days(stage.coalesce(1), flow.coalesce(1))
    assert _rows(one_task) == base


def test_each_weir_is_independent_of_the_others(spark, odd_dir):
    stage, flow = _inputs(spark, odd_dir)
    everything = inundation_days(stage, flow)
    sites = [r.site_no for r in flow.select("site_no").distinct().collect()]
    assert len(sites) >= 1
    for site in sites:
        alone = inundation_days(stage.where(F.col("site_no") == site),
                                flow.where(F.col("site_no") == site))
        assert _rows(alone) == _rows(everything.where(F.col("site_no") == site))
