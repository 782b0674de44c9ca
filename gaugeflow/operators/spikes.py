"""Single stage readings that stand out from those around them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.timeparse import nan_to_null

HOUR_US = 3_600_000_000
# Readings are compared in stretches of so many hours, so that no task holds a station's record.
STRETCH_HOURS = 32 * 24
# Makes the median deviation of normally distributed values equal their standard deviation.
NORMAL_SCALE = 1.4826


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it stands in the result."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _median(ordered: Column) -> Column:
    n = F.size(ordered)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def stage_spikes(readings: DataFrame, hours: float = 2, least_neighbours: int = 5, deviations: float = 3,
                 least_difference: float = 0.1) -> DataFrame:
    """Readings that differ from the median of those within ``hours`` by more than usual there.

    That is by more than ``deviations`` robust standard deviations and more than
    ``least_difference`` ft, among at least ``least_neighbours`` readings, itself
    included.  Equal readings of an instant count once.  Readings near the edge
    of a stretch take part in both, but are judged in their own only.
    """
    near, stretch = int(hours * HOUR_US), STRETCH_HOURS * HOUR_US
    part = lambda us: F.floor(us / stretch)
    placed = (readings.select("site_no", "date_time", nan_to_null("x_00065_00000").alias("stage"))
              .where("stage IS NOT NULL").withColumn("_us", F.unix_micros("date_time"))
              .withColumn("_part", F.explode(F.sequence(part(F.col("_us") - near), part(F.col("_us") + near))))
              .repartition("site_no", "_part").distinct())
    around = Window.partitionBy("site_no", "_part").orderBy("_us").rangeBetween(-near, near)

    def judged(median: Column) -> Column:
        away = F.abs(F.col("stage") - median)
        distances = F.sort_array(F.transform("_stages", lambda s: F.abs(s - median)))
        # Few readings are far enough from their median to need the spread.
        return F.when(away > least_difference, _once(_once(distances, _median), lambda spread: F.when(
            away > deviations * NORMAL_SCALE * spread, F.struct(median.alias("local_median"), spread.alias("spread")))))

    return (placed.withColumn("_stages", F.collect_list("stage").over(around))
            .where((F.col("_part") == part(F.col("_us"))) & (F.size("_stages") >= least_neighbours))
            .withColumn("_spike", F.explode(F.array(_once(_once(F.sort_array("_stages"), _median), judged))))
            .where("_spike IS NOT NULL")
            .select("site_no", "date_time", "stage", "_spike.local_median", "_spike.spread",
                    F.size("_stages").cast("long").alias("n_neighbours")))
