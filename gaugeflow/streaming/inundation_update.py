"""Keep the daily inundation table current while stage and flow rows stream in.

Both raw tables are parsed and unioned into one stream of weir-day values.
Before the shuffle to the stateful step, each input partition is reduced to
one row per weir, day and kind (a stateless ``mapInPandas``, the streaming
counterpart of a map-side partial aggregate), so a weir that delivers a large
share of all raw lines sends at most one row per day and partition to its
task.  ``applyInPandasWithState`` keyed by weir keeps each weir's daily series in
the checkpointed state store: per day the maximum stage, whether bypass flow
has the day and its maximum flow.  The series grows by one row per calendar
day, so a weir's state stays a few ten thousand values however many raw lines
arrive.

When a micro-batch touches a weir, its counter is recomputed over the whole
series with the closed form of the recurrence (vectorised numpy, see
:mod:`gaugeflow.operators.inundation`) and every flow day from the earliest
changed day on is emitted: a late row changes its own day and any later day
whose counter depends on it.  ``foreachBatch`` writes the emitted rows into an
update log under ``batch=<id>`` with overwrite, so a replayed batch replaces
its own output; the current table is the latest update of each weir-day.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from gaugeflow.operators.inundation import DEFAULT_CREST, DEFAULT_TAIL_FLOW, INUNDATION_COLUMNS
from gaugeflow.operators.weir import DEFAULT_FILL, tag_bypass_flow, tag_weir_stage
from gaugeflow.session import new_run_dir, use_utc
from gaugeflow.streaming.sources import run_to_end, table_stream
from gaugeflow.streaming.update_log import read_latest, write_updates

EVENT_SCHEMA = "site_no STRING, day DATE, kind STRING, value DOUBLE"
STATE_SCHEMA = ("days ARRAY<INT>, has_flow ARRAY<BOOLEAN>, flow ARRAY<DOUBLE>, "
                "stage ARRAY<DOUBLE>")
OUTPUT_SCHEMA = ("site_no STRING, day DATE, flow DOUBLE, stage DOUBLE, run BIGINT, "
                 "inund_days BIGINT, inundation INT")
EPOCH = np.datetime64("1970-01-01", "D")

# Functions of this module run in Python workers; ship them by value so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def weir_day_values(stage_raw: DataFrame, flow_raw: DataFrame) -> DataFrame:
    """One row per parsed input row: ``kind`` 's' carries a point, 'f' a flow."""
    stage = (tag_weir_stage(stage_raw).where("parsed")
             .select("site_no", "day", F.lit("s").alias("kind"), F.col("point").alias("value")))
    flow = (tag_bypass_flow(flow_raw).where("parsed")
            .select("site_no", "day", F.lit("f").alias("kind"), F.col("flow").alias("value")))
    return stage.unionByName(flow)


def _reduce_to_days(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Largest value per weir, day and kind within one Arrow batch.

    A day whose values are all missing keeps one row with a missing value, so
    a flow row without a flow still marks its day as a flow day.
    """
    for pdf in batches:
        if len(pdf):
            yield pdf.groupby(["site_no", "day", "kind"], as_index=False, dropna=False,
                              sort=False)["value"].max()


def reduce_to_days(values: DataFrame) -> DataFrame:
    """Weir-day values reduced within each partition before any shuffle."""
    return values.mapInPandas(_reduce_to_days, EVENT_SCHEMA)


def counter_arrays(stage: np.ndarray, flow: np.ndarray, crest: float, tail_flow: float):
    """``run`` and ``inund_days`` of a weir's ordered flow days (closed form)."""
    n = len(stage)
    rn = np.arange(1, n + 1, dtype=np.int64)
    last_below = np.maximum.accumulate(np.where(stage < crest, rn, 0)) if n else rn
    run = rn - last_below
    low = ~(flow >= tail_flow)  # NaN (missing flow) counts as low
    seg = np.cumsum(low)
    cand = np.where(run > 0, (run - rn).astype(float), -np.inf)
    offset = pd.Series(cand).groupby(seg).cummax().to_numpy() if n else cand
    inund = np.where(np.isfinite(offset), rn + np.nan_to_num(offset, neginf=0), 0)
    return run.astype(np.int64), inund.astype(np.int64)


def _updater(crest: float, tail_flow: float, fill: float):
    def update(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        site = key[0]
        # Fold every Arrow batch to day maxima as it arrives.
        folded = [b.assign(d=(pd.to_datetime(b["day"]).values.astype("datetime64[D]")
                              - EPOCH).astype(int))
                  .groupby(["d", "kind"], as_index=False, sort=False)["value"].max()
                  for b in batches]
        new = pd.concat(folded, ignore_index=True)
        new_days = new["d"].to_numpy()
        if state.exists:
            days, has_flow, flow, stage = state.get
            series = pd.DataFrame({"has_flow": np.asarray(has_flow, dtype=bool),
                                   "flow": np.asarray(flow, dtype=float),
                                   "stage": np.asarray(stage, dtype=float)},
                                  index=np.asarray(days, dtype=int))
        else:
            series = pd.DataFrame({"has_flow": pd.Series(dtype=bool),
                                   "flow": pd.Series(dtype=float),
                                   "stage": pd.Series(dtype=float)})
        s_new = new[new["kind"] == "s"].groupby("d")["value"].max()
        f_rows = new[new["kind"] == "f"]
        f_new = f_rows.groupby("d")["value"].max()
        series = series.reindex(series.index.union(new["d"].unique())).sort_index()
        series["has_flow"] = series["has_flow"].fillna(False).astype(bool)
        series.loc[f_new.index, "has_flow"] = True
        series["flow"] = np.fmax(series["flow"].to_numpy(),
                                 f_new.reindex(series.index).to_numpy())
        series["stage"] = np.fmax(series["stage"].to_numpy(),
                                  s_new.reindex(series.index).to_numpy())
        state.update((series.index.tolist(), series["has_flow"].tolist(),
                      series["flow"].tolist(), series["stage"].tolist()))

        days = series[series["has_flow"]]
        stage_filled = np.where(np.isnan(days["stage"].to_numpy()), fill, days["stage"].to_numpy())
        run, inund = counter_arrays(stage_filled, days["flow"].to_numpy(), crest, tail_flow)
        out = pd.DataFrame({
            "site_no": site,
            "day": (EPOCH + days.index.to_numpy().astype("timedelta64[D]")).astype("datetime64[D]"),
            "flow": days["flow"].to_numpy(), "stage": stage_filled,
            "run": run, "inund_days": inund, "inundation": (inund > 0).astype(np.int32)})
        out["day"] = pd.to_datetime(out["day"]).dt.date
        out["flow"] = out["flow"].where(~np.isnan(out["flow"]), None)
        yield out[days.index.to_numpy() >= int(new_days.min())]
    return update


def inundation_updates(values: DataFrame, crest: float = DEFAULT_CREST,
                       tail_flow: float = DEFAULT_TAIL_FLOW, fill: float = DEFAULT_FILL) -> DataFrame:
    """Stream of recomputed daily rows from a stream of weir-day values."""
    return reduce_to_days(values).groupBy("site_no").applyInPandasWithState(
        _updater(crest, tail_flow, fill), OUTPUT_SCHEMA, STATE_SCHEMA, "update",
        GroupStateTimeout.NoTimeout)


def start_inundation_update(stage_stream: DataFrame, flow_stream: DataFrame, out_dir: str,
                            checkpoint_dir: str, available_now: bool = True,
                            **params) -> StreamingQuery:
    updates = inundation_updates(weir_day_values(stage_stream, flow_stream), **params)
    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(write_updates(out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_current(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest emitted row of each weir-day."""
    return read_latest(spark, out_dir, OUTPUT_SCHEMA, ("site_no", "day")).select(*INUNDATION_COLUMNS)


def stream_inundation_update(spark: SparkSession, landing_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the weir tables in ``landing_dir`` and return the current daily table."""
    use_utc(spark)
    out = out_dir or new_run_dir(spark, "stream_inundation_update")
    stage = table_stream(spark, landing_dir, "weir_stage",
                         max_files_per_trigger=max_files_per_trigger)
    flow = table_stream(spark, landing_dir, "bypass_flow",
                        max_files_per_trigger=max_files_per_trigger)
    run_to_end(start_inundation_update(stage, flow, f"{out}/updates", f"{out}/_checkpoint"))
    return read_current(spark, f"{out}/updates")
