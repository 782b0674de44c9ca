"""Update logs: how a stream keeps a table current in plain files.

Each micro-batch's changed rows go to ``<log>/batch=<id>``, overwriting on
replay, so a restart neither loses nor repeats any.  The current table holds, per
key, the rows of the latest batch that has the key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.streaming.sources import read_written


def write_updates(log_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each micro-batch into the log."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_dir}/batch={batch_id}")
    return write


def read_latest(spark: SparkSession, log_dir: str, schema_ddl: str, keys: Sequence[str],
                upto_batch: int | None = None) -> DataFrame:
    """The rows of each key's latest batch; of the batches up to ``upto_batch``, if given."""
    log = read_written(spark, f"{schema_ddl}, batch BIGINT", log_dir)
    if upto_batch is not None:
        # The batch is a folder name, so this filter prunes folders.
        log = log.where(F.col("batch") <= upto_batch)
    newest = F.max("batch").over(Window.partitionBy(*keys))
    return log.withColumn("_newest", newest).where("batch = _newest").drop("_newest", "batch")
