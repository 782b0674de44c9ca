"""Streaming file sources for landed gauge tables.

New files land in a folder; a path pattern picks one table's files or folders
of part files (``weir_stage*.parquet`` and so on), so one landing folder can
hold several tables.  Schemas are declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from gaugeflow.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, landing_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files, or folders of them, of ``table`` arriving in ``landing_dir``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{landing_dir.rstrip('/')}/{table}*.parquet")


def read_written(spark: SparkSession, schema_ddl: str, path: str) -> DataFrame:
    """What a stream has written to ``path``; no rows if no batch has run yet."""
    try:
        return spark.read.schema(schema_ddl).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema_ddl)


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
