"""CSV import and export in the layout gauge analysts exchange.

Exports have a header, ISO-8601 times (UTC instants end in ``Z``), ``NA`` for
missing values and no row ids unless asked for.  Imports always take an
explicit schema: codes such as ``00060`` stay text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NA = "NA"
ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]'Z'"
ISO_LOCAL = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
ISO_DATE = "yyyy-MM-dd"
# Codes such as an agency with a trailing blank are data; Spark's writer trims
# them unless told not to.
KEEP_BLANKS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _writer_options(compression: str | None) -> dict[str, str]:
    opts = {"header": "true", "nullValue": NA, "timestampFormat": ISO_INSTANT,
            "timestampNTZFormat": ISO_LOCAL, "dateFormat": ISO_DATE, **KEEP_BLANKS}
    if compression:
        opts["compression"] = compression
    return opts


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (),
              compression: str | None = None, mode: str = "overwrite") -> str:
    """Write ``df`` as CSV with header and ``NA`` for missing values.

    With ``partition_by`` every value gets its own folder (``key=value``).
    Spark writes a folder of part files; ``compression="gzip"`` compresses
    each part.
    """
    w = df.write.mode(mode).options(**_writer_options(compression))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             **options: str) -> DataFrame:
    """Read CSV with an explicit schema; ``NA`` and empty fields become NULL."""
    opts = {"header": "true", "nullValue": NA, "timestampFormat": ISO_INSTANT,
            "timestampNTZFormat": ISO_LOCAL, "dateFormat": ISO_DATE, "mode": "PERMISSIVE",
            **KEEP_BLANKS}
    opts.update(options)
    df = spark.read.schema(schema).options(**opts).csv(path)
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def with_row_ids(df: DataFrame, order_by: Sequence[str], name: str = "row_id") -> DataFrame:
    """Prepend 1-based row numbers in ``order_by`` order across the whole table.

    A global order needs one ordered pass over all rows, so keep this to
    summary tables (one row per site and year), never to readings.
    """
    w = Window.orderBy(*order_by)
    return df.select(F.row_number().over(w).cast("long").alias(name), *df.columns)


def write_numbered_csv(df: DataFrame, path: str, order_by: Sequence[str]) -> str:
    """A single CSV file with a leading 1-based ``row_id`` in ``order_by`` order."""
    numbered = with_row_ids(df, order_by)
    write_csv(numbered.coalesce(1).sortWithinPartitions("row_id"), path)
    return path
