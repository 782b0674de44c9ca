"""Distributed reader for zipped logger CSV exports.

Weir loggers export one CSV per archive, with a few preamble lines before the
header and some unnamed columns.  Spark's CSV reader cannot open zip archives,
so archives are listed with the ``binaryFile`` source and each task unzips
its archives and splits them into text fields with pandas' C parser; types
are then cast in the JVM.  Spark packs archives into tasks by file size up to
``spark.sql.files.maxPartitionBytes``, and each archive member is unpacked,
parsed and handed back in chunks of ``CHUNK_LINES`` lines, so a task's memory is
bounded by the packed archives it reads and one chunk, never by a member's text.
"""

from __future__ import annotations

import sys

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run in Python workers; ship them by value so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lines per parsed chunk handed back to Spark.
CHUNK_LINES = 100_000


def _unzip_rows(skip_lines: int, n_columns: int, encoding: str, chunk_lines: int):
    names = [f"c{i}" for i in range(n_columns)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for member in archive.namelist():
                        if member.endswith("/"):
                            continue
                        # Unpacked as it is parsed; line breaks in quotes reach the parser unchanged.
                        text = io.TextIOWrapper(archive.open(member), encoding, newline="")
                        chunks = pd.read_csv(text, skiprows=skip_lines, header=0,
                                             names=names, usecols=range(n_columns), dtype=str,
                                             keep_default_na=False, skip_blank_lines=True,
                                             index_col=False, chunksize=chunk_lines)
                        first = 1
                        for frame in chunks:
                            frame.insert(0, "line_no", range(first, first + len(frame)))
                            frame.insert(0, "member", member)
                            frame.insert(0, "path", path)
                            first += len(frame)
                            yield frame
    return run


def scan_zipped_csv(spark: SparkSession, path_glob: str, columns: T.StructType,
                    skip_lines: int = 0, encoding: str = "utf-8",
                    chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Rows of every CSV inside the zip archives matching ``path_glob``.

    ``columns`` gives names and types by position, so unnamed columns in the
    file get names here.  ``skip_lines`` preamble lines and one header line are
    dropped.  Empty fields become NULL and text that does not fit a column's
    type becomes NULL.  Output has ``path``, ``member`` and ``line_no`` for
    lineage.
    """
    n = len(columns.fields)
    raw_schema = T.StructType(
        [T.StructField("path", T.StringType()), T.StructField("member", T.StringType()),
         T.StructField("line_no", T.LongType())]
        + [T.StructField(f"c{i}", T.StringType()) for i in range(n)])
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")
    rows = files.mapInPandas(_unzip_rows(skip_lines, n, encoding, chunk_lines), raw_schema)
    typed = []
    for i, f in enumerate(columns.fields):
        text = F.when(F.col(f"c{i}") != "", F.col(f"c{i}"))
        typed.append((text if isinstance(f.dataType, T.StringType)
                      else text.try_cast(f.dataType)).alias(f.name))
    return rows.select("path", "member", "line_no", *typed)


# Logger export layout: time text, stage point, quality code, free-text remark
# (the fourth column has no name in the file).
LOGGER_COLUMNS = T.StructType([
    T.StructField("date_text", T.StringType()),
    T.StructField("point", T.DoubleType()),
    T.StructField("qual", T.IntegerType()),
    T.StructField("remark", T.StringType()),
])


def scan_stage_archives(spark: SparkSession, path_glob: str, site_pattern: str,
                        skip_lines: int = 2,
                        columns: T.StructType = LOGGER_COLUMNS) -> DataFrame:
    """Weir stage rows from zipped logger exports, in the ``weir_stage`` layout.

    The weir code is taken from each archive's path with the regular
    expression ``site_pattern`` (first group).
    """
    rows = scan_zipped_csv(spark, path_glob, columns, skip_lines)
    return rows.select(F.regexp_extract("path", site_pattern, 1).alias("site_no"),
                       "date_text", "point", "qual", "remark")

