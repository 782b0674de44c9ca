"""Aggregate expressions with the null rules the gauge analyses expect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_mean(c: Column | str) -> Column:
    """Mean that is NULL as soon as one row of the group lacks the value.

    This is the missing-value rule of the published monthly means: one gap in
    a bucket voids the whole bucket.  Spark's ``avg`` skips nulls; use
    :func:`mean` with ``skip_nulls=True`` for that behaviour.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(col) == F.count(F.lit(1)), F.avg(col))


def mean(c: Column | str, skip_nulls: bool = False) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.avg(col) if skip_nulls else strict_mean(col)


def mean_from_partials(total: Column | str, n_values: Column | str, n_rows: Column | str,
                       skip_nulls: bool = False) -> Column:
    """Mean rebuilt from carried sums and counts (for rolling finer buckets up).

    ``total`` and ``n_values`` are the sum and count of non-null values, and
    ``n_rows`` the number of rows, of the bucket.
    """
    t, nv, nr = (F.col(x) if isinstance(x, str) else x for x in (total, n_values, n_rows))
    value = F.when(nv > 0, t / nv)
    return value if skip_nulls else F.when(nv == nr, value)


def count_null(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.count_if(col.isNull()).cast("long")


def count_null_or_nan(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.count_if(col.isNull() | F.isnan(col)).cast("long")
