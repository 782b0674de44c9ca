"""Parsing of the time text found in logger exports and daily tables.

A strict shape check (one regular expression) decides whether text is a time
at all; the digits are then moved into ISO order with one regular-expression
replacement and handed to Spark's own text-to-timestamp cast with ``try_cast``.
That cast checks the calendar and the clock, so an impossible date such as
2/30 or a clock time such as hour 24 becomes NULL instead of failing the job
(Spark 4 runs in ANSI mode) and instead of being rolled over to another day.

The result is a zone-less timestamp: the cast to ``timestamp_ntz`` never
consults the session time zone, so a logger's clock time is never shifted.
Each row costs two regular-expression passes, which matters because the
optimizer copies a parsed column into every filter pushed below it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/year hour:minute:second, as written by the weir loggers.
WEIR_TIME_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})\z"
# The same fields in the order Spark's cast reads them.
WEIR_TIME_AS_ISO = "$3-$1-$2 $4:$5:$6"
# year-month-day, as written in the daily flow table.
FLOW_DAY_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})\z"


def _trimmed(text: Column | str) -> Column:
    return F.trim(F.col(text) if isinstance(text, str) else text)


def parse_mdy_hms(text: Column | str) -> Column:
    """``M/D/YYYY H:MM:SS`` text to TIMESTAMP_NTZ; anything else to NULL.

    Blanks around the text are ignored.  Hours run 0 to 23, minutes and
    seconds 0 to 59.
    """
    t = _trimmed(text)
    iso = F.regexp_replace(t, WEIR_TIME_PATTERN, WEIR_TIME_AS_ISO)
    return F.when(t.rlike(WEIR_TIME_PATTERN), iso.try_cast("timestamp_ntz"))


def parse_ymd(text: Column | str) -> Column:
    """``YYYY-M-D`` text to DATE; anything else, or an impossible day, to NULL."""
    t = _trimmed(text)
    return F.when(t.rlike(FLOW_DAY_PATTERN), t.try_cast("date"))


def nan_to_null(c: Column | str) -> Column:
    """NaN readings count as missing: NaN would otherwise win ``max``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)
