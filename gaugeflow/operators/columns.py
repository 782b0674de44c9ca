"""Column selection and naming helpers for wide gauge tables.

Logger exports name columns by position or with dots and mixed case
(``Height.Sac``, ``dateTime``); Spark resolves dotted names as struct fields
and treats ``Date`` and ``date`` as one column by default, so names are
normalised on ingest.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

from pyspark.sql import DataFrame


def column_run(columns: Sequence[str], first: str, last: str) -> list[str]:
    """The inclusive run of ``columns`` from ``first`` to ``last``; unknown or reversed names are an error."""
    unknown = [c for c in (first, last) if c not in columns]
    if unknown:
        raise ValueError(f"no column {', '.join(unknown)}")
    run = list(columns[columns.index(first):columns.index(last) + 1])
    if not run:
        raise ValueError(f"{last} comes before {first}")
    return run


def columns_at(columns: Sequence[str], positions: Sequence[int]) -> list[str]:
    """The columns at 1-based positions; positions outside the table are an error."""
    outside = [p for p in positions if not 1 <= p <= len(columns)]
    if outside:
        raise ValueError(f"no column at position {outside[0]}: the table has {len(columns)}")
    return [columns[p - 1] for p in positions]


def rename_leading(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename the leading ``len(names)`` columns in order.

    More names than columns, or names that Spark takes as equal (it ignores
    case), are an error.
    """
    if len(names) > len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    new = [*names, *df.columns[len(names):]]
    if len({name.lower() for name in new}) < len(new):
        raise ValueError(f"equal column names in {new}")
    return df.toDF(*new)


def trim_columns(df: DataFrame, positions: Sequence[int], first: str, last: str,
                 names: Sequence[str] = ()) -> DataFrame:
    """Columns at ``positions``, then the run from ``first`` to ``last``, the leading ones renamed.

    A column chosen twice appears once, at its first place.  Only the kept
    columns are read from the table's files.
    """
    chosen = dict.fromkeys([*columns_at(df.columns, positions), *column_run(df.columns, first, last)])
    return rename_leading(df.select(*[f"`{c}`" for c in chosen]), names)


def snake_case(name: str) -> str:
    """One column name in snake_case: ``Height.Sac`` -> ``height_sac``.

    Accents are dropped, camel case is split (``dateTime`` -> ``date_time``),
    any run of other characters becomes one underscore, and a name starting
    with a digit gets an ``x`` prefix so that it stays a valid identifier.
    """
    text = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")
    text = text.replace("%", "_percent_").replace("#", "_number_")
    text = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", text)
    text = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", text)
    text = re.sub(r"[^A-Za-z0-9]+", "_", text).strip("_").lower()
    if not text:
        text = "x"
    if text[0].isdigit():
        text = "x" + text
    return text


def clean_names(names: Sequence[str]) -> list[str]:
    """snake_case every name and make collisions unique with ``_2``, ``_3``..."""
    out: list[str] = []
    seen: dict[str, int] = {}
    taken = set()
    for name in names:
        base = snake_case(name)
        candidate = base
        n = seen.get(base, 1)
        while candidate in taken:
            n += 1
            candidate = f"{base}_{n}"
        seen[base] = n
        taken.add(candidate)
        out.append(candidate)
    return out


def with_clean_names(df: DataFrame) -> DataFrame:
    """The same DataFrame with snake_case, collision-free column names."""
    return df.toDF(*clean_names(df.columns))
