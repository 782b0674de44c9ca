"""Reference SQL of the queries, one ``<query>.sql`` file beside this module.

Each file is DuckDB SQL over the gauge tables registered as views under
their table names; tests compare the Spark jobs with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def load_oracles() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
