"""Reference SQL for the named queries, one ``.sql`` file per query.

Each file in ``sql/`` is named after the query it states and runs in DuckDB
over the input tables registered as views under their own names. The SQL
computes results the plain way (pairs from a distance predicate over all
point pairs, survivors from ``row_number`` windows), so it checks the Spark
plans rather than repeating them. Parameterised queries use the catalog's
default parameters; rounding half up is ``floor(x * 10^p + 0.5) / 10^p``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
