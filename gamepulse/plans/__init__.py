"""Reports and analyses built from the operators.

Next to a query's module sits ``<query>.sql``: the same result written as
plain SQL over the input tables (registered as views under their names) for
the standard parameters of ``gamepulse.suite``.  Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The SQL statement that states what query ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text()


def queries_with_sql() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
