"""Plain SQL reference implementations of the queries, used to validate the Spark code.

Each package keeps its statements in ``sql/``, written in DuckDB's dialect for the dates in
``presets``. A statement can reference another by name. Prefixing the name with ``earlier_``
evaluates it on the data ingested before the baseline cutoff.
"""

import re
from functools import cache
from pathlib import Path

from millrace.presets import BASELINE_CUTOFF

_EARLIER_PREFIX = "earlier_"
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_load_statements())


def build_standalone_sql(name: str) -> str:
    """Inline a statement's dependencies as CTEs so it reads only feed and master data tables."""
    return _compose_with_ctes(name, earlier=False)


def is_ordered(name: str) -> bool:
    """Return whether a statement guarantees row order with a top-level ORDER BY."""
    return "\nORDER BY " in _load_statements()[name]


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _compose_with_ctes(name: str, earlier: bool) -> str:
    ctes: dict[str, str] = {}

    def collect_ctes(table_name: str) -> None:
        if table_name in _load_statements():
            for dependency in _TABLE_REFERENCE_PATTERN.findall(
                _load_statements()[table_name]
            ):
                collect_ctes(dependency)
            ctes[table_name] = _load_statements()[table_name]
        elif table_name.startswith(_EARLIER_PREFIX):
            ctes[table_name] = _compose_with_ctes(
                table_name.removeprefix(_EARLIER_PREFIX), earlier=True
            )
        elif earlier and table_name.startswith("bronze_"):
            cutoff = f"TIMESTAMPTZ '{BASELINE_CUTOFF.isoformat()}'"
            ctes[table_name] = (
                f"SELECT * FROM {table_name} WHERE _ingested_at < {cutoff}\n"
            )

    collect_ctes(name)
    statement = ctes.pop(name)
    if not ctes:
        return statement
    ctes_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {ctes_sql}\nSELECT * FROM (\n{statement})\n"
