"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<name>.sql`` file beside this module is a plain SELECT over the
project tables. Files may use the derived tables listed in ``DERIVED`` by
name; ``reference_sql`` prepends their definitions. Tests run these in DuckDB and compare with the
Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

# Derived tables in dependency order: a later one may use an earlier one.
DERIVED = [
    "sensor_data",
    "name_candidates",
    "resolved_requests",
    "export_facts",
    "export_cells",
    "export_data_lines",
    "header_cells",
    "resolved_columns",
    "measure_lines",
    "parsed_lines",
    "export_readings",
]


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def _uses(text: str, name: str) -> bool:
    return re.search(rf"\b{name}\b", text) is not None


def reference_sql(name: str) -> str:
    """Self-contained DuckDB SQL for ``name`` over the base tables."""
    body = _read(name)
    needed: list[str] = []
    pending = [body]
    while pending:
        text = pending.pop()
        for d in DERIVED:
            if d != name and d not in needed and _uses(text, d):
                needed.append(d)
                pending.append(_read(d))
    if not needed:
        return body
    ordered = [d for d in DERIVED if d in needed]
    ctes = ",\n".join(f"{d} AS (\n{_read(d)}\n)" for d in ordered)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
