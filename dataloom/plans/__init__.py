"""The jobs, one module per domain.

Next to several job modules sit ``<name>.sql`` files: DuckDB statements of what
a job returns over the same tables, written independently of the Spark plan
(usually as ranking windows, correlated subqueries or sequential updates).
The test suite compares each job with its statement; ``result_sql`` loads
one with its building blocks filled in.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent

# statements that embed others: placeholder -> statement name
_PARTS = {
    "{latest_status}": "latest_status",
    "{document_pages}": "document_pages",
    "{link_records}": "link_records",
    "{permit_rows}": None,
    "{priority_ctes}": None,
}


def _raw(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def _priority_ctes() -> str:
    fill = _raw("fill_by_priority")
    return fill[: fill.rindex("\nSELECT licence")]


def result_sql(name: str) -> str:
    """The DuckDB statement for job ``name`` with embedded statements expanded."""
    sql = _raw(name)
    for _ in range(5):
        changed = False
        for placeholder, part in _PARTS.items():
            if placeholder not in sql:
                continue
            if placeholder == "{permit_rows}":
                text = "permits"
            elif placeholder == "{priority_ctes}":
                text = _priority_ctes()
            else:
                text = _raw(part)
            sql = sql.replace(placeholder, text)
            changed = True
        if not changed:
            break
    return sql


def available_sql() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
