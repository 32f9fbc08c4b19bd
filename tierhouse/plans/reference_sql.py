"""DuckDB statements of what the warehouse's queries return, used to test
the Spark jobs.  Each query's SQL body lives in ``<query>.sql`` beside this
module and reads the layer CTEs of ``warehouse_layers.sql``, or the raw tables
alone.  The raw tables, and the cleaned ones that ``warehouse_layers.sql``
names, are expected as views."""

from __future__ import annotations

from importlib import resources

_PACKAGE = "tierhouse.plans"


def _read(name: str) -> str:
    return resources.files(_PACKAGE).joinpath(name).read_text(encoding="utf-8")


def _is_standalone(body: str) -> bool:
    return body.lstrip().upper().startswith("WITH") or "-- standalone" in body


def available() -> list[str]:
    """Names of the queries whose statement reads the raw tables alone."""
    names = [entry.name[:-4] for entry in resources.files(_PACKAGE).iterdir()
             if entry.name.endswith(".sql") and entry.name != "warehouse_layers.sql"]
    return sorted(name for name in names if _is_standalone(_read(f"{name}.sql")))


def reference_sql(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    body = _read(f"{name}.sql")
    return body if _is_standalone(body) else _read("warehouse_layers.sql") + "\n" + body
