"""Discovery of named queries and the reference SQL for their expected results.

A named query is a public function in a package's `queries` module. It takes a session and a folder of input
tables. An optional `sql/<name>.sql` in the same package defines the expected result in DuckDB SQL, which the
tests compare against. A first line of `-- uses: a, b` exposes other SQL files as CTEs with those names.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "ingest",
    "quality",
    "alerts",
    "catalog",
    "maturity",
    "release",
    "learning",
    "streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    queries = {}
    for package in PACKAGES:
        module = import_module(f"trustgauge.{package}.queries")
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                queries[name] = member
    return queries


@cache
def _load_sql_files() -> dict[str, str]:
    folders = [resources.files(f"trustgauge.{package}") / "sql" for package in PACKAGES]
    files = [file for folder in folders if folder.is_dir() for file in folder.iterdir()]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def _resolve_sql_dependencies(name: str) -> list[str]:
    """Return `name` and its transitive dependencies in topological order, dependencies first."""
    uses_match = re.match(r"-- uses: (.+)", _load_sql_files()[name])
    dependencies = [
        dep
        for direct_dep in (uses_match[1].split(", ") if uses_match else [])
        for dep in _resolve_sql_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def build_expected_sql(name: str) -> str | None:
    """Build a query's reference SQL as one self-contained statement over the input tables, or None if it has none."""
    if name not in _load_sql_files():
        return None
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_sql_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
