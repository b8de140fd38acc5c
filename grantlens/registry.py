"""Registry of built-in queries and the reference SQL that defines their expected results.

Each package has a ``queries`` module of functions that take a session and the source
tables. Where a result can be specified exactly, the package also has ``sql/<name>.sql`` in DuckDB's
dialect, written for clarity rather than scale. The tests compare each query with its reference SQL.
"""

import inspect
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame

_PACKAGES = (
    "plans",
    "jobs",
    "sources",
    "directory",
    "groups",
    "reports",
    "changes",
    "usage",
    "streaming",
    "learning",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries, keyed by name."""
    modules = [import_module(f"grantlens.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_statement(name: str) -> bool:
    """Return whether a reference SQL file exists for ``name``."""
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build the reference SQL for ``name`` as a single statement over the source tables.

    A file declares its dependencies in a ``-- uses: a, b`` header, and they are inlined as CTEs. A
    ``-- with: a = b`` header overrides file or table ``a`` with file ``b`` throughout the statement.
    """
    ctes = {}
    for override in _parse_header(name, "with"):
        target, replacement = override.split(" = ")
        ctes[target] = build_statement(replacement)

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        if _parse_header(cte_name, "with"):
            ctes[cte_name] = build_statement(cte_name)
            return
        for upstream in _parse_header(cte_name, "uses"):
            add_cte(upstream)
        ctes[cte_name] = _load_sql_files()[cte_name]

    for dependency in _parse_header(name, "uses"):
        add_cte(dependency)
    if not ctes:
        return _load_sql_files()[name]
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM (\n{_load_sql_files()[name]})\n"


def _parse_header(name: str, directive: str) -> list[str]:
    prefix = f"-- {directive}: "
    lines = [
        line.removeprefix(prefix)
        for line in _load_sql_files()[name].splitlines()
        if line.startswith(prefix)
    ]
    return [item for line in lines for item in line.split(", ")]


@cache
def _load_sql_files() -> dict[str, str]:
    sql_dirs = [
        resources.files(f"grantlens.{package}") / "sql" for package in _PACKAGES
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }
