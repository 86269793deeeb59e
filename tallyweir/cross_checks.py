"""DuckDB reference queries for validating the Spark reports on a small dataset.

Each query is stored in the ``sql`` directory next to its report, is named after the report function, and expects the
input tables as views. Within a query, ``${other}`` or ``${package/other}`` inlines another query as a subquery.
"""

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

_INCLUDE_PATTERN = re.compile(r"\$\{(?:([\w.]+)/)?(\w+)\}")


def cross_check_sql(report: Callable) -> str | None:
    """Return the reference query for a report, or ``None`` if the report has no SQL equivalent."""
    package = report.__module__.rpartition(".")[0]
    return (
        _load_sql(package, report.__name__)
        if package and _file(package, report.__name__).is_file()
        else None
    )


def _file(package: str, name: str) -> Traversable:
    return files(package).joinpath("sql", f"{name}.sql")


def _load_sql(package: str, name: str) -> str:
    query = _file(package, name).read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{_load_sql(match[1] or package, match[2])})", query
    )
