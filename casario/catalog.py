"""Query discovery and lookup by name.

A query is a function ``run_<name>(spark, data_dir, ...)`` that returns a DataFrame. If its result
can be expressed in plain SQL, ``sql/<name>.sql`` next to its module provides a DuckDB reference
implementation. That SQL favours clarity over speed, and the tests compare the query against it.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

QUERY_PACKAGES = (
    "casario.plans",
    "casario.jobs",
    "casario.streaming",
    "casario.models",
)

_PREFIX = "run_"


def get_all_queries() -> dict[str, Query]:
    """Return all queries in the library, keyed by name."""
    queries = {}
    for package in QUERY_PACKAGES:
        for module_info in pkgutil.iter_modules(
            importlib.import_module(package).__path__
        ):
            module = importlib.import_module(f"{package}.{module_info.name}")
            for name, function in vars(module).items():
                if name.startswith(_PREFIX):
                    queries[name.removeprefix(_PREFIX)] = function
    return queries


def get_query_description(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def get_crosscheck_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for the query's default options, or None if it has none.

    The statement only requires the input tables to be registered as views under their own names.
    """
    subquery = _load_subquery(name)
    return subquery and f"{shared_terms()}SELECT * FROM {subquery}"


def shared_terms() -> str:
    """Return the WITH clause that defines the CTEs shared by the reference SQL statements."""
    return (resources.files("casario") / "shared_terms.sql").read_text("utf-8")


def _load_subquery(name: str) -> str | None:
    """Load the query's SQL as a subquery, recursively inlining ``${other}`` query references."""
    for package in QUERY_PACKAGES:
        path = resources.files(package) / "sql" / f"{name}.sql"
        if path.is_file():
            subquery = f"(\n{path.read_text('utf-8')})"
            return re.sub(
                r"\$\{(\w+)\}", lambda match: _load_subquery(match[1]), subquery
            )
    return None
