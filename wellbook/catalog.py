"""Registry of runnable queries and their reference SQL implementations."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

from wellbook.plans.analysis import queries as analysis
from wellbook.plans.audit import queries as audit
from wellbook.plans.ingest import queries as ingest
from wellbook.plans.maps import queries as maps
from wellbook.plans.monitor import queries as monitor
from wellbook.plans.quality import queries as quality
from wellbook.plans.release import queries as release
from wellbook.plans.warehouse import queries as warehouse
from wellbook.plans.wells import queries as wells
from wellbook.streaming import queries as streaming

_MODULES = (
    ingest,
    warehouse,
    analysis,
    quality,
    audit,
    release,
    maps,
    monitor,
    wells,
    streaming,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
    if not name.startswith("_")
}


def has_sql(name: str) -> bool:
    """Return whether a query has reference SQL. Estimate and digest queries have none."""
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Return the DuckDB SQL that reproduces a query's result under the default settings.

    The SQL favours simplicity over performance, so it serves as an independent check of the Spark
    job. Each ``{{other}}`` placeholder is expanded recursively to the statement in ``other.sql``.
    """
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", sql)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
