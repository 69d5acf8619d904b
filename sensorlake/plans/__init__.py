"""Ready-to-run jobs. Each takes a session and a data folder and returns its result."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from sensorlake.plans import (
    audits,
    calls,
    driving,
    loading,
    places,
    predictions,
    reports,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]

_SQL_FOLDER = resources.files(__name__) / "sql"


def discover_jobs() -> dict[str, Job]:
    """All jobs by name: the public functions of this package's modules."""
    return {
        name: job
        for module in (
            reports,
            calls,
            loading,
            audits,
            driving,
            places,
            streams,
            predictions,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def prepend_shared_views(statement: str) -> str:
    """A DuckDB statement made self-contained by putting the shared views in front of it."""
    return f"{(_SQL_FOLDER / '_shared_views.sql').read_text()}SELECT * FROM (\n{statement})"


def equivalent_sql() -> dict[str, str]:
    """DuckDB SQL that states the result of a job over the same tables, where SQL can state it."""
    files = {name: _SQL_FOLDER / f"{name}.sql" for name in discover_jobs()}
    return {
        name: prepend_shared_views(f.read_text())
        for name, f in files.items()
        if f.is_file()
    }
