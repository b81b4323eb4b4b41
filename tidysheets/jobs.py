"""Registry of runnable jobs and the reference SQL that defines their expected output."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("plans", "quality", "reports", "analysis", "streaming")

_job_registry: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function with signature `(spark, data_dir, **options)` as a CLI job under its own name."""
    _job_registry[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module in pkgutil.iter_modules(package.__path__):
            importlib.import_module(f"{package.__name__}.{module.name}")
    return dict(_job_registry)


def get_reference_sql(function: Job) -> str | None:
    """Return the DuckDB query equivalent to a job with default options, or None if it has no SQL equivalent.

    The query is stored in the `sql` folder next to the job and reads the input tables using the shared CTEs in
    `terms.sql`. It shares no code with the job, so it is both a readable specification and an independent test.
    """
    sql_path = (
        Path(inspect.getfile(function)).parent / "sql" / f"{function.__name__}.sql"
    )
    return (
        prepend_shared_ctes(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs in `terms.sql` to a query."""
    shared_ctes = Path(__file__).with_name("terms.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{query})"
