"""Reference implementations of the jobs in DuckDB SQL, for validating results on a single machine.

A job's query is stored next to its module as `<function name>.sql`. It reads the input tables as
views of the same name, and may use the shared CTEs defined in `terms.sql`.
"""

import sys
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def has_sql(job: Callable) -> bool:
    return _sql_file(job).is_file()


def build_job_sql(job: Callable) -> str:
    """Build a self-contained query that returns the same rows as `job` with default arguments."""
    return with_shared_ctes(read_raw_sql(job))


def read_raw_sql(job: Callable) -> str:
    """Read the job's SQL file as is, for queries that do not need the shared CTEs."""
    return _sql_file(job).read_text(encoding="utf-8")


def with_shared_ctes(statement: str) -> str:
    shared_ctes = files(__package__).joinpath("terms.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{statement}\n)"


def _sql_file(job: Callable) -> Traversable:
    return files(sys.modules[job.__module__].__package__).joinpath(
        f"{job.__name__}.sql"
    )
