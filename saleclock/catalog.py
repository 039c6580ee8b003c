"""Job registry and the reference SQL that defines each job's expected output."""

import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

from saleclock import streaming
from saleclock.plans import dashboard, exploration, ingest, lifecycle, research

JOB_MODULES = (ingest, lifecycle, dashboard, exploration, research, streaming)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}


def has_definition(name: str) -> bool:
    return name in _find_sql_files()


def get_reference_sql(name: str) -> str:
    """Return a DuckDB query over the input tables that produces the same rows as the named job.

    Reference queries favor readability over scalability. Each is stored in `<name>.sql` next to
    its job. An `{{other}}` placeholder inlines another reference query as a subquery.
    """
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{get_reference_sql(match[1])})", sql
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
