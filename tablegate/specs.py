"""Reference queries in DuckDB SQL that define each job's expected result independently of its Spark code.

A job's query is stored next to its module, in a file named after the job. A ``{{name}}`` placeholder expands to
``name.sql`` as a subquery, so shared definitions such as the gold orders are written only once.
"""

import re
from collections.abc import Callable
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _load(name: str) -> str:
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{_load(match[1])})", template)


def has_sql(job: Callable) -> bool:
    """Return whether the job has a reference query. Jobs with random, approximate or model-based results do not."""
    return job.__name__ in _files()


def expected_sql(job: Callable) -> str:
    """Return the reference query for the job's default output. It reads views named after the input tables."""
    return _load(job.__name__)
