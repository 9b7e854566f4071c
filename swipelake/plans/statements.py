"""Reference queries in DuckDB SQL: a simpler, independent definition of each job's expected output.

A job's query is in a file named after the job, next to its module. Within a query, `$name` expands to the
subquery in `fragments/name.sql`. Input tables are exposed as views of the same name, and timestamps are in UTC.
"""

import inspect
from collections.abc import Callable
from pathlib import Path
from string import Template

_FRAGMENTS_DIR = Path(__file__).with_name("fragments")


def sql_for(job: Callable, name: str | None = None) -> str | None:
    """Return the job's reference query, or None if the job has no single correct result.

    Pass `name` to load a separately named query that covers only part of the result.
    """
    path = Path(inspect.getfile(job)).with_name(f"{name or job.__name__}.sql")
    return _render_sql_template(path) if path.exists() else None


def _render_sql_template(path: Path) -> str:
    template = Template(path.read_text(encoding="utf-8"))
    names = template.get_identifiers()
    return template.safe_substitute(
        {
            name: f"(\n{_render_sql_template(_FRAGMENTS_DIR / f'{name}.sql')})"
            for name in names
        }
    )
