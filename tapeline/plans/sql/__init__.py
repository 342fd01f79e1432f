"""Reference implementations of the jobs in plain DuckDB SQL.

The queries are written for clarity rather than speed, and the tests compare job output against them.
They read the input tables by name. A ``-- uses: a, b`` line includes CTEs from the ``shared`` directory.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def _resolve_ctes(query: str) -> dict[str, str]:
    """Recursively resolve the shared CTEs that ``query`` uses, in dependency order."""
    ctes: dict[str, str] = {}
    for names in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE):
        for name in names.split(", "):
            body = (_SQL_DIR / "shared" / f"{name}.sql").read_text()
            ctes |= _resolve_ctes(body) | {name: body}
    return ctes


def with_shared_ctes(query: str) -> str:
    """Make ``query`` self-contained by prepending the shared CTEs it uses."""
    cte_sql = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _resolve_ctes(query).items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query}\n)" if cte_sql else query


def load_query(job: str) -> str:
    """Load the reference query for ``job``, including its shared CTEs."""
    return with_shared_ctes((_SQL_DIR / f"{job}.sql").read_text())
