"""Reference SQL implementations of the jobs.

Most jobs have a ``<job>.sql`` file next to their code that computes the same result in DuckDB's dialect, written for
clarity rather than scale. The tests compare job output against these statements. They reference the input tables by
name, the views defined over them in ``plans/inputs.sql``, and occasionally the result of another job.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent
VIEWS_SQL_PATH = PACKAGE_DIR / "plans" / "inputs.sql"


def get_shared_views() -> dict[str, str]:
    """Return the shared view definitions by name, in dependency order."""
    return dict(
        re.findall(
            r"^CREATE VIEW (\w+) AS\n(.*?);$",
            VIEWS_SQL_PATH.read_text(),
            re.MULTILINE | re.DOTALL,
        )
    )


def get_job_statements() -> dict[str, str]:
    """Return the reference SQL statement of each job that has one, keyed by job name."""
    return {
        path.stem: path.read_text()
        for path in sorted(PACKAGE_DIR.rglob("*.sql"))
        if path != VIEWS_SQL_PATH
    }


def build_standalone_query(statement: str) -> str:
    """Prepend the views and job statements that a statement depends on as CTEs, so it needs only the input tables."""
    ctes = []
    for name, query in reversed((get_shared_views() | get_job_statements()).items()):
        if re.search(rf"\b(FROM|JOIN) {name}\b", " ".join([statement, *ctes])):
            ctes.insert(0, f"{name} AS (\n{query}\n)")
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )
