"""Reference implementations of the jobs in plain DuckDB SQL.

`sql/<job>.sql` defines a job's expected result as simply as possible, ignoring scalability, and
the tests compare the job's output against it. A first line of `-- with: a, b` includes the shared
CTEs from `sql/shared/a.sql` and `sql/shared/b.sql`.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_WITH_DIRECTIVE = "-- with:"


def _expand_shared_ctes(sql: str) -> str:
    first_line, _, body = sql.partition("\n")
    if not first_line.startswith(_WITH_DIRECTIVE):
        return sql
    names = (
        name.strip() for name in first_line.removeprefix(_WITH_DIRECTIVE).split(",")
    )
    ctes = ",\n".join(
        (_SQL_DIR / "shared" / f"{name}.sql").read_text("utf-8") for name in names
    )
    return f"WITH\n{ctes}\nSELECT * FROM (\n{body}\n)"


def _read_sql_files(folder: str) -> dict[str, str]:
    sql_files = (
        file for file in (_SQL_DIR / folder).iterdir() if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): _expand_shared_ctes(file.read_text("utf-8"))
        for file in sql_files
    }


def load_sql_definitions() -> dict[str, str]:
    """Map each job name to a reference query that computes its full result from the inputs."""
    return _read_sql_files(".")


def load_keyless_definitions() -> dict[str, str]:
    """Map each job that assigns surrogate keys to a reference query without the key column."""
    return _read_sql_files("keyless")
