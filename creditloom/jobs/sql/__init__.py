"""Independent reference implementations of the deterministic jobs in DuckDB SQL.

The tests compare each job with the query of the same name. Queries run against the source tables
registered as views and reference each other as ``${name}``. Two kinds of names have no SQL file
of their own: a source table name expands to its rows with NaN replaced by null, and
``cells_of_<name>`` unpivots a table to one row per cell. Column names are inferred from rows, so
no table may be empty.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template


def names() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    file_names = (file.name for file in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def load_job_sql(name: str) -> str:
    """Return a job's reference query with all of its dependencies inlined."""
    return inline_dependencies(f"SELECT * FROM ${{{name}}}")


def inline_dependencies(sql: str) -> str:
    """Prepend a query's transitive dependencies as common table expressions."""
    definitions: dict[str, str] = {}

    def resolve_references(query: str) -> str:
        dependencies = Template(query).get_identifiers()
        for name in dependencies:
            if name not in definitions:
                definitions[name] = resolve_references(_definition(name))
        return Template(query).substitute(
            {name: f"the_{name}" for name in dependencies}
        )

    body = resolve_references(sql)
    ctes = ",\n".join(
        f"the_{name} AS (\n{query})" for name, query in definitions.items()
    )
    return f"WITH {ctes}\n{body}"


def _definition(name: str) -> str:
    sql_dir = files(__name__)
    for file in (sql_dir / f"{name}.sql", sql_dir / "parts" / f"{name}.sql"):
        if file.is_file():
            return file.read_text(encoding="utf-8")
    if name.startswith("cells_of_"):
        return Template(_definition("cells")).substitute(
            table=f"${name.removeprefix('cells_of_')}"
        )
    return Template(_definition("without_nan")).substitute(table=name)
