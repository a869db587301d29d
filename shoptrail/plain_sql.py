"""Reference SQL for validating the named queries against DuckDB.

Each statement is in the ``sql`` directory of the package that defines its query. The statements
are not designed to scale and share no logic with the Spark code.
"""

from importlib.resources import files

_PACKAGES = ("shoptrail.plans", "shoptrail.streaming", "shoptrail.models")


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs, such as ``clicks``, so the statement runs on the input tables."""
    ctes = (files("shoptrail.operators") / "sql" / "definitions.sql").read_text("utf-8")
    return f"{ctes}SELECT * FROM (\n{statement})"


def get_sql_statements() -> dict[str, str]:
    """Return all reference SQL statements, including the shared CTEs, keyed by query name."""
    return {
        path.name.removesuffix(".sql"): with_shared_ctes(path.read_text("utf-8"))
        for package in _PACKAGES
        for path in sorted(
            (files(package) / "sql").iterdir(), key=lambda path: path.name
        )
    }
