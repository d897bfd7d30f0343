"""Reference implementations of the analyses in plain DuckDB SQL over the input tables.

These queries favour clear correctness over performance and share no logic with the Spark code, so the tests
compare the two. A file can reference any other as a table by declaring it in a `-- uses:` line.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of all SQL queries, including shared intermediate steps."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def build_with_clause(name: str) -> str:
    """Build a WITH clause that defines `name` and its transitive dependencies as CTEs."""
    return "WITH " + ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_read_sql(cte)})"
        for cte in _resolve_dependencies(name)
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement that computes `name`."""
    return f"{build_with_clause(name)}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = (
        " ".join(re.findall(r"^-- uses: (.*)$", _read_sql(name), re.MULTILINE))
        .replace(",", " ")
        .split()
    )
    return list(
        dict.fromkeys(
            [*(cte for dep in direct_deps for cte in _resolve_dependencies(dep)), name]
        )
    )


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
