"""Reference implementations of the exact queries in DuckDB SQL, used by the tests to verify results.

``sql/<name>.sql`` contains one ``SELECT`` over the input tables. A ``-- uses: a, b`` line declares
dependencies on other definitions, which it can then reference by name.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def names() -> list[str]:
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def sql(name: str) -> str:
    """Return a definition as a single SQL statement, with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{query})"
        for cte_name, query in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    query = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    dependencies = {}
    for dependency_list in re.findall(r"^-- uses: (.+)$", query, flags=re.MULTILINE):
        for dependency in dependency_list.split(", "):
            dependencies.update(_load_with_dependencies(dependency))
    return {**dependencies, name: query}
