"""Independent reference implementations in DuckDB SQL, used by tests to verify query results.

Each file in the `sql` directory contains one SELECT over the input tables. It may reference another
file's result by using that file's name as a table name.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

SQL_FOLDER = files("uptake.queries") / "sql"


def load_statements(*directories: Traversable) -> dict[str, str]:
    """Return each file's SELECT keyed by name, with its dependencies prepended as CTEs."""
    bodies = {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8").strip()
        for directory in directories or [SQL_FOLDER]
        for entry in directory.iterdir()
        if entry.name.endswith(".sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        refs = set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", bodies[name])) & (
            bodies.keys() - {name}
        )
        return [
            *(dep for ref in sorted(refs) for dep in resolve_dependencies(ref)),
            name,
        ]

    def build_statement(name: str) -> str:
        ctes = (
            f"{dep} AS (\n{bodies[dep]}\n)"
            for dep in dict.fromkeys(resolve_dependencies(name))
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sorted(bodies)}
