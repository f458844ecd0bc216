"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

There is one directory per query module, plus `shared` for intermediate results. Each file is named after
the result it computes. It may reference the dataset's tables and any other SQL file by name.
"""

import re
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/*.sql")}


def build_statement(name: str) -> str:
    """Build a self-contained statement that returns the result of the named SQL file."""
    return prepend_ctes(f"SELECT * FROM {name}")


def prepend_ctes(query: str) -> str:
    """Prepend the SQL files that a SELECT depends on, directly or transitively, as CTEs."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in _SQL_FILES and name not in ctes:
                body = _SQL_FILES[name].read_text()
                resolve_dependencies(body)
                ctes[name] = f"{name} AS (\n{body})"

    resolve_dependencies(query)
    return ("WITH " + ",\n".join(ctes.values()) + "\n" if ctes else "") + query
