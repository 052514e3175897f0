"""Reference SQL statements, in DuckDB's dialect, for validating query results.

They are deliberately naive, using fan-out joins, dense series and recursion, so they share none of
the optimizations that the Spark code relies on. A file can depend on others in two ways: its
``-- uses:`` line lists the files to include as CTEs, and a ``${name}`` placeholder inlines another
file's full statement, which can reference the tables in scope at that point.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def statement(name: str, folders: Sequence[Path] = (SQL_FOLDER,)) -> str | None:
    """Return ``<name>.sql`` as a self-contained statement, or ``None`` if the file is missing."""
    paths = {path.stem: path for folder in folders for path in folder.rglob("*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8")
        for dependency in " ".join(
            re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE)
        ).split():
            add_cte(dependency)
        if cte_name not in ctes:
            ctes[cte_name] = re.sub(
                r"\$\{(\w+)}", lambda match: statement(match[1], folders), sql
            )

    if name not in paths:
        return None
    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
