"""Reference SQL definitions of the job results.

Each job has a DuckDB ``.sql`` file next to it that defines the expected result as simply as possible,
without optimizing for scale. The tests compare every job against its definition. A definition can
select from another by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def definition_files() -> dict[str, Path]:
    """Return the path of every SQL definition in the package, keyed by name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def build_sql_query(name: str) -> str:
    """Build a self-contained query over a data directory's tables, with dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} as (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"with {ctes}\nselect * from {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = definition_files()[name].read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for table_name in re.findall(r"\b(?:from|join)\s+(\w+)", sql):
        if table_name in definition_files():
            ctes |= _load_with_dependencies(table_name)
    return ctes | {name: sql}
