"""Load the `.sql` files next to the plans, which are independent DuckDB reference implementations.

They assume the default policy and parameters, and that the source tables are registered as views. A
file declares its dependencies in a line such as `-- uses: classify_links, course_terms`.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """Map each statement name to its SQL file."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def statement(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies included as CTEs."""
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = (
            statement_files()[current].read_text(encoding="utf-8").strip()
        )
        dependencies[current] = re.findall(
            r"\w+",
            "".join(re.findall(r"^-- uses:(.*)", sql_by_name[current], re.MULTILINE)),
        )
        pending.extend(
            dependency
            for dependency in dependencies[current]
            if dependency not in sql_by_name
        )
    ctes = [
        f"{cte_name} AS (\n{sql_by_name[cte_name]}\n)"
        for cte_name in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
