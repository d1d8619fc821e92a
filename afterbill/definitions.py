"""Reference SQL definitions of the jobs.

Most jobs have a ``.sql`` file of the same name next to their code, written for DuckDB and not optimized
for scale. Tests compare each job against its definition. A file can reference other files by name, like views.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_sql_definitions(*extra_dirs: Path) -> dict[str, str]:
    """Return each definition by name as a single query over the source tables, with dependencies inlined as CTEs."""
    search_dirs = [Path(__file__).parent, *extra_dirs]
    queries = {
        path.stem: path.read_text(encoding="utf-8")
        for root in search_dirs
        for path in root.rglob("*.sql")
    }

    def build_dag(name: str) -> dict[str, list[str]]:
        direct_deps = sorted(set(_TABLE_NAME.findall(queries[name])) & queries.keys())
        return {name: direct_deps} | {
            node: deps for dep in direct_deps for node, deps in build_dag(dep).items()
        }

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{queries[cte]})"
            for cte in TopologicalSorter(build_dag(name)).static_order()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sorted(queries)}
