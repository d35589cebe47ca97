"""DuckDB reference queries that the tests use to verify the reports.

Each file contains one ``SELECT``. A ``-- uses: a, b`` line declares the files it reads as tables.
The queries favour readability over scalability.
"""

import re
from importlib.resources import files


def _read_sql(name: str) -> str:
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    header = re.search(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    direct_deps = header.group(1).split(", ") if header else []
    return list(
        dict.fromkeys(
            cte_name
            for dep in direct_deps
            for cte_name in [*_resolve_dependencies(dep), dep]
        )
    )


def build_statement(name: str, **overrides: str) -> str:
    """Build self-contained SQL for ``name``, over views named after a data folder's tables.

    Each keyword argument overrides the SQL of the CTE with that name.
    """
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{overrides.get(cte_name) or _read_sql(cte_name)})"
        for cte_name in [*_resolve_dependencies(name), name]
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
