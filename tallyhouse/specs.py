"""Reference SQL that specifies the result of each query, in DuckDB's dialect.

Each package keeps its specs in its `sql` folder, one file per result. They favour clarity over speed, and the tests
compare the Spark jobs against them. A line `-- uses: a, b` makes the files `a.sql` and `b.sql` available as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def spec_files() -> dict[str, Path]:
    """Return the path of every SQL spec in the library, keyed by result name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def spec_sql(name: str) -> str:
    """Build a self-contained query for `name` that reads from views named after the input tables."""
    files = spec_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
