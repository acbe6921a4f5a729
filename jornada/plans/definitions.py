"""Load the SQL definitions (DuckDB dialect) stored alongside the jobs."""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definitions(*extra_dirs: Path) -> dict[str, str]:
    """Load each ``<name>.sql`` as a standalone query, prepending its ``-- uses:`` dependencies as CTEs."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }

    def build_ctes(name: str) -> list[str]:
        dependencies = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return [cte for dep in dependencies for cte in build_ctes(dep)] + [
            f"{name} AS (\n{sql_by_name[name]})"
        ]

    return {
        name: "WITH "
        + ",\n".join(dict.fromkeys(build_ctes(name)))
        + f"\nSELECT * FROM {name}"
        for name in sql_by_name
    }
