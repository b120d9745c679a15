"""Reference implementations of the queries in plain DuckDB SQL over the same tables.

The statements in ``sql/`` are not designed to scale. They document the expected results, and the
tests compare the Spark jobs against them. Each declares its dependencies in a ``-- uses:`` line.
"""

import re
from importlib import resources

_SQL_FOLDER = resources.files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with all its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
