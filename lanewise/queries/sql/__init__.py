"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

Statements reference input tables by name and declare dependencies on other statements in a ``-- uses:`` line.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_statement(name: str) -> str:
    """Build the named SQL statement, prepending its transitive dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
