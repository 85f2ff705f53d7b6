"""Reference SQL specifications of the query results, in DuckDB's dialect.

Each spec is a `.sql` file next to the code it describes, and the tests compare the two. The
directive `-- uses: a, b(t)` includes `a.sql` as the CTE `a`, and `b.sql` as the CTE `b_t` with `t`
substituted for its `{rows}` placeholder.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_USE = re.compile(r"(\w+)(?:\((\w+)\))?")


def has_sql_spec(name: str) -> bool:
    return name in _FILES


def sql_spec(name: str) -> str:
    """Return the named spec as a self-contained SQL statement over the input tables."""
    ctes = (
        f"{alias} AS MATERIALIZED (\n{sql})"
        for alias, sql in _resolve_ctes(name).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_ctes(name: str, input_table: str = "") -> dict[str, str]:
    """Return the CTEs for the named spec and its dependencies, in dependency order."""
    sql = _FILES[name].read_text(encoding="utf-8").replace("{rows}", input_table)
    ctes: dict[str, str] = {}
    for dependency, argument in _USE.findall(" ".join(_USES.findall(sql))):
        ctes |= _resolve_ctes(dependency, argument)
    return ctes | {f"{name}_{input_table}" if input_table else name: sql}
