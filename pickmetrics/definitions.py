"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package stores its definitions in its ``sql`` directory. They favor clear correctness over
performance, and the tests use them to validate the Spark queries. No job runs them.

A statement declares its dependencies in a line such as ``-- uses: daily_summary, hourly_kpis``.
A rule shared by several tables is written once, against tables defined by the calling statement,
and substituted for the caller's ``{{name_of_the_rule}}`` placeholder.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_RULE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def build_sql(name: str) -> str:
    """Build the named definition into a single SQL statement over the input tables."""
    return prepend_ctes(_read_definition(name))


def prepend_ctes(statement: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions (CTEs)."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in _USES_PATTERN.findall(sql):
            for name in line.split(", "):
                if name not in ctes:
                    definition = _read_definition(name)
                    collect_dependencies(definition)
                    ctes[name] = definition

    statement = _substitute_rules(statement)
    collect_dependencies(statement)
    if not ctes:
        return statement
    cte_sql = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement}\n)"


def _substitute_rules(sql: str) -> str:
    return _RULE_PATTERN.sub(lambda match: f"(\n{_read_definition(match[1])}\n)", sql)


def _read_definition(name: str) -> str:
    for path in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        return _substitute_rules(path.read_text(encoding="utf-8").strip())
    raise LookupError(f"there is no SQL definition named {name}")
