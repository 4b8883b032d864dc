"""Reference definitions of the queries, written in plain DuckDB SQL over a snapshot's tables.

The statements live in each package's `sql` directory. They are not designed to scale, which keeps
them short enough to read as documentation and independent enough to test the Spark jobs against.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a query has reference SQL. Approximate, iterative or underspecified ones do not."""
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load `<name>.sql`, recursively inlining each `$other` reference as a subquery."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    subqueries = {
        ref: f"(\n{load_sql_definition(ref)})" for ref in template.get_identifiers()
    }
    return template.substitute(subqueries)
