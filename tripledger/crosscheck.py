"""Reference queries in DuckDB SQL for validating Spark results.

Each statement is a ``.sql`` file next to the code it validates. It reads the input tables as views
of the same name, and each ``$name`` placeholder expands to the contents of ``name.sql``.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the named SQL file and expand its placeholders."""
    return expand_sql_template(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql_template(sql: str) -> str:
    """Recursively expand the ``$name`` placeholders in a SQL statement."""
    template = Template(sql)
    return template.substitute(
        {name: load_statement(name) for name in template.get_identifiers()}
    )
