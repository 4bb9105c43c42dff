"""Independent reference implementations of the predefined queries in SQL (DuckDB dialect).

The statements refer to the archive's tables by name. They favor clarity over performance, and the
tests validate the Spark results against them. Within a file, the placeholder ``$name`` expands to
the statement in ``name.sql``.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` and recursively expand its placeholders."""
    template = Template(
        files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    substitutions = {
        key: "\n" + load_statement(key) for key in template.get_identifiers()
    }
    return template.substitute(substitutions)


def has_statement(name: str) -> bool:
    """Return whether ``<name>.sql`` exists."""
    return files(__package__).joinpath(f"{name}.sql").is_file()


def build_check_statement(check_name: str) -> str:
    """Build the SQL that filters the quality report to a single check."""
    return f"SELECT * FROM ({load_statement('quality_report')}) WHERE check_name = '{check_name}'"
