"""Reference SQL definitions of the queries, which the tests run on DuckDB.

Each definition is in the ``sql`` folder next to the code it describes and uses the default
parameters. A ``{{name}}`` placeholder expands to another definition as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether ``name`` has a SQL definition. Estimates and trained models have none."""
    return name in _SQL_FILES


def definition(name: str) -> str:
    """Return the SQL definition of ``name`` with its placeholders expanded recursively."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{definition(match[1])})", template
    )
