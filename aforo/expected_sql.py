"""DuckDB reference queries that define the expected job output for tests.

Each ``.sql`` file is stored next to the code it describes and favours clarity over speed. Queries
reference input tables by name, and ``{{other}}`` expands to ``other.sql`` as a subquery.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_expected_sql(name: str) -> str:
    """Load ``<name>.sql`` and recursively inline the queries it references."""
    sql = SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_expected_sql(match[1])})", sql
    )
