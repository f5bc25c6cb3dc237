"""DuckDB reference implementations of the queries, over views named after the input tables.

The SQL favours clarity over performance and shares no code with the Spark jobs, so it serves as
an independent check. A `$name` placeholder expands to the statement in `<name>.sql`.
"""

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load `<name>.sql` from this package or `shared`, recursively expanding placeholders."""
    sql_dir = files(__name__)
    query_file = sql_dir / f"{name}.sql"
    source = query_file if query_file.is_file() else sql_dir / "shared" / f"{name}.sql"
    return re.sub(
        r"\$(\w+)", lambda match: f"(\n{load_sql(match[1])})", source.read_text("utf-8")
    )
