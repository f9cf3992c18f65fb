"""Jobs and reports for the wholesale dataset.

Each job takes a SparkSession and the ``source`` directory of its input tables, and returns a DataFrame. Jobs that
publish results also take an ``output`` location (see ``sources.store``).

Jobs that can be expressed in plain SQL have a ``.sql`` file of the same name next to their code. The query targets
DuckDB and serves as an independent reference implementation of the job.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_equivalent_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_equivalent_sql(name: str) -> str:
    """Load a job's reference SQL, expanding each ``{{other}}`` placeholder into a subquery from ``other.sql``."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_equivalent_sql(match[1])})", sql
    )
