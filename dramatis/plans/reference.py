"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` beside this module computes that job's result directly from the tables,
registered as views under their table names, the slow and obvious way (pairs are built, rows are
deduplicated with DISTINCT, modifiers are found with correlated subqueries). The tests run them
against the Spark jobs on small tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL text of ``<name>.sql``, with the text of another file where it says ``{that_name}``."""
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z]+_[a-z_]+)\}", lambda m: reference_sql(m[1]), text)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
