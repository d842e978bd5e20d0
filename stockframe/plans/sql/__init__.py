"""DuckDB SQL reference implementations of the queries, used by the tests to verify results.

The statements favour readability over performance. They read the input tables as views of the
same name, and may use the relations defined in ``_shared.sql``.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_statements(sql_dir: Path = _SQL_DIR) -> dict[str, str]:
    """Return a complete statement for each ``<query name>.sql`` in ``sql_dir``, keyed by query name."""
    shared_sql = (_SQL_DIR / "_shared.sql").read_text(encoding="utf-8")
    return {
        path.stem: f"{shared_sql}\nSELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in sorted(sql_dir.glob("[!_]*.sql"))
    }
