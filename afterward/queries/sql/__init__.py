"""DuckDB SQL reference implementations, which the tests compare against the Spark queries of the same name.

The statements share no code with the Spark implementation. They read the input tables as views and
may use the common table expressions in ``_common.sql``.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_statements() -> dict[str, str]:
    """Return the self-contained SQL statements, keyed by query name."""
    return {
        path.stem: with_common_ctes(path.read_text("utf-8"))
        for path in sorted(_SQL_DIR.glob("[a-z]*.sql"))
    }


def with_common_ctes(statement: str) -> str:
    return f"{(_SQL_DIR / '_common.sql').read_text('utf-8')}SELECT * FROM (\n{statement}\n)"
