"""Reference DuckDB SQL for the Spark queries of the same name; the tests compare their results.

The statements share no code with the Spark implementation, and read ``documents`` and ``benchmark`` as views.
"""

from __future__ import annotations

from pathlib import Path


def statement(name: str) -> str:
    return Path(__file__).with_name(f"{name}.sql").read_text("utf-8")
