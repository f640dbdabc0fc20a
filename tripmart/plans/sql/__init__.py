"""DuckDB statements that state what the jobs return, used to test them.

Each ``.sql`` file in this folder computes one job's result from the raw
tables registered as views under their own names. A file may include
another as a common table expression by writing ``{{name}}``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@cache
def sql_text(name: str) -> str:
    """The statement of ``name`` with every ``{{other}}`` replaced by ``(other's statement)``."""
    text = (_HERE / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: f"({sql_text(m.group(1))})", text).strip().rstrip(";")


def all_sql() -> dict[str, str]:
    """Every statement of the folder, keyed by job name."""
    return {p.stem: sql_text(p.stem) for p in sorted(_HERE.glob("*.sql")) if not p.stem.startswith("_")}
