"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``sql/<job>.sql`` computes a job's result directly over the input tables
registered as views under their names.  Shared steps live in
``sql/fragment_<name>.sql`` and are spliced in where a statement says
``/*<name>*/``.  The statements are a specification used to check the Spark
jobs, not part of their execution.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_PLACEHOLDER = re.compile(r"/\*([a-z0-9_]+)\*/")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("fragment_"))


def reference_sql(name: str) -> str:
    """The complete statement for job ``name`` with fragments spliced in."""
    return spliced((SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def spliced(text: str) -> str:
    """A statement with the fragments that it names."""
    return _PLACEHOLDER.sub(
        lambda m: (SQL_DIR / f"fragment_{m.group(1)}.sql").read_text(encoding="utf-8").strip(), text)
