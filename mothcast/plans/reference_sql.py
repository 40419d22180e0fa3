"""Reference SQL for DuckDB, one file per query in ``sql/``, used to test the jobs.

Files may include shared fragments with ``{name}`` placeholders; fragment files start
with an underscore. Tables are referred to by their stored names.
"""

from __future__ import annotations

import os
import re

_DIR = os.path.join(os.path.dirname(__file__), "sql")
_FRAGMENTS = {"capture_rows": "_capture_rows", "weather_days": "_weather_days", "degree_days": "_degree_days"}


def _raw(name: str) -> str:
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip().rstrip(";")


def expand(name: str, _depth: int = 0) -> str:
    """The SQL of ``name`` with its ``{fragment}`` placeholders expanded."""
    if _depth > 10:
        raise ValueError("fragment nesting too deep")
    text = _raw(name)

    def sub(m):
        ref = m.group(1)
        return expand(_FRAGMENTS.get(ref, ref), _depth + 1)

    return re.sub(r"\{([a-z_]+)\}", sub, text)


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql") and not f.startswith("_"))


QUERIES = {n: expand(n) for n in names()}
