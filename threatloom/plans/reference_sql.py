"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<name>.sql`` file computes the result of the job of the same name
over tables registered as views under their own names.  Shared pieces live
in files starting with ``_`` and are pulled in by a ``-- include: <file>``
line.  The SQL serves as an independent statement of each job's result for
tests; it plays no part in running the jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_INCLUDE = re.compile(r"^(.*?)--\s*include:\s*(\S+)\s*$")


def _expand(text: str) -> str:
    out = []
    for line in text.splitlines():
        m = _INCLUDE.match(line)
        if m:
            out.append(m.group(1) + _expand((SQL_DIR / m.group(2)).read_text()).strip())
        else:
            out.append(line)
    return "\n".join(out)


def reference_sql(name: str) -> str:
    """The full reference SQL of job ``name``."""
    return _expand((SQL_DIR / f"{name}.sql").read_text())


def reference_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
