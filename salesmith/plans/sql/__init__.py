"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file is a plain SELECT over the raw extracts as views
named after their tables. ``$name`` inside a file stands for another
query's SQL used as a subquery; ``$as_of`` and ``$load_time`` for the run
parameters. The files are a test oracle: the Spark jobs never run them.
"""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path

_HERE = Path(__file__).parent
_REF = re.compile(r"\$(\w+)")


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str, as_of: dt.date, load_time: dt.datetime) -> str:
    """The SQL of ``name`` with parameters and nested queries filled in."""
    params = {"as_of": as_of.isoformat(), "load_time": load_time.isoformat(sep=" ")}

    def expand(query: str, seen: tuple[str, ...]) -> str:
        text = (_HERE / f"{query}.sql").read_text()

        def sub(m: re.Match) -> str:
            key = m.group(1)
            if key in params:
                return params[key]
            if key in seen:
                raise ValueError(f"reference SQL cycle through {key}")
            return "(" + expand(key, seen + (key,)) + ")"

        return _REF.sub(sub, text)

    return expand(name, (name,))
