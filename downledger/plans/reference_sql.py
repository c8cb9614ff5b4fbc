"""Loader for the SQL statements that state some jobs' results directly.

Each ``<job>.sql`` file beside the plans is one DuckDB ``SELECT`` over the raw
tables registered as views under their own names.  A statement may embed
another statement (``name.sql``) or a list of common table expressions
(``name.cte``) with a ``{{name}}`` marker.  The tests
run these statements and compare them with the Spark jobs.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)
_MARK = re.compile(r"\{\{([a-z_]+)\}\}")


def reference_sql(name: str) -> str:
    path = os.path.join(_HERE, f"{name}.sql")
    if not os.path.exists(path):
        path = os.path.join(_HERE, f"{name}.cte")
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    return _MARK.sub(lambda m: reference_sql(m.group(1)).rstrip().rstrip(";"), text)


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
