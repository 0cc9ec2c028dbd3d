"""SQL statements of the reports, written independently of the DataFrame code, over the raw tables.

Each report that can be stated in plain SQL has a `<report>.sql` file beside its
module.  The SQL is written separately from the DataFrame code and states what
the report returns; the test suite runs it in DuckDB over the same Parquet
files and compares.  A file may name other reports (or `live_<table>`, the live
rows of a table with copies removed) in a first-line `-- uses:` comment; they
are put in front as common table expressions.  Parameters are written `{D}`,
`{F}`, ... and filled in with `str.format`.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

from rentgrid.sources.schemas import TABLES

_PACKAGE = os.path.dirname(os.path.abspath(__file__))
_USES = re.compile(r"^--\s*uses:\s*(.*)$", re.MULTILINE)


@lru_cache(maxsize=None)
def _files() -> dict[str, str]:
    found = {}
    for folder, _dirs, files in os.walk(_PACKAGE):
        for name in files:
            if name.endswith(".sql"):
                found[name[:-4]] = os.path.join(folder, name)
    return found


def available() -> list[str]:
    return sorted(_files())


def _body(name: str) -> str:
    if name.startswith("live_") and name[5:] in TABLES:
        return f"SELECT DISTINCT * FROM {name[5:]} WHERE deleted_at IS NULL"
    with open(_files()[name]) as fh:
        return fh.read().strip().rstrip(";")


def _uses(name: str) -> list[str]:
    if name.startswith("live_"):
        return []
    match = _USES.search(_body(name))
    if not match:
        return []
    return [u.strip() for u in match.group(1).split(",") if u.strip()]


def _order(name: str, seen: list[str], visiting: set[str]) -> None:
    if name in seen:
        return
    if name in visiting:
        raise ValueError(f"circular use of {name}")
    visiting.add(name)
    for dep in _uses(name):
        _order(dep, seen, visiting)
    visiting.discard(name)
    seen.append(name)


def report_sql(name: str, **params) -> str:
    """One DuckDB statement computing report `name` over the raw tables."""
    order: list[str] = []
    _order(name, order, set())
    deps = order[:-1]
    main = _body(name)
    if deps:
        ctes = ",\n".join(f"{dep} AS (\n{_body(dep)}\n)" for dep in deps)
        text = f"WITH {ctes}\nSELECT * FROM (\n{main}\n)"
    else:
        text = main
    return text.format(**params) if params else text
