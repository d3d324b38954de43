"""Reference SQL definitions of each model and report under the default parameters.

The files live in the ``sql`` directory next to the code they describe. They target DuckDB and favour
clarity over speed: they enumerate days and months where the Spark jobs use sweep lines, interval
merging and bitmasks. The tests validate the Spark jobs against them.

A file declares its dependencies in a ``-- uses: a, b`` line. There, ``next_a`` is definition ``a``
evaluated after the delivery is applied, and ``clean_a`` is ``a`` evaluated on the non-quarantined
rows. ``$snapshot`` is the snapshot date, or the next snapshot date in ``next_a``.
"""

from __future__ import annotations

import re
from datetime import date
from functools import cache
from pathlib import Path

from holdfast.params import DEFAULT_PARAMS, NEXT_SNAPSHOT
from holdfast.sources.extract import SOURCES

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
# Maps each variant to the prefix of the definitions that replace the raw tables, and a snapshot date.
_SOURCE_VARIANTS = {
    "next": ("delivered", NEXT_SNAPSHOT),
    "clean": ("kept", DEFAULT_PARAMS.snapshot_date),
}


def build_definition_sql(
    name: str, snapshot_date: date = DEFAULT_PARAMS.snapshot_date
) -> str:
    """Return the named definition as a single SQL statement over the raw tables."""
    return prepend_definitions(_load_definition(name), snapshot_date)


def prepend_definitions(
    statement: str, snapshot_date: date = DEFAULT_PARAMS.snapshot_date
) -> str:
    """Prepend a statement's dependencies as CTEs and substitute the snapshot date."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_definition(name)})"
        for name in _resolve_dependencies(statement)
    )
    query = f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement
    return _USES_PATTERN.sub("", query).replace("$snapshot", f"DATE '{snapshot_date}'")


@cache
def _load_definition(name: str) -> str:
    prefix, _, base_name = name.partition("_")
    if prefix not in _SOURCE_VARIANTS:
        (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
        return path.read_text()
    source_prefix, snapshot_date = _SOURCE_VARIANTS[prefix]
    dependencies = ", ".join(f"{source_prefix}_{table}" for table in SOURCES)
    source_ctes = ", ".join(
        f"{table} AS (FROM {source_prefix}_{table})" for table in SOURCES
    )
    subquery = build_definition_sql(base_name, snapshot_date)
    return f"-- uses: {dependencies}\nWITH {source_ctes}\nSELECT * FROM (\n{subquery})"


def _resolve_dependencies(statement: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    names: list[str] = []
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            names += [*_resolve_dependencies(_load_definition(name)), name]
    return list(dict.fromkeys(names))
