"""Expected-result SQL: a statement of what a query returns, for checking it.

Each ``<query>.sql`` file lies beside the code of its query (in
:mod:`crease.operators`, :mod:`crease.plans` or :mod:`crease.sources`) and is
written for DuckDB over the five source tables registered as views under
their own names. The SQL is an independent statement of the result, not the
plan Spark runs; tests compare the two.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("crease.operators", "crease.plans", "crease.sources", "crease.streaming")


def expected_sql(name: str) -> str:
    """The expected-result SQL text for a query name; ``KeyError`` if there is none."""
    for package in _PACKAGES:
        candidate = resources.files(package).joinpath(f"{name}.sql")
        if candidate.is_file():
            return candidate.read_text()
    raise KeyError(name)


def available() -> list[str]:
    """Names of all queries that have expected-result SQL."""
    names = []
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                names.append(entry.name[: -len(".sql")])
    return sorted(names)
