"""DuckDB statements stating what each query returns.

The tests run these statements in DuckDB and compare with the Spark results.
Reports are stated over two relations, ``clean_txn`` (the cleaned payments) and
``transaction_summary``, which the tests provide; the others stand alone on the
raw tables.
"""

from __future__ import annotations

import re
from importlib import resources

PROVIDED_RELATIONS = ("clean_txn", "transaction_summary")


def available() -> list[str]:
    """Names of all queries that have expected SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )


def expected_sql(name: str) -> str:
    """The DuckDB statement for the query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def stands_alone(name: str) -> bool:
    """Whether the statement needs nothing but the raw tables."""
    return not re.search("|".join(PROVIDED_RELATIONS), re.sub("--.*", "", expected_sql(name)))
