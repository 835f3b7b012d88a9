"""Jobs over a folder of input tables.

Each function here takes ``(spark, tables_dir)``, reads the tables it needs with
their declared schemas, and returns the lazily planned result DataFrame. The
operators that do the work live in :mod:`restock.operators` and
:mod:`restock.streaming`; these functions only wire tables to operators.

Next to the modules, ``<name>.sql`` files hold DuckDB SQL that states what a
job returns; the test suite compares each job with its SQL.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB SQL that states what job ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def has_reference_sql(name: str) -> bool:
    return resources.files(__package__).joinpath(f"{name}.sql").is_file()
