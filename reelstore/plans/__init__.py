"""The store's named jobs and reports.

Each job is a function ``(spark, root, **params) -> DataFrame`` where ``root``
is the folder holding the store tables.  Jobs that also write tables take an
``out`` folder.  Some jobs have a DuckDB statement of what they return,
``<job>.sql`` beside this module, used as an independent test of the job.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
# Statements that need every payment's bill start with this shared CTE list.
BILLS_MARK = "/*BILLS*/"


def statement(name: str) -> str:
    """The DuckDB statement of job ``name`` over views named after the store tables."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    if BILLS_MARK in text:
        with open(os.path.join(SQL_DIR, "_bills.fragment"), encoding="utf-8") as fh:
            text = text.replace(BILLS_MARK, fh.read().strip())
    return text


def statements() -> dict[str, str]:
    """All DuckDB statements, by job name."""
    return {f[:-4]: statement(f[:-4]) for f in sorted(os.listdir(SQL_DIR)) if f.endswith(".sql")}
