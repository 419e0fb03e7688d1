"""Every job with a DuckDB statement returns exactly the statement's rows."""

from __future__ import annotations

import importlib

import pytest

from oracle import compare
from reelstore import plans

MODULES = ["reports", "catalog", "checks", "workflows", "feeds", "customers", "layout", "staff", "loading", "copies", "titles"]
ORDERED = {"top_customers"}


def job(name):
    for m in MODULES:
        fn = getattr(importlib.import_module(f"reelstore.plans.{m}"), name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


NAMES = sorted(plans.statements())


def test_every_statement_has_a_job():
    for name in NAMES:
        assert callable(job(name))


@pytest.mark.parametrize("name", NAMES)
def test_small(spark, small, name):
    compare(job(name)(spark, small), small, plans.statement(name), ordered=name in ORDERED)


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, odd, name):
    compare(job(name)(spark, odd), odd, plans.statement(name), ordered=name in ORDERED)
