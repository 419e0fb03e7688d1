"""The bill of one return, in exact decimal arithmetic.

A lost copy costs four days of its rate, whatever the coupon or time held.
A returned copy costs ``days x daily_charge x (100 - percent) / 100``, where
``days`` counts calendar midnights (0 for a same-day return, negative when
the return is dated before the issue), rounded half away from zero to cents.

``percent / 100`` between integers would be a double in Spark, so the
discount is multiplied by a *decimal* 0.01 and rounded once at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstore.schema import AMOUNT, LOSS_DAYS

CENT = Decimal("0.01")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def bill(status: str | Column, days: str | Column, daily_charge: str | Column, percent: str | Column) -> Column:
    """Amount of a payment; NULL when the rate is unknown.  ``status`` is compared ignoring case."""
    charge = _c(daily_charge)
    lost = F.lower(_c(status)) == "lost"
    returned = F.round(_c(days) * charge * (F.lit(100) - F.coalesce(_c(percent), F.lit(0))) * F.lit(CENT), 2)
    return F.when(lost, charge * F.lit(LOSS_DAYS)).otherwise(returned).cast(AMOUNT)


def undiscounted_bill(status: str | Column, days: str | Column, daily_charge: str | Column) -> Column:
    """The bill the same payment would have without a coupon."""
    return bill(status, days, daily_charge, F.lit(0))
