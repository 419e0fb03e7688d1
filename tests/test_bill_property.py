"""The bill expression agrees with exact decimal arithmetic on many random cases."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from reelstore.functions.money import bill


def expected(status: str, days: int, charge: Decimal | None, percent: int | None) -> Decimal | None:
    if charge is None:
        return None
    if status.lower() == "lost":
        return (charge * 4).quantize(Decimal("0.01"))
    exact = Decimal(days) * charge * (100 - (percent or 0)) / Decimal(100)
    return exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_bill_matches_exact_decimals(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(3000):
        status = rng.choice(["returned", "lost", "Returned", "LOST"])
        days = rng.randint(-5, 60)
        charge = None if rng.random() < 0.02 else Decimal(rng.randint(0, 99999)) / 100
        percent = rng.choice([None, 0, 5, 10, 30, 33, 99, 100, 150, -20, rng.randint(1, 99)])
        rows.append((status, days, charge, percent))
    df = spark.createDataFrame(rows, "status string, days int, charge decimal(8,2), percent int")
    got = [r.amount for r in df.select(bill("status", "days", "charge", "percent").alias("amount"))
           .orderBy(F.monotonically_increasing_id()).collect()]
    want = [expected(*r) for r in rows]
    assert got == want
