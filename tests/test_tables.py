"""Table changes on small hand-built tables: coercion, defaults, validated inserts, updates, deletes.

Names, phones, titles and addresses in these tables are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelstore.operators import tables
from reelstore.operators.sequence import number_rows
from reelstore.schema import STORE_SCHEMAS


def frame(spark, table, rows):
    schema = STORE_SCHEMAS[table]
    relaxed = schema.fromJson({"type": "struct", "fields": [dict(f.jsonValue(), nullable=True) for f in schema.fields]})
    return spark.createDataFrame(rows, relaxed)


def test_coerce_reports_failed_casts(spark):
    raw = spark.createDataFrame([("7", "Ottilie", "482200917340"), ("x", None, "482200917341")],
                                "customer_id string, name string, phone_number string")
    typed, failures = tables.coerce_types(raw, "renters")
    assert [r.customer_id for r in typed.collect()] == [7, None]
    assert [(r.column, r.value) for r in failures.collect()] == [("customer_id", "x")]


def test_defaults_fill_only_omitted_columns(spark):
    now = dt.datetime(2023, 10, 1, 9)
    rows = spark.createDataFrame([(1, "Heat", 1995)], "movie_id long, name string, year int")
    assert tables.apply_defaults(rows, "movies").first().status == "in stock"
    explicit = spark.createDataFrame([(1, 5, None)], "rental_rate_id long, movie_id long, rate_date timestamp_ntz")
    filled = tables.apply_defaults(explicit.drop("rate_date"), "rental_rates", now).first()
    kept = tables.apply_defaults(explicit, "rental_rates", now).first()
    assert filled.rate_date == now and kept.rate_date is None


def test_insert_is_all_or_nothing(spark):
    existing = frame(spark, "coupons", [(1, 1, 10)])
    renters = frame(spark, "renters", [(1, "A", "100000000001"), (2, "B", "100000000002")])
    rows = frame(spark, "coupons", [(2, 2, 5), (3, 2, 100), (1, 2, 5), (4, 9, 5)])
    with pytest.raises(tables.RejectedRows):
        tables.insert_rows(existing, rows, "coupons", {"renters": renters})
    table, rejected = tables.insert_rows(existing, rows, "coupons", {"renters": renters}, on_error="quarantine")
    assert sorted(r.coupon_id for r in table.collect()) == [1, 2]
    reasons = {r.coupon_id: sorted(r.reasons) for r in rejected.collect()}
    assert reasons == {3: ["percent_range"], 1: ["key_exists"], 4: ["fk_customer_id"]}


def test_update_and_delete_keep_change_images(spark):
    movies = frame(spark, "movies", [(1, "Heat", 1995, "in stock"), (2, "Alien", 1979, "rented")])
    updated, changes = tables.update_rows(movies, F.col("movie_id") == 2, {"status": F.lit("in stock")})
    assert {r.movie_id: r.status for r in updated.collect()} == {1: "in stock", 2: "in stock"}
    change = changes.first()
    assert (change.action, change.old.status, change.new.status) == ("update", "rented", "in stock")
    kept, deleted = tables.delete_rows(updated, F.when(F.col("movie_id") == 1, F.lit(None)).otherwise(F.lit(True)))
    assert [r.movie_id for r in kept.collect()] == [1]
    assert [r.old.movie_id for r in deleted.collect()] == [2]


def test_delete_restrict_and_cascade_rules(spark):
    renters = frame(spark, "renters", [(1, "A", "1"), (2, "B", "2"), (3, "C", "3")])
    emails = frame(spark, "renter_emails", [(1, "a@x")])
    rentals = frame(spark, "rentals", [(10, 1, 2, 1, dt.datetime(2022, 1, 1))])
    coupons = frame(spark, "coupons", [(5, 3, 10)])
    blocked = tables.delete_restrict("renters", renters, {"renter_emails": emails, "rentals": rentals,
                                                          "coupons": coupons})
    assert sorted((r.rule, r.row_key) for r in blocked.collect()) == [("restrict_rentals", "2"),
                                                                      ("restrict_renter_emails", "1")]


def test_new_ids_follow_input_order(spark):
    rows = spark.createDataFrame([(s,) for s in (40, 10, 30, 20)], "seq long").repartition(3)
    numbered = {r.seq: r.row_no for r in number_rows(rows, ["seq"], 100).collect()}
    assert numbered == {10: 101, 20: 102, 30: 103, 40: 104}


def test_rates_keep_decimal_type(spark):
    rates = frame(spark, "rental_rates", [(1, 1, None, Decimal("2.99"))])
    assert dict(rates.dtypes)["daily_charge"] == "decimal(8,2)"


def test_insert_refuses_a_taken_phone(spark):
    existing = frame(spark, "renters", [(1, "Ottilie", "482200917340")])
    new = frame(spark, "renters", [(2, "Bram", "482200917340"), (3, "Suvi", "482200917341")])
    table, rejected = tables.insert_rows(existing, new, "renters", on_error="quarantine")
    assert sorted(r.customer_id for r in table.collect()) == [1, 3]
    assert [(r.customer_id, r.reasons) for r in rejected.collect()] == [(2, ["phone_number_exists"])]
