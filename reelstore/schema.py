"""Declared shape of the store: tables, columns, types, keys and rules.

Everything a job needs to know about the store's declarations lives here as
data, so integrity checks, ingestion and table creation read one source.
Ids are BIGINT, money is DECIMAL, timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, TS, D = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampNTZType(), T.DateType()
RATE = T.DecimalType(8, 2)
AMOUNT = T.DecimalType(10, 2)
TOTAL = T.DecimalType(20, 2)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, nullable) for name, dtype, nullable in fields])


# Store tables, with the nullability the store declares.
STORE_SCHEMAS: dict[str, T.StructType] = {
    "renters": _struct(("customer_id", L, False), ("name", S, True), ("phone_number", S, False)),
    "renter_emails": _struct(("customer_id", L, False), ("email", S, False)),
    "coupons": _struct(("coupon_id", L, False), ("customer_id", L, False), ("percent", I, False)),
    "movies": _struct(("movie_id", L, False), ("name", S, False), ("year", I, False), ("status", S, False)),
    "rental_rates": _struct(("rental_rate_id", L, False), ("movie_id", L, False), ("rate_date", TS, True),
                            ("daily_charge", RATE, False)),
    "staff": _struct(("employee_id", L, False), ("name", S, False), ("role", S, False), ("password", S, False)),
    "timesheets": _struct(("timesheet_id", L, False), ("employee_id", L, False), ("work_date", D, False),
                          ("shift", S, False)),
    "rentals": _struct(("rental_id", L, False), ("rental_rate_id", L, False), ("customer_id", L, False),
                       ("employee_id", L, False), ("date_issued", TS, False)),
    "payments": _struct(("rental_id", L, False), ("coupon_id", L, True), ("employee_id", L, False),
                        ("date_returned", TS, False), ("status", S, False)),
    "audit": _struct(("table_name", S, False), ("action_type", S, False), ("action_date", TS, True),
                     ("date_of_operation", TS, True), ("employee_id", L, False), ("customer_id", L, False),
                     ("movie_id", L, True)),
}

RENTAL_IMAGE = _struct(("rental_id", L, True), ("rental_rate_id", L, True), ("customer_id", L, True),
                       ("employee_id", L, True), ("date_issued", TS, True))
PAYMENT_IMAGE = _struct(("rental_id", L, True), ("coupon_id", L, True), ("employee_id", L, True),
                        ("date_returned", TS, True), ("status", S, True))

FEED_SCHEMAS: dict[str, T.StructType] = {
    "till_events": _struct(("seq", L, True), ("scanned_at", TS, True), ("received_at", TS, True), ("kind", S, True),
                           ("movie_id", L, True), ("rental_id", L, True), ("rental_rate_id", L, True),
                           ("customer_id", L, True), ("employee_id", L, True), ("coupon_id", L, True)),
    "row_changes": _struct(("seq", L, True), ("changed_at", TS, True), ("changed_by", L, True),
                           ("table_name", S, True), ("action", S, True),
                           ("old_rental", RENTAL_IMAGE, True), ("new_rental", RENTAL_IMAGE, True),
                           ("old_payment", PAYMENT_IMAGE, True), ("new_payment", PAYMENT_IMAGE, True)),
    "signups": _struct(("seq", L, True), ("submitted_at", TS, True), ("name", S, True), ("phone_number", S, True),
                       ("emails", T.ArrayType(S, True), True)),
    "till_takings": _struct(("takings_id", L, True), ("till_id", L, True), ("employee_id", L, True),
                            ("opened_at", TS, True), ("closed_at", TS, True), ("amount", AMOUNT, True)),
}

# The nine tables that hold the store's data (audit is written, not read).
STORE_TABLES = ["renters", "renter_emails", "coupons", "movies", "rental_rates", "staff", "timesheets",
                "rentals", "payments"]

# Row identity used in violation reports: the key columns, joined with '|'.
ROW_KEYS: dict[str, list[str]] = {
    "renters": ["customer_id"],
    "renter_emails": ["customer_id", "email"],
    "coupons": ["coupon_id"],
    "movies": ["movie_id"],
    "rental_rates": ["rental_rate_id"],
    "staff": ["employee_id"],
    "timesheets": ["timesheet_id"],
    "rentals": ["rental_id"],
    "payments": ["rental_id"],
}

# Columns besides the keys that no two rows may share, and the rule names reporting them.
UNIQUE_COLUMNS: list[tuple[str, str, str]] = [
    ("renters", "phone_number", "unique_phone"),
    ("staff", "password", "unique_password"),
]

# Maximum text widths in characters (VARCHAR(n) of the store's declarations).
TEXT_LIMITS: list[tuple[str, str, int, str]] = [
    ("renters", "name", 55, "name_length"),
    ("renters", "phone_number", 12, "phone_length"),
    ("movies", "name", 45, "title_length"),
    ("renter_emails", "email", 255, "email_length"),
    ("staff", "name", 255, "name_length"),
    ("staff", "password", 255, "password_length"),
]

# Allowed labels of the four enumerated columns, and the rule names reporting them.
LABELS: list[tuple[str, str, list[str], str]] = [
    ("movies", "status", ["in stock", "rented", "lost"], "status_label"),
    ("staff", "role", ["manager", "employee"], "role_label"),
    ("timesheets", "shift", ["1", "2"], "shift_label"),
    ("payments", "status", ["returned", "lost"], "payment_status_label"),
]

# The YEAR type holds 0 or 1901..2155.
YEAR_MIN, YEAR_MAX = 1901, 2155

# Declared foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("renter_emails", "customer_id", "renters", "customer_id"),
    ("coupons", "customer_id", "renters", "customer_id"),
    ("rentals", "customer_id", "renters", "customer_id"),
    ("rental_rates", "movie_id", "movies", "movie_id"),
    ("timesheets", "employee_id", "staff", "employee_id"),
    ("rentals", "employee_id", "staff", "employee_id"),
    ("payments", "rental_id", "rentals", "rental_id"),
    ("payments", "coupon_id", "coupons", "coupon_id"),
]

# Columns that may be NULL; every other store column is required.
NULLABLE = {("renters", "name"), ("rental_rates", "rate_date"), ("payments", "coupon_id")}

# Grants of the two store roles.  Managers may do anything; cashiers
# ("employee" role) may change these four tables and only read the rest.
CASHIER_WRITABLE_TABLES = ["customer", "email", "rental", "payment"]
CHANGE_ACTIONS = ["insert", "update", "delete"]

# Pricing constants: a lost copy costs four days of its rate.
LOSS_DAYS = 4
