"""Raw rows and staff purges on small stores.  All names, phones and passwords are made up for the test."""

from __future__ import annotations

import datetime as dt

from builders import write_store
from reelstore.plans import loading, staff


def test_raw_rows_are_converted_or_refused(spark, tmp_path):
    store = write_store(spark, str(tmp_path / "store"),
        renters=[(1, "Ida", "0048220"), (2, "Bo", "48220"), (3, None, "1234567890123"), (4, "Eve", "12-34"),
                    (5, "Li", "000")],
        movies=[(1, "Dune Sea", 1999, "lost"), (1, "Dune Sea", 1999, "lost")],
        timesheets=[(1, 1, dt.date(2023, 1, 2), "02"), (2, 1, dt.date(2023, 1, 3), "3"), (3, 1, dt.date(2023, 1, 4), "late")])
    out = str(tmp_path / "out")
    got = {(r.table_name, r.row_id): (r.reason, r.value) for r in loading.load_raw_rows(spark, store, out=out).collect()}
    assert got == {("renters", 1): (None, "48220"), ("renters", 2): ("taken", None), ("renters", 3): ("too_long", None),
                   ("renters", 5): (None, "0"), ("movies", 1): (None, "in stock"),
                   ("timesheets", 1): (None, "2"), ("timesheets", 2): ("no_label", None)}
    assert {r.phone_number for r in spark.read.parquet(f"{out}/renters").collect()} == {"48220", "0"}
    assert [r.reason for r in spark.read.parquet(f"{out}/quarantine/timesheets").collect()] == ["no_label"]


def test_no_timesheet_names_a_deleted_employee(spark, odd, tmp_path):
    out = str(tmp_path / "out")
    gone = staff.delete_unused_staff(spark, odd, out=out).filter("deleted").select("employee_id")
    for table in ("staff", "timesheets"):
        assert spark.read.parquet(f"{out}/{table}").join(gone, "employee_id", "left_semi").isEmpty()
