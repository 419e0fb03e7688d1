"""Applying the store database's change feed to the rentals and payments tables.

Each ``Rental`` or ``Payment`` change is applied in ``seq`` order against the
table as it stands: an insert of a present key, an update or delete of a
missing key, an update onto another present key, or a new image without a key is
refused.  Deleting a rental also deletes the payments of its rental id (the
declared cascade).

The changes are range-partitioned on ``seq`` into chunks of about
``CHUNK_CHANGES``, and all chunks are merged at once, each from the state in which
the earlier ones left its keys.  That state is found by iteration: the first chunk
is right after one round and every further round makes at least one more right.
An image rarely depends on the one before it, so few rounds are needed, and a feed
of one chunk takes one.

The merge yields, per change, whether it applied and the rental as it stood just
before it (needed by the audit of payment changes), and, per touched key, its
final image.  Only stored rows of keys the feed touches are read past the scan
(a semi join on the feed's keys).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstore.functions.text import lower_label
from reelstore.session import cut_lineage, ship_with_tasks
from reelstore.sources.store import matching

ship_with_tasks(__name__)

RENTAL_FIELDS = ["rental_rate_id", "customer_id", "employee_id", "date_issued"]
PAYMENT_FIELDS = ["coupon_id", "employee_id", "date_returned", "status"]
IMAGE_FIELDS = [*RENTAL_FIELDS, "coupon_id", "date_returned", "status"]

# One schema for everything the merge emits: ``out`` is verdict, rental or payment.
MERGE_SCHEMA = ("out string, seq long, tbl string, action string, applied boolean, reason string, "
                "key long, present boolean, rental_rate_id long, customer_id long, employee_id long, "
                "date_issued timestamp_ntz, coupon_id long, date_returned timestamp_ntz, status string")
CHUNKED_SCHEMA = MERGE_SCHEMA + ", chunk int"
MERGE_COLUMNS = [c.split()[0] for c in MERGE_SCHEMA.split(", ")]
_COLUMNS = [c.split()[0] for c in CHUNKED_SCHEMA.split(", ")]

CHUNK_CHANGES = 250_000


def nullable_ints(col: pd.Series) -> pd.Series:
    """Integers with gaps as Python objects, which Arrow turns into a nullable bigint column."""
    return col.astype(object).where(col.notna(), None).map(lambda v: None if v is None else int(v))


def nullable_text(col: pd.Series) -> pd.Series:
    """Text with gaps as Python objects (an all-missing column would otherwise be float)."""
    return col.astype(object).where(col.notna(), None)


def _v(x):
    if x is None:
        return None
    try:
        return None if pd.isna(x) else x
    except (TypeError, ValueError):
        return x


class ChangeMerge:
    """The rentals and payments that one chunk's changes name, and the rule that applies one change."""

    def __init__(self):
        self.rentals: dict = {}
        self.payments: dict = {}
        self.touched_r: set = set()
        self.touched_p: set = set()

    def base(self, r) -> None:
        if r.row == "base_rental":
            self.rentals[int(r.new_key)] = tuple(_v(getattr(r, f"r_{f}")) for f in RENTAL_FIELDS)
        else:
            image = tuple(_v(getattr(r, f"p_{f}")) for f in PAYMENT_FIELDS)
            self.payments[int(r.new_key)] = image if any(v is not None for v in image) else None

    def apply(self, r) -> dict:
        old, new = _v(r.old_key), _v(r.new_key)
        table = self.rentals if r.tbl == "rental" else self.payments
        touched = self.touched_r if r.tbl == "rental" else self.touched_p
        image = (tuple(_v(getattr(r, f"r_{f}")) for f in RENTAL_FIELDS) if r.tbl == "rental"
                 else tuple(_v(getattr(r, f"p_{f}")) for f in PAYMENT_FIELDS))
        look = new if r.action == "update" else old
        as_of = self.rentals.get(int(look)) if r.tbl == "payment" and look is not None else None
        reason = None
        if r.action == "insert":
            if new is None:
                reason = "no_key"
            elif new in table:
                reason = "key_exists"
            else:
                table[new] = image
                touched.add(new)
        elif r.action == "update":
            if old is None or old not in table:
                reason = "no_such_row"
            elif new is None:
                reason = "no_key"
            elif new != old and new in table:
                reason = "key_exists"
            else:
                del table[old]
                table[new] = image
                touched.update((old, new))
        elif r.action == "delete":
            if old is None or old not in table:
                reason = "no_such_row"
            else:
                del table[old]
                touched.add(old)
                if r.tbl == "rental" and old in self.payments:
                    del self.payments[old]
                    self.touched_p.add(old)
        rate, cust = (as_of[0], as_of[1]) if as_of else (None, None)
        return dict(out="verdict", seq=r.seq, tbl=r.tbl, action=r.action, applied=reason is None,
                    reason=reason, key=look, rental_rate_id=rate, customer_id=cust)

    def finish(self) -> list[dict]:
        """Final images of every key an applied change touched."""
        out = []
        for key in self.touched_r:
            row = dict(out="rental", key=key, present=key in self.rentals)
            if self.rentals.get(key):
                row.update(zip(RENTAL_FIELDS, self.rentals[key]))
            out.append(row)
        for key in self.touched_p:
            row = dict(out="payment", key=key, present=key in self.payments)
            if self.payments.get(key):
                row.update(zip(PAYMENT_FIELDS, self.payments[key]))
            out.append(row)
        return out


def merge_frame(out: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame(out, columns=_COLUMNS)
    for c in ("seq", "key", "rental_rate_id", "customer_id", "employee_id", "coupon_id"):
        frame[c] = nullable_ints(frame[c])
    for c in ("out", "tbl", "action", "reason", "status"):
        frame[c] = nullable_text(frame[c])
    frame["present"] = frame["present"].astype(object).where(frame["present"].notna(), None)
    frame["chunk"] = frame["chunk"].fillna(0).astype("int32")
    for c in ("date_issued", "date_returned"):
        frame[c] = pd.to_datetime(frame[c])
    return frame


def _merge_partition(batches):
    """Rows sorted by chunk, stored rows first, then ``seq``, streamed batch by batch."""
    merge, current = None, None
    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            if r.chunk != current:
                if merge:
                    out.extend(dict(row, chunk=current) for row in merge.finish())
                merge, current = ChangeMerge(), r.chunk
            if r.row == "change":
                out.append(dict(merge.apply(r), chunk=r.chunk))
            else:
                merge.base(r)
        yield merge_frame(out)
    if merge:
        yield merge_frame([dict(row, chunk=current) for row in merge.finish()])


def table_changes(row_changes: DataFrame) -> DataFrame:
    """Rental and payment changes with the table and action normalised and both keys pulled out."""
    tbl = lower_label("table_name")
    ch = row_changes.filter(tbl.isin("rental", "payment")).withColumn("tbl", tbl)
    is_r = F.col("tbl") == "rental"
    return ch.select(
        "seq", "tbl", lower_label("action").alias("action"), "changed_at", "table_name",
        F.when(is_r, F.col("old_rental.rental_id")).otherwise(F.col("old_payment.rental_id")).alias("old_key"),
        F.when(is_r, F.col("new_rental.rental_id")).otherwise(F.col("new_payment.rental_id")).alias("new_key"),
        "old_rental", "new_rental", "old_payment", "new_payment")


def _base_rows(rentals: DataFrame, payments: DataFrame, keys: DataFrame) -> DataFrame:
    """The stored rows of the keys a change feed touches, in the merge's row layout."""
    none = {"long": F.lit(None).cast("long"), "string": F.lit(None).cast("string"),
            "ts": F.lit(None).cast("timestamp_ntz")}
    types = {"rental_rate_id": "long", "customer_id": "long", "employee_id": "long", "date_issued": "ts",
             "coupon_id": "long", "date_returned": "ts", "status": "string"}
    base_r = (matching(rentals, keys, "rental_id").dropDuplicates(["rental_id"])
              .select(F.lit("base_rental").alias("row"), none["long"].alias("seq"), none["string"].alias("tbl"),
                      none["string"].alias("action"), none["long"].alias("old_key"), F.col("rental_id").alias("new_key"),
                      *[F.col(f).alias(f"r_{f}") for f in RENTAL_FIELDS],
                      *[none[types[f]].alias(f"p_{f}") for f in PAYMENT_FIELDS]))
    base_p = (matching(payments.select("rental_id"), keys, "rental_id").distinct()
              .select(F.lit("base_payment").alias("row"), none["long"].alias("seq"), none["string"].alias("tbl"),
                      none["string"].alias("action"), none["long"].alias("old_key"), F.col("rental_id").alias("new_key"),
                      *[none[types[f]].alias(f"r_{f}") for f in RENTAL_FIELDS],
                      *[none[types[f]].alias(f"p_{f}") for f in PAYMENT_FIELDS]))
    return base_r.unionByName(base_p)


def merge_changes(changes: DataFrame, rentals: DataFrame, payments: DataFrame,
                  chunk_changes: int = CHUNK_CHANGES) -> DataFrame:
    """Run the ordered merge of ``table_changes`` output against the stored rentals and payments.

    ``changes`` and both tables may hold exact repeats.
    """
    is_r = F.col("tbl") == "rental"
    img = F.when(F.col("action") == "delete", F.col("old_rental")).otherwise(F.col("new_rental"))
    pimg = F.when(F.col("action") == "delete", F.col("old_payment")).otherwise(F.col("new_payment"))
    rows = cut_lineage(changes.dropDuplicates(["seq"]).select(
        F.lit("change").alias("row"), "seq", "tbl", "action", "old_key", "new_key",
        *[F.when(is_r, img.getField(f)).alias(f"r_{f}") for f in RENTAL_FIELDS],
        *[F.when(~is_r, pimg.getField(f)).alias(f"p_{f}") for f in PAYMENT_FIELDS]))
    chunks = rows.count() // chunk_changes + 1
    chunked = cut_lineage(rows.repartitionByRange(chunks, "seq").withColumn("chunk", F.spark_partition_id()))
    chunk_keys = (chunked.select("chunk", F.explode(F.array("old_key", "new_key")).alias("new_key"))
                  .filter(F.col("new_key").isNotNull()).distinct())
    base = cut_lineage(_base_rows(rentals, payments, chunk_keys.select(F.col("new_key").alias("rental_id"))))
    table_of = F.when(F.col("row") == "base_rental", F.lit("rental")).otherwise(F.lit("payment"))
    left, merged = None, None
    for _ in range(chunks):
        start = base.join(chunk_keys, "new_key")
        if left is not None:
            # For each chunk and key, the newest state an earlier chunk left, if any.
            latest = left.select(F.col("out").alias("table"), F.col("key").alias("new_key"),
                                 F.struct(F.col("chunk").alias("from_chunk"), "present", *IMAGE_FIELDS).alias("s"))
            carried = (chunk_keys.join(latest, "new_key").filter(F.col("s.from_chunk") < F.col("chunk"))
                       .groupBy("chunk", "table", "new_key").agg(F.max("s").alias("s")))
            is_rental = F.col("table") == "rental"
            start = (start.withColumn("table", table_of).join(carried, ["chunk", "table", "new_key"], "left_anti").drop("table")
                     .unionByName(carried.filter("s.present").select(
                         F.when(is_rental, F.lit("base_rental")).otherwise(F.lit("base_payment")).alias("row"), "new_key", "chunk",
                         *[F.when(is_rental, F.col(f"s.{f}")).alias(f"r_{f}") for f in RENTAL_FIELDS],
                         *[F.when(~is_rental, F.col(f"s.{f}")).alias(f"p_{f}") for f in PAYMENT_FIELDS]), allowMissingColumns=True))
        merged = cut_lineage(chunked.unionByName(start.select(*chunked.columns)).withColumn("is_change", F.col("row") == "change")
                             .repartition(chunks, "chunk").sortWithinPartitions("chunk", "is_change", "seq")
                             .drop("is_change").mapInPandas(_merge_partition, CHUNKED_SCHEMA))
        new = merged.filter(F.col("out") != "verdict")
        if left is not None and new.exceptAll(left).isEmpty() and left.exceptAll(new).isEmpty():
            break
        left = new
    finals = (merged.filter(F.col("out") != "verdict").groupBy("out", "key")
              .agg(F.max(F.struct("chunk", *MERGE_COLUMNS)).alias("f")).select("f.*"))
    return merged.filter(F.col("out") == "verdict").select(*MERGE_COLUMNS).unionByName(finals.select(*MERGE_COLUMNS))
