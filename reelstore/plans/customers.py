"""Customer jobs: registering sign-up forms, phone lookup, purging, identity groups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstore.functions.text import kind_label
from reelstore.operators.graph import connected_components
from reelstore.operators.sequence import number_rows
from reelstore.plans.reports import ts_lit
from reelstore.plans.workflows import first_reason, flag
from reelstore.session import cut_lineage, output_folder
from reelstore.sources.store import Store, append_new, matching

# Declared widths the forms are checked against.
PHONE_WIDTH, NAME_WIDTH, EMAIL_WIDTH = 12, 55, 255


def judge_forms(forms: DataFrame, renters: DataFrame) -> DataFrame:
    """Verdicts for sign-up forms in ``seq`` order; a phone is taken by a renter or an earlier accepted form."""
    phones = flag(matching(renters, forms, "phone_number"), "phone_number", "registered")
    judged = (forms.join(phones, "phone_number", "left")
              .withColumn("static_reason", first_reason(
                  ("missing_phone", F.col("phone_number").isNull()),
                  ("phone_too_long", F.length("phone_number") > PHONE_WIDTH),
                  ("name_too_long", F.length("name") > NAME_WIDTH),
                  ("phone_taken", F.col("registered").isNotNull()))))
    first = (judged.filter(F.col("static_reason").isNull()).groupBy("phone_number")
             .agg(F.min("seq").alias("first_seq")))
    return (judged.join(first, "phone_number", "left")
            .withColumn("reason", F.coalesce("static_reason",
                                             F.when(F.col("seq") != F.col("first_seq"), F.lit("phone_taken"))))
            .withColumn("accepted", F.col("reason").isNull())
            .drop("registered", "static_reason", "first_seq"))


def form_emails(accepted: DataFrame) -> DataFrame:
    """``seq, email, pos``: the addresses an accepted form adds (trimmed, case-insensitive once, first spelling)."""
    items = (accepted.select("seq", F.posexplode("emails").alias("pos", "raw"))
             .filter(F.col("raw").isNotNull())
             .withColumn("email", F.trim("raw"))
             .filter(F.length("email") <= EMAIL_WIDTH))
    return (items.groupBy("seq", F.lower("email").alias("folded"))
            .agg(F.min(F.struct("pos", "email")).alias("first"))
            .select("seq", F.col("first.email").alias("email"), F.col("first.pos").alias("pos")))


def register_forms(forms: DataFrame, renters: DataFrame, first_id: int) -> tuple[DataFrame, DataFrame]:
    """Verdicts with new customer ids (``first_id + 1`` onward in ``seq`` order) and the addresses added."""
    judged = cut_lineage(judge_forms(forms, renters))
    accepted = judged.filter("accepted")
    ids = number_rows(accepted.select("seq"), ["seq"], first_id, "customer_id")
    emails = form_emails(accepted)
    counts = emails.groupBy("seq").agg(F.count(F.lit(1)).cast("int").alias("emails_added"))
    verdicts = (judged.join(ids, "seq", "left").join(counts, "seq", "left")
                .withColumn("emails_added", F.when(F.col("accepted"), F.coalesce("emails_added", F.lit(0)))
                            .otherwise(F.lit(0)).cast("int")))
    return verdicts, emails.join(ids, "seq")


def register_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Register the sign-up forms as renters with their addresses; refuse missing, long or taken phones."""
    out = output_folder(spark, root, out)
    store = Store(spark, root)
    top = store.renters.agg(F.max("customer_id")).first()[0] or 0
    verdicts, emails = register_forms(store.signups, store.renters, top)
    verdicts = cut_lineage(verdicts)
    ok = verdicts.filter("accepted")
    append_new(ok.select("customer_id", "name", "phone_number"), f"{out}/renters", ["customer_id"])
    append_new(emails.select("customer_id", "email"), f"{out}/renter_emails", ["customer_id", "email"])
    verdicts.filter(~F.col("accepted")).select("seq", "submitted_at", "name", "phone_number", "emails", "reason") \
        .write.mode("overwrite").parquet(f"{out}/quarantine/register_customers")
    return verdicts.select("seq", "accepted", "reason", "customer_id", "emails_added")


def find_customers(spark: SparkSession, root: str) -> DataFrame:
    """Each sign-up's phone looked up among renters (trimmed, exact text); first-timers flagged."""
    store = Store(spark, root)
    probes = store.signups.select("seq", F.trim("phone_number").alias("phone"))
    renters = store.renters.select("customer_id", F.trim("phone_number").alias("phone"))
    known = (matching(renters, probes, "phone")
             .groupBy("phone").agg(F.min("customer_id").alias("customer_id")))
    return (probes.join(known, "phone", "left")
            .select("seq", "customer_id", F.col("customer_id").isNull().alias("is_new")))


def lookup_customers_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The renter of each checkout scan, looked up by the customer id given at the till."""
    store = Store(spark, root)
    scans = store.till_once.filter(kind_label("kind") == "checkout").select("seq", "customer_id")
    renters = matching(store.renters, scans, "customer_id").select("*", F.lit(True).alias("known"))
    return (scans.join(renters, "customer_id", "left")
            .select("seq", "customer_id", F.coalesce("known", F.lit(False)).alias("is_known"), "name", "phone_number"))


def delete_customers_cascade(spark: SparkSession, root: str, since="2022-01-01", out: str | None = None) -> DataFrame:
    """Purge renters idle since ``since`` with their emails and coupons, unless a rental or spent coupon blocks it."""
    out = output_folder(spark, root, out)
    store = Store(spark, root)
    recent = store.rentals.filter(F.col("date_issued") >= ts_lit(dt.date.fromisoformat(str(since))))
    candidates = store.renters.select("customer_id").join(recent.select("customer_id").distinct(), "customer_id", "left_anti")
    renting = flag(store.rentals, "customer_id", "has_rental")
    spent = (store.coupons.select("coupon_id", "customer_id")
             .join(store.payments.select("coupon_id").filter(F.col("coupon_id").isNotNull()), "coupon_id", "left_semi")
             .select("customer_id").distinct().withColumn("coupon_spent", F.lit(True)))
    emails = store.renter_emails.groupBy("customer_id").agg(F.count(F.lit(1)).alias("emails"))
    coupons = store.coupons.groupBy("customer_id").agg(F.count(F.lit(1)).alias("coupons"))
    verdicts = (candidates.join(renting, "customer_id", "left").join(spent, "customer_id", "left")
                .join(emails, "customer_id", "left").join(coupons, "customer_id", "left")
                .withColumn("reason", first_reason(("has_rental", F.col("has_rental")),
                                                   ("coupon_spent", F.col("coupon_spent"))))
                .withColumn("deleted", F.col("reason").isNull()))
    result = verdicts.select(
        "customer_id", "deleted", "reason",
        F.when(F.col("deleted"), F.coalesce("emails", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("emails_removed"),
        F.when(F.col("deleted"), F.coalesce("coupons", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
        .alias("coupons_removed"))
    result = cut_lineage(result)
    gone = result.filter("deleted").select("customer_id")
    store.renters.join(gone, "customer_id", "left_anti").write.mode("overwrite").parquet(f"{out}/renters")
    store.renter_emails.join(gone, "customer_id", "left_anti").write.mode("overwrite") \
        .parquet(f"{out}/renter_emails")
    store.coupons.join(gone, "customer_id", "left_anti").write.mode("overwrite").parquet(f"{out}/coupons")
    return result


def renter_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Renter records linked through shared phone digits or email addresses, transitively.

    Each shared value links its holders to the value's smallest holder (a star,
    not all pairs), then connected components close the links transitively.
    """
    store = Store(spark, root)
    renters = store.renters.select("customer_id", "phone_number")
    by_phone = (renters.select("customer_id", F.regexp_replace("phone_number", "[^0-9]", "").alias("value"))
                .filter(F.length("value") > 0))
    by_email = (store.renter_emails.join(renters.select("customer_id"), "customer_id", "left_semi")
                .select("customer_id", F.lower(F.trim("email")).alias("value")).filter(F.col("value").isNotNull()))
    holders = (by_phone.withColumn("kind", F.lit("phone"))
               .unionByName(by_email.withColumn("kind", F.lit("email"))).distinct())
    hub = holders.groupBy("kind", "value").agg(F.min("customer_id").alias("hub"))
    star = holders.join(hub, ["kind", "value"]).select(F.col("customer_id").alias("src"), F.col("hub").alias("dst"))
    edges = star.unionByName(renters.select(F.col("customer_id").alias("src"), F.col("customer_id").alias("dst")))
    groups = connected_components(edges).select(F.col("node").alias("customer_id"), F.col("component").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return renters.select("customer_id").join(groups, "customer_id").join(sizes, "group_id") \
        .select("customer_id", "group_id", "group_size")


def merge_duplicate_renters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge renter records that are probably one person into the one with the smallest id.

    Rentals, coupons and addresses follow to the survivor, which keeps its name and
    phone; an address it would have twice, whatever its case, is kept once.  Writes
    ``renters``, ``rentals``, ``coupons`` and ``renter_emails`` to ``out``.
    """
    out = output_folder(spark, root, out)
    store = Store(spark, root)
    groups = cut_lineage(renter_identity_groups(spark, root).filter("group_size > 1").distinct())
    # Few records are merged, so the tables are joined with those alone and keep their own layout.
    moved = groups.filter("customer_id <> group_id").select("customer_id", F.col("group_id").alias("survivor"))
    members = groups.select("group_id").distinct().withColumnRenamed("group_id", "customer_id")

    def carried(table: DataFrame) -> DataFrame:
        return (table.join(moved, "customer_id", "left").withColumn("customer_id", F.coalesce("survivor", "customer_id"))
                .select(table.columns))

    def held(table: DataFrame, name: str, *key: Column) -> DataFrame:
        return matching(table, members, "customer_id").select("customer_id", *key).distinct().groupBy("customer_id").agg(F.count("*").alias(name))

    folded_email = F.lower(F.trim("email"))
    rentals, coupons = carried(store.rentals), carried(store.coupons)
    everyones = carried(store.renter_emails)
    theirs = (matching(everyones, members, "customer_id").groupBy("customer_id", folded_email.alias("folded"))
              .agg(F.min("email").alias("email")).select("customer_id", "email"))
    emails = everyones.join(members, "customer_id", "left_anti").unionByName(theirs)
    for name, table in (("renters", store.renters.join(moved, "customer_id", "left_anti")), ("rentals", rentals),
                        ("coupons", coupons), ("renter_emails", emails)):
        table.write.mode("overwrite").parquet(f"{out}/{name}")
    sizes = moved.groupBy(F.col("survivor").alias("customer_id")).agg(F.count("*").alias("merged"))
    return (sizes.join(held(rentals, "rentals", *(F.col(c) for c in rentals.columns if c != "customer_id")), "customer_id", "left")
            .join(held(coupons, "coupons", F.col("coupon_id"), F.col("percent")), "customer_id", "left")
            .join(held(theirs.filter("email IS NOT NULL"), "emails", folded_email), "customer_id", "left")
            .na.fill(0, ["rentals", "coupons", "emails"]).select("customer_id", "merged", "rentals", "coupons", "emails"))
