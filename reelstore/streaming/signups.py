"""Sign-up forms as they arrive: registration with the batch job's rules and ids.

New customer ids must follow on from the highest id so far, in ``seq`` order,
across micro-batches, and a phone taken by a form accepted in an earlier
micro-batch is taken for later ones.  Each micro-batch therefore runs the batch
registration (:func:`reelstore.plans.customers.register_forms`) in
``foreachBatch`` against the renters table plus every form accepted in earlier
batches, and writes its verdicts and addresses to ``batch_id=<n>`` folders.
A batch that is re-run after a failure overwrites its own folder and reads
only earlier batches, so no form is registered twice and no id is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstore.plans.customers import register_forms
from reelstore.session import cut_lineage
from reelstore.sources.store import Store
from reelstore.streaming.batches import earlier_batches


def start_registration(forms: DataFrame, store: Store, sink: str, checkpoint: str):
    """Writer registering a stream of sign-up forms; verdicts and addresses go under ``sink``."""
    spark = forms.sparkSession
    verdict_dir, email_dir = f"{sink}/verdicts", f"{sink}/emails"

    def register(batch: DataFrame, batch_id: int) -> None:
        earlier = earlier_batches(spark, verdict_dir, batch_id)
        renters = store.renters.select("customer_id", "phone_number")
        top = store.renters.agg(F.max("customer_id")).first()[0] or 0
        if earlier is not None:
            accepted = earlier.filter("accepted").select("customer_id", "phone_number")
            renters = renters.unionByName(accepted)
            top = max(top, accepted.agg(F.max("customer_id")).first()[0] or 0)
        verdicts, emails = register_forms(batch, renters, top)
        verdicts = cut_lineage(verdicts)
        verdicts.select("seq", "accepted", "reason", "customer_id", "emails_added", "name", "phone_number") \
            .write.mode("overwrite").parquet(f"{verdict_dir}/batch_id={batch_id}")
        emails.select("customer_id", "email").write.mode("overwrite").parquet(f"{email_dir}/batch_id={batch_id}")

    return forms.writeStream.foreachBatch(register).option("checkpointLocation", checkpoint)


def registrations(spark: SparkSession, sink: str) -> DataFrame:
    """All verdicts written so far."""
    return spark.read.parquet(f"{sink}/verdicts").select("seq", "accepted", "reason", "customer_id", "emails_added")
