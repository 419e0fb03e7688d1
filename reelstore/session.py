"""Spark session and shared-folder helpers.

Jobs that cut lineage or keep streaming state need a folder every executor
can reach.  On a cluster that folder is ``spark.checkpoint.dir``; it is read
from the session and never invented there.  Only a local session (tests, a
laptop) may get a fresh folder of its own when the setting is missing.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Shuffled data, as compressed, that one task of a large job takes.
TASK_BYTES = "8m"


def build_session(app: str = "reelstore", cpus: int | str = "*", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session tuned for these jobs: AQE with skew-join splitting, UTC clock, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cpus}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or (8 if cpus == "*" else int(cpus))))
        .config("spark.driver.memory", "16g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and staged tables.

    Reads ``spark.checkpoint.dir``.  A local session without the setting gets
    a new folder under the system temp directory; a cluster session without it
    is an error, because a machine-local folder would not survive a lost
    executor.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return value.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    value = tempfile.mkdtemp(prefix="reelstore-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, value)
    spark.sparkContext.setCheckpointDir(value)
    return value


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def output_folder(spark: SparkSession, root: str, out: str | None) -> str:
    """Where a job writes: ``out``, which must not be the folder it reads, or else a new folder under the shared one."""
    if out and os.path.abspath(out) == os.path.abspath(root):
        raise ValueError("the output folder must differ from the store folder the job reads")
    return out or scratch_path(spark, "store-output")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (survives executor loss) and drop its plan."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def small_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Within, shuffles are dealt out to up to ``tasks`` tasks, which adaptive execution joins to ``TASK_BYTES`` each.

    This holds for what runs within, not for a DataFrame that is only built there.
    """
    wanted = {"spark.sql.shuffle.partitions": str(tasks), "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES}
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def ship_with_tasks(module_name: str) -> None:
    """Send a module's functions to Python workers by value.

    Functions that run inside ``applyInPandas`` or streaming state updates are
    normally pickled by reference, which needs the package installed on every
    executor.  Pickling them by value lets a job run from a checkout of this
    package without ``--py-files``.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
