"""Reading the store: one Parquet dataset per table under a root folder.

Tables are read with their declared schema (no inference), so column pruning
and filter pushdown reach the Parquet scan.  ``Store`` also exposes the
de-duplicated views most jobs start from:

* ``rentals_once``  -- rows equal in ``rental_id`` are exact copies, so one row
  per ``rental_id`` is the distinct table; it comes out hash-partitioned on
  ``rental_id``, which the joins on that key reuse without a second shuffle.
* ``payments_once`` -- exact repeats removed.  The rows are first clustered on
  ``rental_id`` so the same partitioning serves the distinct and the join to
  the rental.

Both are dealt out to ``fact_tasks`` tasks, whose number follows the length of the
tables, so that the memory of one task does not.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstore.schema import FEED_SCHEMAS, STORE_SCHEMAS
from reelstore.session import cut_lineage, small_tasks

# Rentals that one task holds, with their payments.
ROWS_PER_TASK = 250_000


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system (local, HDFS, object store) it names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of a table under ``root``: ``name.parquet`` (file or folder), else the folder ``name``."""
    candidate = f"{root.rstrip('/')}/{name}.parquet"
    return candidate if path_exists(spark, candidate) else f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one store table or feed with its declared column types."""
    schema = STORE_SCHEMAS.get(name) or FEED_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        # Parquet files always read as nullable; declare the same so the
        # reader accepts them, and let the integrity jobs enforce NOT NULL.
        reader = reader.schema(schema.fromJson({
            "type": "struct",
            "fields": [dict(f.jsonValue(), nullable=True) for f in schema.fields],
        }))
    return reader.parquet(table_path(spark, root, name))


class Store:
    """Lazy handle on the tables of one store folder, of which ``tables`` may replace some."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.tables = tables or {}

    def changed(self, **tables: DataFrame) -> Store:
        """This store with the given tables in place of its own; nothing is written."""
        return Store(self.spark, self.root, self.tables | tables)

    def table(self, name: str) -> DataFrame:
        return self.tables[name] if name in self.tables else read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in STORE_SCHEMAS or name in FEED_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    @cached_property
    def fact_tasks(self) -> int:
        """Number of tasks for work on all rentals or payments; the rows are counted from the files' footers."""
        rows = read_table(self.spark, self.root, "rentals").count()
        return max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), rows // ROWS_PER_TASK + 1)

    @cached_property
    def rentals_once(self) -> DataFrame:
        return self.table("rentals").repartition(self.fact_tasks, "rental_id").dropDuplicates(["rental_id"])

    def rentals_of(self, payments: DataFrame) -> DataFrame:
        """The distinct rentals that ``payments`` name, for questions about a small part of the payments."""
        return matching(self.table("rentals"), payments, "rental_id").dropDuplicates(["rental_id"])

    @cached_property
    def payments_once(self) -> DataFrame:
        return self.table("payments").repartition(self.fact_tasks, "rental_id").dropDuplicates()

    @cached_property
    def till_once(self) -> DataFrame:
        """Till scans with resent copies removed (rows equal in ``seq`` are copies)."""
        return self.table("till_events").dropDuplicates(["seq"])


def in_small_tasks(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``job(spark, root, ...)`` in as many tasks as the store's tables need, so that the memory of one does not grow with them.

    The number of tasks of a join or grouping is a setting of the session.  It is raised
    while the job runs, so its result is materialised before the setting is put back.
    """
    @wraps(job)
    def run(spark: SparkSession, root: str, *args, **kwargs) -> DataFrame:
        with small_tasks(spark, Store(spark, root).fact_tasks):
            return cut_lineage(job(spark, root, *args, **kwargs))

    return run


def matching(table: DataFrame, probes: DataFrame, key: str) -> DataFrame:
    """Rows of a large ``table`` whose ``key`` occurs among ``probes``.

    A feed of a few days looks up a handful of keys in fact tables that hold
    years.  Written as ``table LEFT SEMI JOIN distinct probe keys``, the small
    key set is the build side, so the planner can broadcast it (when its size
    estimate is under the broadcast threshold) and the fact table is scanned
    once without being shuffled; only the matching rows move on.

    Rentals and payments stream past a hash table of the keys: sorting them for a
    merge join would take memory with the years they hold, not with the feed.
    """
    keys = probes.select(key).filter(F.col(key).isNotNull()).distinct()
    if key == "rental_id":
        keys = keys.hint("shuffle_hash")
    return table.join(keys, key, "left_semi")


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, how: str = "left") -> DataFrame:
    """``rows`` with the columns of ``lookup``, which has one row per ``key``, however many rows share a key.

    Adaptive execution deals the rows of a hot key out to several tasks, but only if both
    sides are shuffled for this join alone.  A lookup that was just grouped by the key would
    lend the join its partitioning instead, and one task would get the whole key.  Joining on
    the key's text gives the sides a shuffle of their own.
    """
    others = [c for c in lookup.columns if c != key]
    keyed = lookup.select(F.col(key).cast("string").alias("_key"), *others)
    return rows.withColumn("_key", F.col(key).cast("string")).join(keyed, "_key", how).drop("_key")


def append_new(df: DataFrame, target: str, keys: list[str]) -> None:
    """Append the rows of ``df`` whose ``keys`` are not yet in the Parquet dataset ``target``.

    A job re-run after a failure (or twice by mistake) then adds nothing twice:
    its rows carry the same keys as in the first run.
    """
    spark = df.sparkSession
    if path_exists(spark, target):
        present = spark.read.parquet(target).select(*keys)
        # Materialise the new rows before writing into the folder they were compared with.
        df = df.join(present, keys, "left_anti").checkpoint(eager=True)
    df.write.mode("append").parquet(target)
