"""Streams whose micro-batches run a batch job against what earlier ones left.

A decision about one row may depend on rows with other keys, which Spark's keyed
state cannot see.  Such a stream writes one folder ``batch_id=<n>`` per micro-batch
and looks up what it needs of the earlier folders; the stream's checkpoint holds the
place in the feed.  A micro-batch that is run again after a failure reads only
earlier folders and replaces its own, so nothing is lost or applied twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelstore.schema import FEED_SCHEMAS
from reelstore.session import cut_lineage, small_tasks


def feed_stream(spark: SparkSession, landing: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A feed landing folder as a stream, read with the feed's declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Run a stream over what has arrived so far."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def earlier_batches(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """Rows written by micro-batches before ``batch_id``; None if there are none yet."""
    try:
        return spark.read.parquet(folder).filter(F.col("batch_id") < batch_id)
    except AnalysisException:
        return None


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def start_batches(feed: DataFrame, folder: str, checkpoint: str,
                  apply: Callable[[DataFrame, DataFrame | None, int], None],
                  tasks: int | None = None) -> DataStreamWriter:
    """Writer calling ``apply(new, earlier, batch_id)`` for each micro-batch.

    ``new`` holds its rows once each, without those of earlier micro-batches: rows
    arrive in ``seq`` order, so a resent row is never above the highest ``seq`` in
    ``folder``.  ``apply`` must write that ``seq`` there for every row or for the last.
    It may look rows up in long tables, whose joins are dealt out to up to ``tasks`` tasks.
    """
    spark = feed.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        earlier = earlier_batches(spark, folder, batch_id)
        last = earlier.agg(F.max("seq")).first()[0] if earlier is not None else None
        new = batch if last is None else batch.filter(F.col("seq") > last)
        if tasks is None:
            apply(cut_lineage(new.dropDuplicates(["seq"])), earlier, batch_id)
            return
        # A stream has a session of its own, with its own settings; the tables looked up belong to the other.
        with small_tasks(spark, tasks), small_tasks(batch.sparkSession, tasks):
            apply(cut_lineage(new.dropDuplicates(["seq"])), earlier, batch_id)

    return feed.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
