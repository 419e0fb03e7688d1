"""Whole versions of a store, published in one step.

A version is a folder with every table.  It becomes the current one when its line
is added to the list ``published``, a single small file, after all its tables are
complete.  A job that stops half-way leaves a folder that nobody reads, and the
version before it stays current.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstore.sources.store import path_exists


def current_version(spark: SparkSession, folder: str) -> str | None:
    """Folder of the version published last under ``folder``, to be read as a store; None before the first."""
    if not path_exists(spark, f"{folder}/published"):
        return None
    return spark.read.parquet(f"{folder}/published").agg(F.max_by("path", "number")).first()[0]


def publish_version(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> str:
    """Write ``tables`` as the next version under ``folder`` and make it the current one; returns its folder.

    One job at a time may publish to a folder.
    """
    path = f"{folder}/version-{uuid.uuid4().hex[:12]}"
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}")
    last = None
    if path_exists(spark, f"{folder}/published"):
        last = spark.read.parquet(f"{folder}/published").agg(F.max("number")).first()[0]
    line = spark.createDataFrame([((last or 0) + 1, path)], "number long, path string")
    line.coalesce(1).write.mode("append").parquet(f"{folder}/published")
    return path
