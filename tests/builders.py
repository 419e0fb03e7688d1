"""Writing small hand-built stores for tests."""

from __future__ import annotations

from reelstore.schema import FEED_SCHEMAS, STORE_SCHEMAS


def write_store(spark, root, **tables):
    """Write each given table (list of tuples) with its declared schema; missing tables are written empty."""
    for name, schema in {**STORE_SCHEMAS, **FEED_SCHEMAS}.items():
        rows = tables.get(name, [])
        relaxed = schema.fromJson({"type": "struct",
                                   "fields": [dict(f.jsonValue(), nullable=True) for f in schema.fields]})
        spark.createDataFrame(rows, relaxed).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
