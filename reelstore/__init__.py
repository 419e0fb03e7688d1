"""reelstore: film-rental store analytics on Apache Spark.

The store keeps physical copies of films, a daily rate per copy, rentals and
their returns, coupons and staff rosters, plus three raw feeds (till scans,
a database change feed and sign-up forms).  Every job in this package is a
set-based Spark DataFrame or Structured Streaming job over those tables:

* ``sources``   -- typed readers and writers for the store tables and feeds
* ``functions`` -- column expressions shared by the jobs (bills, collated
                   title keys, calendar buckets, label normalisation)
* ``operators`` -- reusable DataFrame -> DataFrame building blocks (pricing,
                   integrity rules, the till replay, audit, graph components)
* ``plans``     -- the named jobs and reports, each ``(spark, root, ...)``
* ``streaming`` -- incremental versions of the replay, billing and audit jobs
"""

__all__ = ["session", "schema"]
