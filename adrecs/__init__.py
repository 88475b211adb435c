"""Advertising recommendation analytics on Spark.

From ad impression/click logs and product-page-view logs the library keeps
the rows of active advertisers, ranks each advertiser's products per day by
click-through rate (TopCTR) and by page views (TopProduct), upserts those
rankings into two date-partitioned stored tables, and answers recommendation,
statistics, history and audit questions over them for all advertisers at once.

Every operation is a DataFrame transformation; Spark plans and distributes
the work.  Sub-packages:

* ``functions`` -- column expressions (day parsing, click-through rate).
* ``sources``   -- readers and writers for logs, stored tables, CSV, JDBC.
* ``operators`` -- filters, counts, rankings, upserts, reports and audits.
* ``plans``     -- the end-to-end jobs (daily refresh, backfill, replay).
* ``streaming`` -- Structured Streaming forms of the filter, counts and rankings.
* ``jobs``      -- one runnable job per question over a folder of tables, also
  reachable as ``python -m adrecs JOB TABLES_DIR``.
* ``parallel``  -- submitting independent Spark jobs of one application together.
"""

__all__ = ["schemas"]
