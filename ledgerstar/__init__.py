"""ledgerstar: turn raw ERP extracts into an analysis-ready warehouse on Spark.

The package is a library of ``DataFrame -> DataFrame`` operators and the jobs
composed from them:

* ``functions``  column expressions (blank handling, parsing, codes)
* ``operators``  reusable relational steps (keep-first, gapless ids, joins,
  dimensions, merges, graph walks)
* ``sources``    reading extract tables, CSV round trips, zone snapshots
* ``plans``      the staging, star-schema, loading, profiling, discovery and
  catalog jobs
* ``streaming``  Structured Streaming versions of the line staging jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
