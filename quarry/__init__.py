"""quarry: exploratory and product analytics as Spark DataFrame jobs.

Subpackages:

* ``sources``   -- declared table schemas, typed readers, CSV ingest with quarantine.
* ``functions`` -- column expressions (parsing, flags, bands, calendar, distributions).
* ``operators`` -- reusable ``DataFrame -> DataFrame`` building blocks: profiling,
  cleaning, joins, aggregates, distributed quantiles and ranks, statistical tests.
* ``plans``     -- the six analyses (ticket sales, A/B test, game catalogue, venues,
  readers, startup funding) composed from the operators.
* ``streaming`` -- incremental versions of the daily roll-ups, deduplication and upsert.
"""

__version__ = "0.1.0"
