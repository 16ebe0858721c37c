"""tickforge: price ticks and OHLC bars on Apache Spark.

The package turns raw price feeds and tick archives into a deduplicated tick
store and keeps New York daily, weekly and monthly open/high/low/close bars
current.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so the same code serves batch jobs and Structured
Streaming micro-batches.

Layout:

* ``functions``  column expressions: wall clocks, periods, price rounding, JSON fields
* ``operators``  relational building blocks: bars, merges, ranges, messages, checks
* ``sources``    table reading and writing: tick and bar stores, archives, JDBC, exports
* ``plans``      whole jobs composed from operators (refresh, sync, bootstrap, reports)
* ``streaming``  the live ingest with ``foreachBatch``
"""

__version__ = "0.1.0"
