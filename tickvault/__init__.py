"""tickvault: exchange market-data analytics on Apache Spark.

The package turns captured order-book and ticker responses into exact-decimal
tables, applies named data-quality rules, and computes per-side notional,
size-weighted quoted price (VWAP), whale-level counts and buy intent by day and
by 30-second window, plus the trend queries a dashboard needs.

Layout:

* ``functions`` -- column expressions: decimal arithmetic, quality rules, JSON decoding.
* ``sources``   -- declared schemas, table readers and writers, working folders.
* ``operators`` -- ``DataFrame -> DataFrame`` transformations shared by batch and streaming.
* ``plans``     -- batch jobs that read tables from a folder and compose the operators.
* ``streaming`` -- Structured Streaming jobs with checkpointed, idempotent sinks.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
