"""ordermart: retail order analytics on Spark.

Raw exports of a chain of sandwich-and-coffee shops (customers, stores,
products, supplies, orders and order items) are staged into typed views,
refined into marts (enriched items, order economics, customer lifetime
value, a daily product leaderboard) and guarded by distributed data-quality
checks.  Every transformation is a ``DataFrame -> DataFrame`` function built
from Spark's own operators, so Catalyst plans the whole chain and the same
code runs on a laptop or a cluster.

Layout:

* ``functions``  column expressions (money, hashed keys, dates, text)
* ``sources``    declared raw schemas, Parquet / catalog / CSV readers
* ``sinks``      view and atomic table publishing
* ``operators``  staging, marts, versions, joins, ranking, checks, analytics
* ``plans``      runnable jobs ``(spark, raw_dir) -> DataFrame`` and builds
* ``streaming``  Structured Streaming ingestion and maintenance jobs
* ``workspace``  shared storage for tables, intermediates and stream state
* ``frames``     small literal DataFrames for control rows
"""

__version__ = "0.1.0"
