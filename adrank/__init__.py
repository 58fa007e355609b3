"""adrank: daily advertising recommendations on Spark.

From product-view and ad-event logs the library keeps the active advertisers,
ranks each advertiser's top products per day by views and by click-through
rate, publishes the rankings to a history, and answers recommendation,
history, statistics and report queries over them.  Every job is a DataFrame
plan built from Spark's own functions, so the same code runs on a laptop and
on a cluster.

Sub-packages:

* ``functions`` -- column expressions: day parsing, CTR rules, rounding.
* ``sources``   -- readers and writers: logs, advertiser lists, CSV, JDBC,
  staged day datasets and the ranking history store.
* ``operators`` -- DataFrame -> DataFrame building blocks: active filter,
  top-k per group, rankings, lookups, statistics, monitoring, reports.
* ``plans``     -- ready-made batch jobs over a folder of tables.
* ``streaming`` -- Structured Streaming versions of the filter, counts,
  rankings and publishing.
"""

__version__ = "0.1.0"
