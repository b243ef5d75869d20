"""Solar-fleet forecasting and grading on Spark.

The package turns weather forecasts sampled at plants, a plant registry, raw census sheets and
five-minute grid readings into a plant registry, physical power estimates, zone roll-ups, leak-free
training features, persistence baselines, quantile forecasts, grades and audits. Every job is a
lazy ``DataFrame -> DataFrame`` function so that Catalyst plans all runs and regions at once.

Layout:

* ``sources``   reading the landed tables, current-row selection, stores and ingestion
* ``functions`` column expressions: solar geometry and physics, local time, quantiles
* ``operators`` table operations grouped by topic (registry, power, features, ...)
* ``plans``     end-to-end jobs of ``(spark, root)`` that read a folder of tables
* ``streaming`` incremental jobs on Structured Streaming
"""

__version__ = "0.1.0"
