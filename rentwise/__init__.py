"""rentwise: analytics for a film-rental business and a clinical cohort, built on Spark.

The library is a set of functions from DataFrames to DataFrames.  The caller owns the
SparkSession; jobs read Parquet tables from a folder, let Catalyst plan the work and
return lazy DataFrames.  Sub-packages:

* ``sources``    table loading, delimited text, JDBC and catalogue helpers
* ``functions``  column expressions (month keys, capitalisation, bands, money rounding)
* ``operators``  reusable relational building blocks (current versions, global order,
                 the payment-to-category chain, audits, keyed merges)
* ``plans``      the business jobs: reports, views, routines, imports, layouts, models
* ``streaming``  Structured Streaming loaders and incrementally maintained totals
"""

__version__ = "0.1.0"
