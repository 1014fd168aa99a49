"""tripweave: batch and streaming analytics for taxi trip records on Apache Spark.

The library conforms trip feeds of two fleets with different layouts into one
table, removes rows with invalid charges or out-of-window times, attaches pickup
and dropoff zones from a hand-kept lookup, and builds reports on tipping, fares,
routes, demand and data quality.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark's own relational operators, so Catalyst prunes
columns, pushes filters into the Parquet scan and plans the shuffles.
"""

__version__ = "0.1.0"
