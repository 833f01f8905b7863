"""crease: ball-by-ball cricket analytics on Apache Spark.

Typed readers for the five source tables, column functions, DataFrame
operators (filters, enrichments, joins, version selection), reports, ingest
and merge jobs, and Structured Streaming jobs. Every transformation is a
function from DataFrames to a DataFrame built from Spark built-ins.
"""

__version__ = "0.1.0"
