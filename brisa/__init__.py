"""brisa: batch and streaming analytics for weather observations, text lines and route records on Spark.

The package is a set of DataFrame functions. ``sources`` reads and writes tables and files, ``functions`` holds
column expressions, ``operators`` holds reusable DataFrame operators, ``plans`` holds the named queries and jobs,
and ``streaming`` holds the Structured Streaming jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
