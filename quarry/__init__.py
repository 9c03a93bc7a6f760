"""quarry: everyday table work on Spark.

Readers and writers with declared schemas and malformed-record handling,
cleaning and reshaping of flat and nested tables, date and time-zone
conversion, joins, aggregates and window analytics, upserts and file
maintenance on partitioned Parquet, and tables replayed as streams.

Every operator is a plain function over ``DataFrame`` or ``Column`` that
composes with ``DataFrame.transform``; the jobs in ``quarry.plans`` combine
them into the named queries.
"""

__version__ = "0.1.0"
