"""bookflow: Spark jobs that turn raw book, reader and rating exports into a checked
star schema, analytic marts and reports.

Layout:

- ``sources``   readers for the raw tables and lookups, and the table sinks
- ``functions`` column expressions (text repair, location parsing, bands, casts)
- ``operators`` reusable DataFrame -> DataFrame steps (dedupe, joins, checks, graphs)
- ``plans``     the cleaning jobs, models, marts, reports and analytics built from them
- ``streaming`` Structured Streaming jobs over the rating change feed
- ``jobs``      one runnable function per job, each taking ``(spark, data_dir)``
"""

__all__ = ["jobs"]
