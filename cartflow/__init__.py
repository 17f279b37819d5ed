"""cartflow: retail order-event analytics on Apache Spark.

Order headers and their lines become order events; events travel through a
topic into an append-only bronze table; a cleaning step validates and
deduplicates them into silver; gold tables aggregate silver per product,
customer and hour of day; quality, KPI, ranking and export jobs read those.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
operators, so Catalyst plans, prunes and pushes down the work and nothing
passes row by row through Python.
"""

__version__ = "0.1.0"
