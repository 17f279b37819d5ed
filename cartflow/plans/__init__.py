"""Jobs over stored tables and the named queries built on them.

A job reads and writes tables by path. A named query takes a Spark session
and the folder of raw input tables (``<name>.parquet`` each) and returns a
DataFrame; queries that write tables do so in a fresh folder of the shared
folder named by ``spark.checkpoint.dir``.
"""
