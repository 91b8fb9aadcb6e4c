"""Jobs: each reads warehouse tables by path and returns a DataFrame.

A job takes ``(spark, root, **parameters)`` where ``root`` is the folder that
holds the tables as ``<name>.parquet``.  Jobs that keep tables write them
below the session's ``spark.checkpoint.dir``.
"""
