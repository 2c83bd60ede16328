"""Ready-made queries: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the stored tables as ``<name>.parquet``.  Nothing runs until the caller
acts on the returned DataFrame.
"""
