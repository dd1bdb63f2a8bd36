"""Runnable jobs: each reads the raw tables under a folder and returns a DataFrame.

Every job has the signature ``(spark, root) -> DataFrame`` where ``root`` holds
one ``<table>.parquet`` per raw export. Jobs that must persist results write
under the session's shared ``spark.checkpoint.dir`` (see ``paneljet.sources.sinks``).
"""
