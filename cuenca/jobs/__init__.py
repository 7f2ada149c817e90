"""Runnable jobs: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``. Each job
reads what it needs, runs one plan and returns a lazy DataFrame; jobs that
publish tables or files write them below the session's shared work folder
(see :mod:`cuenca.sources.workspace`) and return what they wrote, read back.
"""
