"""Runnable jobs that update tables: read a dataset, apply the business rules, publish the resulting dataset.

Each job takes ``(spark, input_dir, output_dir=None, ...)`` and returns a run report as a DataFrame.
If ``output_dir`` is omitted, it publishes to a new directory under ``spark.checkpoint.dir``. The output depends
only on the input and is committed atomically, so an interrupted job can safely be rerun.
"""
