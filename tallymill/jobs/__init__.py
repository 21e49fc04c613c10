"""Batch jobs that publish datasets to an output directory.

Each job returns its main dataset, read back from the published output. If ``output`` is omitted, the
job publishes to a new directory under ``spark.checkpoint.dir``.
"""
