"""Batch jobs and reports that run on a data directory.

Each job takes ``(spark, data_dir)`` and returns its result. Jobs that write tables also accept an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
