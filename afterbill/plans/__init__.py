"""Batch jobs, organized into one package per domain.

A job is a function of ``(spark, source)`` that returns a DataFrame, where ``source`` is the source
table directory or a ``Tables`` object. Jobs that write output also accept ``output_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``.
"""
