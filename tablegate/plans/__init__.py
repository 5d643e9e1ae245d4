"""Batch jobs for the shop's data team.

Every job is a function of ``(spark, data_dir)`` that returns its result as a DataFrame. Jobs that write output
also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

A ``.sql`` file next to a job contains the equivalent DuckDB query. The tests compare the two results.
"""
