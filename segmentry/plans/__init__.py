"""Batch jobs.

Every job takes a SparkSession and the directory containing the shop's tables, and returns a DataFrame.
Jobs that write tables also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
