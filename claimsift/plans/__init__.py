"""Prebuilt jobs that run on a directory of Parquet tables.

Each job takes a Spark session and that directory and returns its result as a DataFrame. Jobs that
also write files accept an ``output_dir``, which defaults to a new directory under the cluster's
``spark.checkpoint.dir``.
"""
