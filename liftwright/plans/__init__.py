"""Batch jobs. Each takes a Spark session and the input table directory, and returns its result.

Jobs that write output take an ``output_dir``, which defaults to a new directory under the cluster's
shared ``spark.checkpoint.dir``. Each ``*_sql`` module holds DuckDB reference queries for its sibling
module, written independently of the Spark plans so that tests can compare the two.
"""
