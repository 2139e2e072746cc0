"""Job entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output also take an ``output_dir``, which defaults to a new directory in the
session's shared scratch space.
"""
