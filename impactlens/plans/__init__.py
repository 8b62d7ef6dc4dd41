"""Composed jobs.  Each job takes a ``SparkSession`` and the folder of input tables and
returns the DataFrame it defines; jobs that publish tables write them below the
session's shared folder (``spark.checkpoint.dir``)."""
