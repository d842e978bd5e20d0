"""Built-in queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that also write output take an ``output_dir``, which defaults to a new directory
under the session's ``spark.checkpoint.dir``.
"""
