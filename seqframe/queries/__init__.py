"""Built-in queries that take a SparkSession and a data directory and use the standard profile.

Queries expressible in SQL have a reference DuckDB statement, and the tests compare the two
results. Queries that write output use a new directory under `spark.checkpoint.dir`; call the
underlying job directly to choose the output location.
"""
