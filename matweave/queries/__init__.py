"""Built-in queries over a dataset folder. Each is a function of ``(spark, sf_dir)``.

A query's ``<QUERY>_SQL`` constant is its reference implementation in DuckDB SQL over the same
tables; the tests compare the two. Queries that write output use the application's work folder.
"""
