"""Built-in queries. Each takes `(spark, data_dir)` and returns a DataFrame.

A query connects the tables in a data directory to the operators and streaming jobs. Intermediate
data is written to a new directory under `spark.checkpoint.dir`. Each module has a companion
`*_sql` module with equivalent DuckDB SQL, and the tests compare the results of the two.
"""
