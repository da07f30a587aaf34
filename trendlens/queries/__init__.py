"""Built-in queries over a data directory, each a function of `(spark, data_dir)`.

Queries that depend on the time or on detection settings take `settings` as a third argument.
Queries that write use a new directory under `spark.checkpoint.dir` and never modify `data_dir`.

Queries expressible in SQL have a companion constant with reference SQL (DuckDB dialect, UTC time
zone). The reference SQL favors clarity over performance, and the tests compare the two results.
"""
