"""Built-in queries over a directory of input tables, each taking (spark, data_dir).

Queries that run a job write to a new temporary directory under spark.checkpoint.dir and return the
written data. That directory lasts only until the application exits; to persist results, call the
job directly.
"""
