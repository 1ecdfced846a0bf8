"""Named queries over a directory of warehouse tables.

Each query is a function of ``(spark, data_dir)`` that runs operators or a job with the standard settings. Any
output is written to a new directory under ``spark.checkpoint.dir``; call the job directly to choose the path.

Each module has a ``*_sql`` counterpart with equivalent DuckDB SQL, and the tests compare their results.
"""
