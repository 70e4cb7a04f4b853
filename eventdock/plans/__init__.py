"""Ready-to-run jobs over a folder of datasets, each a function of ``(spark, data_dir)``.

The datasets are described in :mod:`eventdock.sources.datasets`. Jobs never modify them, and write
only to new folders under ``spark.checkpoint.dir``.

Where a job can be expressed in plain SQL, a ``*_SQL`` constant beside it holds a reference query in
DuckDB's dialect, not optimised for scale. The tests compare the job's output with that query's.
"""
