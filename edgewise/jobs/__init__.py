"""Built-in jobs for the film, trade and asset graphs.

Each job takes a SparkSession and a source (a directory of Parquet tables or a database) and returns
a DataFrame. Jobs that write tables also take an ``output`` directory. If it is omitted, the tables
are written to the shared scratch directory and kept for the lifetime of the application.

Where a job can be expressed in SQL, an accompanying ``<JOB>_SQL`` constant holds a deliberately
simple DuckDB reference query. The tests compare each job's output with its reference query.
"""
