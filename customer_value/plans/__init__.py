"""Jobs of (spark, base_dir): each reads the raw tables below ``base_dir`` and
returns one result DataFrame.

Where a job's result can be stated as plain SQL, its module carries that
statement as a constant named ``<JOB>_SQL`` (DuckDB dialect, over views named
like the raw tables); the tests compare the job with it.
"""
