"""The library's jobs configured for the register, each a function of ``(spark, data_dir)``.

``data_dir`` contains the register's tables as ``<name>.parquet`` and is treated as read-only. Jobs
that write use working copies in the cluster's shared scratch folder and return the data read back
from them, so these functions serve as a safe dry run before running against the real databases.

Where a job's result can be expressed in plain SQL, a constant next to the job holds the equivalent
DuckDB query. The tests check that both return the same result.
"""
