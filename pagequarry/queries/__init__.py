"""Wrappers that expose each job as a function of ``(spark, folder)`` returning its main result.

``folder`` contains the input tables as ``<name>.parquet`` and is never modified. Jobs that produce output write it to a
new location in the session's shared folder, and the result is read back from there.

Each module has a companion ``<module>_sql`` with brute-force DuckDB SQL, used as a reference implementation in tests.
"""
