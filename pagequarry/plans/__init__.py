"""Batch jobs. Each reads its inputs, publishes all its output tables atomically and returns the published version.

An input can be a Parquet path, another job's output location, or a DataFrame. An interrupted job leaves no changes
visible to readers and is safe to rerun.
"""
