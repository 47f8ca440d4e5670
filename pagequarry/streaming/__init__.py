"""Structured Streaming jobs. Each starts a streaming query and returns it.

Spark may replay a micro-batch after a restart. Every job here derives its changes from the data and commits them
atomically, so replayed batches and duplicate rows have no effect. Late rows are never dropped.
"""
