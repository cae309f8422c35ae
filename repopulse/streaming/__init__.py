"""Structured Streaming jobs with checkpointed state.

Stateful results are streaming aggregates in update mode: Spark's state store (RocksDB
when configured) keeps one entry per key, and each micro-batch's changed rows are written
by ``foreachBatch`` into a folder named after the epoch. A retried epoch overwrites its own
folder, so output is exactly once; the current state is the newest row per key.
"""
