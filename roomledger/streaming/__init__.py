"""Structured Streaming jobs that incrementally update stored tables.

The jobs use ``foreachBatch`` rather than stateful operators for two reasons. First, they accept arbitrarily late
data, so no watermark could bound the state store. Second, a stateful join or deduplication sends all rows for a
key to one task. State is instead kept in tables on shared storage, and each micro-batch runs as a regular
batch job that can use map-side aggregation and salted joins.
"""
