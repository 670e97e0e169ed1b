"""Structured Streaming versions of the flows over landed files.

Each function takes a streaming DataFrame, an output folder and a checkpoint
folder, and starts a query.  Results go to file sinks (exactly once through
the sink's commit log) or to per-batch folders written idempotently, so a
restart from the checkpoint neither loses nor repeats rows.
"""
