"""Structured Streaming jobs that keep buckets, incident days, work-state flags and band
breaches current while rows arrive.

Every job keeps its progress in a checkpoint below the session's shared folder and
writes each micro-batch's changed rows to an update table, partitioned by batch id and
overwritten per batch, so a replayed batch after a restart replaces its own output
instead of adding to it.  The current state is the latest update of every key.
"""
