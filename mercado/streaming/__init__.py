"""Structured Streaming versions of the jobs.

Each job reads its source table as a file stream with the declared schema,
keeps its progress in a checkpoint folder below the session's checkpoint
root, and writes either through an exactly-once file sink or through
``foreachBatch`` steps that are idempotent per batch, so a restart after a
stop neither loses nor repeats rows.  The jobs run with an ``availableNow``
trigger (process what has landed, then stop) or with any other trigger when
started as long-running queries.
"""
