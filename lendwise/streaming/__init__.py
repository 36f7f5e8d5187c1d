"""Structured Streaming jobs with exactly-once results.

Every sink writes the output of micro-batch ``N`` to its own folder
``batch_id=N`` with overwrite, so a batch replayed after a failure replaces
its own earlier attempt instead of adding rows; the query checkpoint decides
which batches are complete.  Keyed results (latest status, per-event
records) are written as versions, and readers keep the newest version of
each key.
"""
