"""Structured Streaming jobs that incrementally update the tables of a ``Store``.

Rows may be duplicated or arrive arbitrarily late, so no watermark could bound a state store. The stored tables
serve as the state instead: each micro-batch is compared with them and committed in one transaction. Replaying
a batch after a restart is therefore idempotent, and a stream can resume from tables built by a batch job.
"""
