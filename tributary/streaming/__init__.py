"""Structured Streaming runners: replaying a bounded table as a stream, idempotent merges in
``foreachBatch``, exactly-once file sinks, and restarts from saved progress."""
