"""Replay-safe writers for the stores the jobs feed.

Structured Streaming's ``foreachBatch`` is at-least-once: after a failure the last micro-batch
runs again with the same batch id. Every writer here is therefore idempotent per batch id.
Parquet stores are append-only: each write of a batch is a new attempt folder plus a commit
marker, and readers see only the latest committed attempt of each batch (compared against
earlier batches). JDBC stores stage each attempt in a table of its own and insert missing keys
in one transaction. Nothing written earlier is deleted.
"""
