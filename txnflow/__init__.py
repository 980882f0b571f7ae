"""txnflow: Spark jobs for sales transactions that arrive as JSON messages on a keyed topic.

The package decodes topic messages into typed transactions, keeps a relational ledger and a
search index in step with the topic, and reports orders and revenue in event-time windows.
Every transformation is a DataFrame -> DataFrame function, so the same code serves batch
backfills (``spark.read``) and Structured Streaming micro-batches (``foreachBatch``).

Layout:
  sources/    read the topic export, committed offsets and stored tables
  functions/  column expressions: JSON codec, event-time text, money rounding
  operators/  DataFrame operators: decoding, windows, watermarks, reconciliation
  sinks/      replay-safe writers: ledger, index, window tables, topic, console
  streaming/  the long-running jobs: ingest, windowed aggregation, replay
  plans/      named jobs that read a data folder and return their result
"""

__version__ = "0.1.0"
