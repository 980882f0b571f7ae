"""Long-running jobs over the transaction topic, written as Structured Streaming queries.

Each job reads the topic as a stream, hands every micro-batch to ``foreachBatch`` and writes
through the replay-safe stores in ``txnflow.sinks``. The checkpoint folder holds the source
offsets; a stopped job restarted on the same checkpoint continues after the last committed
batch, and re-runs an uncommitted one with the same batch id, which the stores absorb.
"""
