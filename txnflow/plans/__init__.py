"""Named jobs. Each reads its tables from a data folder and returns its result DataFrame.

Every function takes ``(spark, data_dir, **parameters)``; the data folder holds one Parquet
dataset per table (``txn_messages``, ``txn_history``, ``ledger_rows``, ``index_docs``,
``group_offsets``, ``window_sink_rows``, ``window_total_rows``).
"""
