"""Jobs that prepare text corpora and conversations for language-model training.

Each module holds one operator over DataFrames and, at its end, the named job
``(spark, data_dir) -> DataFrame`` that applies it to the stored tables. Intermediate tables go
to the shared folder in ``spark.checkpoint.dir``, so a job survives the loss of executors.
"""
