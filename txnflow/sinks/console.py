"""Console output of rows, untruncated.

Rows are printed by the tasks that hold them (``foreachPartition``), one line per row, so
printing a large batch does not gather it on the Spark driver. In local mode that is the
console of the process (PySpark routes a task's output to the executor's error stream); on a
cluster it is each executor's log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def format_row(values: list) -> str:
    return "+I[" + ", ".join("null" if v is None else str(v) for v in values) + "]"


def _print_partition(rows) -> None:
    for r in rows:
        print(format_row(list(r)), flush=True)


def print_rows(df: DataFrame) -> None:
    """Print every row of ``df`` in full."""
    df.foreachPartition(_print_partition)
