"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Event times on the topic are UTC instants written without a zone; day and hour buckets and
    text rendering of timestamps follow the session zone, so every job runs in UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints and intermediate tables, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's checkpoints and stores, under the shared checkpoint folder.

    On a cluster the folder the cluster names in ``spark.checkpoint.dir`` is required. Only a
    local session without that setting gets a folder of its own (as in tests), which is then
    also set as the session's checkpoint folder.
    """
    import tempfile
    import uuid

    root = checkpoint_dir(spark)
    if root is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
        root = tempfile.mkdtemp(prefix="txnflow-")
        spark.sparkContext.setCheckpointDir(root)
        root = checkpoint_dir(spark) or root
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, or the default parallelism when it is not a
    number (for example ``auto``)."""
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(1, int(value))
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism
