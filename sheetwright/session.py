"""Session settings the jobs are designed for, and the shared checkpoint folder.

Data rows meet their per-workbook lookup tables through a counted broadcast
(:mod:`sheetwright.operators.joins`). Other joins are left to adaptive execution: the static,
estimate-based broadcast is switched off, a side is broadcast only after its shuffle output has
been measured below ``spark.sql.adaptive.autoBroadcastJoinThreshold``, and otherwise the join
stays a sort-merge join whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    # Checkpoints written to cut lineage are removed once their DataFrames are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "sheetwright",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`; entries in ``extra`` override or add to it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder of its own; on a cluster
    the setting is required, as executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sheetwright-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, kind: str) -> str:
    """A path below the checkpoint folder that nothing else uses."""
    return f"{checkpoint_root(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"


def materialize(df):
    """Write a DataFrame to the checkpoint folder and read it back, cutting its lineage.

    Used where an expensive step (a Python scan of text) feeds several branches of a plan;
    the step then runs once, and a lost executor re-reads the written result.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def small_batches(spark: SparkSession, size: str = "4MB") -> Iterator[None]:
    """Within the block, Python functions get at most ``size`` of rows, or one row, at a time.

    For functions that take whole files: a worker then needs no more memory when its task has more
    files. Only plans that run inside the block are affected, so run them there.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, size)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def write_and_reread(df):
    """Write a DataFrame as a Parquet table under the checkpoint folder and read it back.

    Like :func:`materialize` this cuts the lineage, but the table is compressed and later reads
    take only the columns they need, so it suits wide or large intermediates. Each call writes a
    new folder; folders may be deleted once the job's results have been written.
    """
    spark = df.sparkSession
    path = new_folder(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
