"""Epoch-keyed tables: idempotent micro-batch output that survives restarts.

``foreachBatch`` may run a micro-batch again after a failure, with the same epoch id and the
same rows. Each epoch is therefore written once, to ``<root>/epoch=<e>/attempt=<id>/``; a later
run of the same epoch finds the committed attempt and writes nothing. Spark's commit protocol
only makes data files visible at job commit, so an attempt that stopped half-way holds no
readable files, and readers keep the smallest committed attempt of each epoch. Nothing is ever
deleted or rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetwright.operators.joins import bind_lookup
from sheetwright.session import checkpoint_root
from sheetwright.sources.worksheets import ROW_BUCKET


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed_attempts(spark: SparkSession, root: str, epoch: int) -> list[str]:
    """Attempt folders of one epoch whose write committed (they hold ``_SUCCESS``)."""
    fs, p = _fs(spark, f"{root}/epoch={epoch}")
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        if status.isDirectory() and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(status.getPath().getName())
    return sorted(out)


KEY_BUCKETS = 256
# Statements per bucket when those of one key must be split for a join.
STATEMENT_BUCKET = 256


def key_bucket(key: str) -> F.Column:
    """A stable hash bucket of a key column, for landing tables read back by key."""
    return F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS)).cast("int")


def write_epoch(df: DataFrame, root: str, epoch: int, partition_by: str | None = None) -> bool:
    """Write one epoch's rows unless a committed attempt exists; True when written."""
    spark = df.sparkSession
    if committed_attempts(spark, root, epoch):
        return False
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{root}/epoch={epoch}/attempt={uuid.uuid4().hex}")
    return True


def read_landed(spark: SparkSession, root: str, schema: T.StructType, key: str, order: str, touched: DataFrame,
                upto: int) -> DataFrame:
    """Rows landed up to epoch ``upto`` for the ``touched`` keys, given once each.

    Landing tables are partitioned by :func:`key_bucket`; only the buckets of the touched keys
    (at most ``KEY_BUCKETS`` numbers) are listed and read. ``order`` is the number of a row within
    its key, by which the rows of a large key are split.
    """
    buckets = [r[0] for r in touched.select(key_bucket(key)).distinct().collect()]
    if not buckets:
        return spark.createDataFrame([], schema)
    full = T.StructType([*schema.fields, T.StructField("_key_bucket", T.IntegerType())])
    landed = read_epochs(spark, root, full, upto=upto).filter(F.col("_key_bucket").isin(buckets))
    bucket = F.coalesce(F.floor(F.col(order) / F.lit(ROW_BUCKET)), F.lit(0))
    return bind_lookup(landed, touched, key, bucket).select(*schema.names)


def epochs(spark: SparkSession, root: str) -> list[int]:
    """Epochs with a folder under ``root``, ascending."""
    fs, p = _fs(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("epoch="))


def read_epochs(spark: SparkSession, root: str, schema: T.StructType, upto: int | None = None) -> DataFrame:
    """All committed epochs (up to ``upto``), one attempt per epoch, with an ``epoch`` column.

    Attempts are chosen by their folders. A join would bring all rows of an epoch to one task.
    """
    full = T.StructType([*schema.fields, T.StructField("epoch", T.LongType()), T.StructField("attempt", T.StringType())])
    found = [(e, committed_attempts(spark, root, e)) for e in epochs(spark, root) if upto is None or e <= upto]
    paths = [f"{root}/epoch={e}/{attempts[0]}" for e, attempts in found if attempts]
    if not paths:
        return spark.createDataFrame([], full).drop("attempt")
    return spark.read.schema(full).option("basePath", root).parquet(*paths).drop("attempt")


def latest_statements(statements: DataFrame, touched: DataFrame, key: str) -> DataFrame:
    """Statements ``(key, batch_id, ...)`` written in the last epoch that touched their key."""
    last = touched.groupBy(key).agg(F.max("epoch").alias("epoch"))
    return bind_lookup(statements, last, [key, "epoch"], F.floor(F.col("batch_id") / F.lit(STATEMENT_BUCKET))).select(
        *[c for c in statements.columns if c != "epoch"])


def stream_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one streaming job's checkpoint, landing and output tables, under the
    session's checkpoint folder (see :func:`sheetwright.session.checkpoint_root`)."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def table_stream(spark: SparkSession, data_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """One table of a data folder, a file or a folder of part files, read as a file stream."""
    schema = spark.read.parquet(f"{data_dir}/{table}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A pattern, though it matches one path only, makes the stream accept a single file too.
    return reader.parquet(f"{data_dir}/{{{table}}}.parquet")


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``handler(batch, epoch)``, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
