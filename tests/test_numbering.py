import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from sheetwright.operators.numbering import assign_batches, batch_count, dense_number


def _rows(n_groups=5, seed=7):
    rnd = random.Random(seed)
    out = []
    for g in range(n_groups):
        nos = rnd.sample(range(1, 500), rnd.randint(1, 60))
        out += [(g * 1000 + 3, no, rnd.randint(0, 4)) for no in nos]
    return out


def test_dense_number_matches_row_number(spark):
    df = spark.createDataFrame(_rows(), "g long, no long, w int")
    brute = df.withColumn("expected", F.row_number().over(Window.partitionBy("g").orderBy("no")))
    for parts, bucket in ((1, 3), (7, 5), (64, 1 << 16)):
        got = dense_number(df.repartition(parts), order=["no"], group=["g"], bucket_rows=bucket)
        diff = got.join(brute, ["g", "no"]).filter(F.col("row_id") != F.col("expected"))
        assert diff.count() == 0
        assert got.count() == df.count()


def test_global_number_is_dense_and_ordered(spark):
    df = spark.createDataFrame(_rows(9, seed=3), "g long, no long, w int")
    got = dense_number(df.repartition(5), order=["g", "no"], bucket_rows=4).orderBy("g", "no").collect()
    assert [r.row_id for r in got] == list(range(1, len(got) + 1))


def test_weighted_starts_are_exclusive_prefix_sums(spark):
    df = spark.createDataFrame(_rows(4, seed=11), "g long, no long, w int")
    got = dense_number(df.repartition(3), order=["no"], group=["g"], weight=F.col("w"), out="first", bucket_rows=2)
    for g in {r.g for r in got.collect()}:
        rows = sorted((r.no, r.w, r.first) for r in got.filter(F.col("g") == g).collect())
        running = 1
        for _, w, first in rows:
            assert first == running
            running += w


def test_batches_and_counts(spark):
    df = spark.range(1, 26).withColumnRenamed("id", "row_id")
    got = [r.batch_id for r in assign_batches(df, 10).orderBy("row_id").collect()]
    assert got == [0] * 10 + [1] * 10 + [2] * 5
    counts = spark.createDataFrame([(0,), (1,), (712,), (713,), (1424,)], "n long")
    assert [r[0] for r in counts.select(batch_count(F.col("n"), 712)).collect()] == [0, 1, 1, 2, 2]


def test_batch_size_is_checked(spark):
    import pytest

    df = spark.range(1, 3).withColumnRenamed("id", "row_id")
    for bad in (0, -1):
        with pytest.raises(ValueError):
            assign_batches(df, bad)
    with pytest.raises(ValueError):
        assign_batches(df, 1001, upper=1000)


def test_large_summaries_use_range_partitions(spark):
    df = spark.createDataFrame(_rows(12, seed=9), "g long, no long, w int")
    brute = df.withColumn("expected", F.row_number().over(Window.orderBy("g", "no")))
    got = dense_number(df.repartition(6), order=["g", "no"], bucket_rows=2, summary_rows=5)
    assert got.join(brute, ["g", "no"]).filter(F.col("row_id") != F.col("expected")).count() == 0
    weighted = dense_number(df, order=["g", "no"], weight=F.col("w"), out="first", bucket_rows=3, summary_rows=4)
    rows = sorted((r.g, r.no, r.w, r.first) for r in weighted.collect())
    running = 1
    for _, _, w, first in rows:
        assert first == running
        running += w
