from pyspark.sql import functions as F

from sheetwright.operators.joins import bind_lookup, drop_listed


def test_salted_join_equals_broadcast_join(spark):
    big = spark.createDataFrame([(k, i) for k in ("a", "b", "c") for i in range(-40, 40, 3)], "k string, i long")
    lookup = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("d", 4)], "k string, v long")
    bucket = F.floor(F.col("i") / F.lit(7))
    broadcast = sorted(bind_lookup(big, lookup, "k", bucket).collect())
    salted = sorted(bind_lookup(big, lookup, ["k"], bucket, limit_rows=0).collect())
    assert salted == broadcast
    assert len(salted) == 27 * 3


def test_dropping_listed_keys_leaves_rows_in_their_tasks(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (1, "d")], "k long, v string")
    for limit in (0, 10):
        found = drop_listed(rows, spark.createDataFrame([(1,), (None,)], "k long"), "k", limit)
        assert sorted(r.v for r in found.collect()) == ["b", "c"]
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
