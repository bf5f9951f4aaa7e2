"""Tables of epochs: which rows are read, and that one busy key never gathers in one task."""

from sheetwright.streaming.epochs import key_bucket, latest_statements, read_epochs, read_landed, write_epoch


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_epochs_are_read_without_a_join(spark, scratch):
    root = f"{scratch}/t"
    rows = [spark.range(e * 10, e * 10 + 3) for e in range(3)]
    assert all(write_epoch(df, root, e) for e, df in enumerate(rows)) and not write_epoch(rows[0], root, 0)
    found = read_epochs(spark, root, rows[0].schema, upto=1)
    assert sorted(found.collect()) == [(e * 10 + i, e) for e in range(2) for i in range(3)]
    assert "Join" not in _plan(found) and "Exchange" not in _plan(found)
    assert read_epochs(spark, f"{scratch}/none", rows[0].schema).count() == 0


def test_landed_rows_of_one_key_stay_in_their_tasks(spark, scratch):
    rows = spark.range(100).selectExpr("id % 2 as k", "id as n")
    write_epoch(rows.withColumn("_key_bucket", key_bucket("k")), f"{scratch}/t", 0, "_key_bucket")
    found = read_landed(spark, f"{scratch}/t", rows.schema, "k", "n", rows.filter("k = 1").select("k").distinct(), 0)
    assert sorted(found.collect()) == [(1, n) for n in range(1, 100, 2)]
    assert "SortMergeJoin" not in _plan(found)


def test_latest_statements_of_one_key_stay_in_their_tasks(spark):
    # Made-up versions: key 1 was touched last in epoch 2, which left it no batch 1; key 2 has none left.
    statements = spark.createDataFrame([(1, 0, "a", 1), (1, 1, "b", 1), (1, 0, "c", 2), (2, 0, "d", 1)], "k long, batch_id long, statement string, epoch long")
    touched = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 2)], "k long, epoch long")
    found = latest_statements(statements, touched, "k")
    assert found.collect() == [(1, 0, "c")]
    assert "SortMergeJoin" not in _plan(found)
