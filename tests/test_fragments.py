import datetime as dt

from sheetwright.plans import fragments as G

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def frags(spark, rows):
    full = [(i, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(
        full, "fragment_id long, folder string, name string, entry_type string, size_bytes long, modified_at timestamp_ntz, content string")


def stmt(*tuples, insert=True):
    head = "INSERT INTO [t] ([a], [b]) VALUES\n" if insert else ""
    return head + "\n,".join(tuples) + ";"


def test_natural_order_and_kept_files(spark):
    names = [f"batch_{i}.sql" for i in range(12)] + [".DS_Store", "_tmp", "notes.txt", "batch_3 (1).sql", "empty.sql"]
    rows = [("f", n, "file", 1, T0, "x" if n != "empty.sql" else "") for n in names] + [("f", "old", "dir", 0, T0, None)]
    got = [r.name for r in G.ordered_files(frags(spark, rows)).orderBy("ordinal").collect()]
    # "batch_3 (1).sql" sorts by the text before its last number, "batch_3 (", after "batch_".
    assert got == [f"batch_{i}.sql" for i in range(12)] + ["batch_3 (1).sql", "notes.txt"]


def test_folder_tuples_and_limits(spark):
    rows = [
        ("f", "batch_0.sql", "file", 1, T0, stmt("(N'1', N'a)')", "(N'2', N'b')")),
        ("f", "batch_1.sql", "file", 1, T0, "\t\t,(N'3', N'c')\t\t,(N'4', N'd')"),
        ("f", "batch_10.sql", "file", 1, T0, stmt(*[f"(N'{i}', N'x')" for i in range(1001)])),
        ("g", "batch_0.sql", "file", 1, T0, stmt("(N'9', N'z')")),
    ]
    df = frags(spark, rows)
    got = [(r.folder, r.position, r.ordinal, r.tuple) for r in G.folder_tuples(df).orderBy("folder", "position").collect()]
    assert got[:4] == [("f", 1, 1, "(N'1', N'a)')"), ("f", 2, 1, "(N'2', N'b')"),
                       ("f", 3, 2, "(N'3', N'c')"), ("f", 4, 2, "(N'4', N'd')")]
    assert got[-1] == ("g", 1, 1, "(N'9', N'z')") and len(got) == 4 + 1001 + 1
    limits = {r.name + r.folder: r for r in G.statement_limits(df).collect()}
    assert limits["batch_10.sqlf"].over_limit and limits["batch_10.sqlf"].n_tuples == 1001
    assert not limits["batch_1.sqlf"].has_insert and limits["batch_0.sqlf"].has_insert


def test_stale_files(spark):
    later = T0 + dt.timedelta(days=30)
    rows = [
        ("f", "batch_0.sql", "file", 1, later, "x"),
        ("f", "batch_1.sql", "file", 1, later, "x"),
        ("f", "batch_2.sql", "file", 1, T0, "x"),
        ("f", "batch_5.sql", "file", 1, later, "x"),
        ("f", "batch_6.sql", "file", 0, later, ""),
        ("g", "batch_1.sql", "file", 1, T0, "x"),
    ]
    got = {r.name: r.reason for r in G.stale_files(frags(spark, rows)).collect()}
    assert got == {"batch_2.sql": "older_than_run", "batch_5.sql": "after_last_batch", "batch_6.sql": "empty"}


def test_plain_name_order(spark):
    rows = [("f", f"batch_{i}.sql", "file", 1, T0, "x") for i in (0, 1, 2, 10)]
    got = [r.name for r in G.ordered_files(frags(spark, rows), order="name").orderBy("ordinal").collect()]
    assert got == ["batch_0.sql", "batch_1.sql", "batch_10.sql", "batch_2.sql"]
