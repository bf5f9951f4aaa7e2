"""Export jobs over the smallest shipped tables."""

import glob
import os
from collections import defaultdict

from sheetwright.plans import exports
from sheetwright.plans import worksheets as W
from sheetwright.plans.deployment import deployment_statements
from sheetwright.sources.tables import load


def test_workbook_export_writes_one_file_per_batch(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "wb")
    report = exports.export_workbook_batches(spark, data, out)
    summary = {r.workbook_id: r for r in report["summary"].collect()}
    files = glob.glob(os.path.join(out, "workbook_id=*", "batch_*.sql"))
    assert len(files) == sum(r.batches for r in summary.values())
    rejected = {r.workbook_id for r in report["rejected"].collect()}
    assert rejected == {w for w, r in summary.items() if not r.ok}


def test_rows_file_export_and_quarantine(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    report = exports.export_rows_file_batches(spark, load(spark, data, "rows_files"), os.path.join(scratch, "rf"))
    rejected = {r.file_id for r in report["rejected"].collect()}
    written = {int(p.split("file_id=")[1].split(os.sep)[0]) for p in glob.glob(os.path.join(scratch, "rf", "file_id=*"))}
    assert not rejected & written
    fit = exports.quarantine_load_rows(spark, data, os.path.join(scratch, "q"))
    bad = spark.read.parquet(os.path.join(scratch, "q"))
    assert fit.join(bad, ["workbook_id", "row_no"]).count() == 0


def test_exported_files_hold_the_statements(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    statements = {(r.workbook_id, f"batch_{r.batch_id}.sql"): r.statement for r in W.workbook_insert_batches(spark, data).collect()}
    assert {(r.workbook_id, r.name): r.content for r in exports.export_file_names(spark, data).collect()} == statements
    scripts = defaultdict(list)
    for r in sorted(exports.merge_exported_batches(spark, data).collect(), key=lambda r: (r.workbook_id, r.line_no)):
        scripts[r.workbook_id].append(r.line)
        assert r.line_no == len(scripts[r.workbook_id])
    batches = defaultdict(dict)
    for (book, name), statement in statements.items():
        batches[book][int(name[6:-4])] = statement
    assert {b: "\n".join(x) for b, x in scripts.items()} == {b: "\n".join(x[i] for i in sorted(x)) for b, x in batches.items()}


def test_outputs_that_share_a_path_are_reported(spark):
    # Made-up rows files, two of them under one path.
    rows = spark.createDataFrame([(1, "a", 1, "(N'1')"), (2, "a", 1, "(N'2')"), (3, "b", 1, "(N'3')")],
                                 "file_id long, path string, line_no long, line string")
    none = spark.createDataFrame([], "fragment_id long, folder string, name string, entry_type string, content string")
    pieces, shared = exports.named_scripts(rows, none)
    assert [r.path for r in pieces.collect()] == ["b_indexed"]
    assert sorted(r.input for r in shared.collect()) == ["1", "2"]


def test_deployment_script_stages_the_batches(spark):
    batches = spark.createDataFrame([(5, b, f"INSERT INTO [dbo].[hts_additional] ([HTSNum]) VALUES\n(N'[dbo].[hts_additional] {b}');")
                                     for b in range(2)], "work_item_id long, batch_id long, statement string")
    found = deployment_statements(batches).orderBy("statement_no").collect()
    assert [r.statement_no for r in found] == list(range(1, 9))
    assert found[1].statement == ("IF OBJECT_ID(N'[dbo].[hts_additional_backup_5]') IS NULL SELECT * INTO "
                                  "[dbo].[hts_additional_backup_5] FROM [dbo].[hts_additional];")
    assert found[4].statement == "INSERT INTO #load ([HTSNum]) VALUES\n(N'[dbo].[hts_additional] 1');"
    assert found[5].statement.endswith("AND t.[CountryofOrigin] = s.[CountryofOrigin]);")


def test_named_scripts_are_read_after_every_join(spark, scratch):
    spark.createDataFrame([(1, "a", 1, "(N'1')")], "file_id long, path string, line_no long, line string").write.parquet(f"{scratch}/rows_files.parquet")
    spark.createDataFrame([(1, "f", "batch_0.sql", "file", "(N'2')")], "fragment_id long, folder string, name string, entry_type string, content string").write.parquet(
        f"{scratch}/fragments.parquet")
    found = exports.export_named_scripts(spark, scratch)
    assert sorted(found.collect()) == [("indexed", "a_indexed", "(1, N'1')"), ("merged", "f_merged", "(N'2')")]
    # A join above the reader would take whole texts for small rows and broadcast them.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("MapInArrow") < plan.index("Join")
