"""Laws the queries keep on the shipped tables, including the copy with odd rows."""

import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sheetwright.functions.cells import number_text
from sheetwright.plans import worksheets as W


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    return path


def test_dedupe_laws(spark, folder):
    rows = W.read_workbooks(spark, folder)
    kept = W.survivors(rows)
    again = W.survivors(rows.join(kept.select("workbook_id", "row_no"), ["workbook_id", "row_no"], "left_semi"))
    assert again.count() == kept.count()
    distinct = rows.select("workbook_id", *W.CONTRACT_COLUMNS).distinct().count()
    assert kept.count() == distinct
    after = W.dedupe_after_cleansing(spark, folder).select("workbook_id", "row_no")
    assert after.exceptAll(kept.select("workbook_id", "row_no")).count() == 0


def test_numbering_and_batches(spark, folder):
    ids = [r.row_id for r in W.number_rows(spark, folder).orderBy("workbook_id", "row_no").collect()]
    assert ids == list(range(1, len(ids) + 1))
    batches = W.assign_batches_query(spark, folder, size=50)
    sizes = batches.groupBy("workbook_id", "batch_id").count()
    last = sizes.withColumn("_last", F.max("batch_id").over(Window.partitionBy("workbook_id")))
    assert last.filter((F.col("batch_id") < F.col("_last")) & (F.col("count") != 50)).count() == 0
    stmts = W.workbook_insert_batches(spark, folder, size=50)
    assert stmts.filter(F.col("n_rows") > 50).count() == 0


def test_number_text_matches_shortest_repr(spark):
    rnd = random.Random(17)
    values = [rnd.uniform(1e-4, 1e4) for _ in range(1500)] + [rnd.uniform(1e4, 2**53) for _ in range(500)]
    values += [round(v, rnd.randint(0, 6)) for v in values[:500]]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(number_text(F.col("x"))).collect()]

    def plain(v):
        if v == int(v):
            return str(int(v))
        return format(Decimal(repr(v)), "f")

    mismatches = [(v, g) for v, g in zip(values, got) if g != plain(v)]
    assert not mismatches, mismatches[:5]
