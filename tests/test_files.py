"""Write results as files, read them back, and check the round trip."""

import datetime as dt
import os

import pytest

from sheetwright.contract import CONTRACT_COLUMNS
from sheetwright.plans import fragments as G
from sheetwright.plans.target import target_batches

A = "(N'850132', N'99039466', N'TW', N'a;b', N'it''s', N'(x)', N'232', N'E', N'P', N'W')"


def test_values_of_batch_folders(spark, scratch):
    # Made-up batch files: own column orders, compact and broken tuples.
    contents = {
        "batch_0.sql": "INSERT INTO t ([rowid], [HTSNUM], [Startb]]], exportdate) VALUES\n(1, N' 8501 ', NULL, '1/2/2026 3:04')\n,(2, 5., 1, CAST('2026-01-02' AS DATETIME));",
        "batch_1.sql": ",(N'1', N'2', N'TW', N'2026-02-30', GETDATE(), N'3', N'', N'P', N'W', N'')",
        "batch_2.sql": "VALUES (N'1', N'2', N'T''W', N'2026-01-01', NULL, -1.5e3, N'a,b', N'(', N')', N''), (N'1')",
    }
    rows = [(i, "f", n, "file", len(c), None, c) for i, (n, c) in enumerate(contents.items())]
    fragments = spark.createDataFrame(rows, "fragment_id long, folder string, name string, entry_type string, size_bytes long, modified_at timestamp_ntz, content string")
    loaded, rejected = G.load_folders(fragments, os.path.join(scratch, "loaded"))
    got = {r.position: tuple(v for v in r[2:] if v is not None) for r in loaded.collect()}
    assert got == {1: ("8501", dt.datetime(2026, 1, 2, 3, 4)), 2: ("5.", dt.datetime(2026, 1, 2)),
                   4: ("1", "2", "T'W", dt.datetime(2026, 1, 1), "-1.5e3", "a,b", "(", ")")}
    assert sorted(r.position for r in rejected.collect()) == [3, 5]
