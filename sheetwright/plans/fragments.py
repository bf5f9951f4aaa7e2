"""Batch-folder jobs: merge batch files in natural order, recover their tuples, and check them.

A fragment is one directory entry of a batch folder with its whole text. Folders may hold
hidden files, notes, copies, empty files, subfolders and stale batches of an earlier run.
Ordering within a folder uses the bucketed numbering of
:mod:`sheetwright.operators.numbering`, keyed on the natural-order parts of the name, so a
folder with a very large number of files is never numbered by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwright.contract import CONTRACT_COLUMNS, DATE_COLUMNS, MAX_VALUES_ROWS
from sheetwright.functions.cells import parse_date_text
from sheetwright.functions.text import blank_to_null
from sheetwright.functions.tuples import scan_statements, scan_values
from sheetwright.operators.numbering import dense_number
from sheetwright.session import materialize, new_folder, small_batches
from sheetwright.sources.tables import load

_NATURAL = r"^(.*?)([0-9]+)([^0-9]*)$"
_BATCH_NAME = r"^batch_([0-9]+)\.sql$"


def kept_files(fragments: DataFrame) -> DataFrame:
    """Regular files with content whose name does not start with ``.`` or ``_``."""
    name = F.col("name")
    return fragments.filter(
        (F.col("entry_type") == "file")
        & F.col("content").isNotNull()
        & (F.length("content") > 0)
        & ~name.startswith(".")
        & ~name.startswith("_")
    )


def natural_keys(name: Column) -> dict[str, Column]:
    """Sort parts of a name: the text before its last run of digits, and that run's number
    compared numerically (as length, then digits, without leading zeros)."""
    has_digits = name.rlike("[0-9]")
    prefix = F.when(has_digits, F.regexp_extract(name, _NATURAL, 1)).otherwise(name)
    digits = F.when(has_digits, F.regexp_replace(F.regexp_extract(name, _NATURAL, 2), "^0+(?=.)", ""))
    return {
        "_prefix": prefix,
        "_num_len": F.coalesce(F.length(digits), F.lit(-1)),
        "_num": F.coalesce(digits, F.lit("")),
    }


def ordered_files(fragments: DataFrame, order: str = "natural") -> DataFrame:
    """Kept files of each folder with ``ordinal``: 1-based position in natural name order, or
    with ``order="name"`` in plain name order (code points, so ``batch_10`` before ``batch_2``)."""
    if order not in ("natural", "name"):
        raise ValueError(f"order must be 'natural' or 'name', got {order!r}")
    files = kept_files(fragments)
    if order == "name":
        numbered = dense_number(files, order=["name", "fragment_id"], group=["folder"],
                                buckets=[F.substring("name", 1, 8)], out="ordinal")
        return numbered
    files = files.withColumns(natural_keys(F.col("name")))
    num_head = F.expr("substring(_num, 1, greatest(_num_len - 4, 0))")
    numbered = dense_number(
        files,
        order=["_prefix", "_num_len", "_num", "name", "fragment_id"],
        group=["folder"],
        buckets=[F.col("_prefix"), F.col("_num_len"), num_head],
        out="ordinal",
    )
    return numbered.drop("_prefix", "_num_len", "_num")


def folder_tuples(fragments: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Tuples of every kept file, in ordinal then left-to-right order, numbered per folder.

    ``carry`` may add ``names``, the column names that the tuple's file lists before its ``VALUES``.
    """
    # The scan feeds both branches of the numbering below, so it is written once.
    scanned = ordered_files(fragments).select(
        "folder", "fragment_id", "name", "ordinal", scan_statements(F.col("content")).alias("_s")
    )
    with small_batches(fragments.sparkSession):
        files = materialize(scanned)
    with_tuples = files.filter(F.size("_s.tuples") > 0)
    starts = dense_number(
        with_tuples, order=["ordinal"], group=["folder"], weight=F.size("_s.tuples"), out="_first"
    )
    exploded = starts.select("folder", "ordinal", "_first", *[f"_s.{c}" for c in carry], F.posexplode("_s.tuples").alias("_pos", "tuple"))
    return exploded.select(
        "folder", (F.col("_first") + F.col("_pos")).cast("long").alias("position"), "ordinal", "tuple", *carry
    )


def typed_tuples(fragments: DataFrame) -> DataFrame:
    """Tuples of batch folders as typed contract rows, with ``ok`` and the ``tuple`` itself.

    Values belong, in order, to the columns that their file names, or to the contract's without any;
    names outside the contract are ignored, contract columns not named are null. Text is trimmed,
    empty text null; dates are read as in worksheets. A tuple is not ``ok`` if it has more or fewer
    values than names, or a value other than a literal, a cast to DATETIME, a number or NULL.
    """
    names = F.coalesce("names", F.array(*[F.lit(c) for c in CONTRACT_COLUMNS]))
    tuples = folder_tuples(fragments, carry=("names",)).select(
        "folder", "position", "tuple", F.transform(names, F.lower).alias("_names"), scan_values("tuple").alias("_values"))
    ok = (F.size("_values") == F.size("_names")) & ~F.exists("_values", lambda v: v["kind"] == "other")

    def value(column: str) -> Column:
        at = F.array_position("_names", F.lit(column.lower())).cast("int")
        text = F.when(at > 0, F.get(F.col("_values.text"), at - 1))
        return parse_date_text(text) if column in DATE_COLUMNS else blank_to_null(text)

    return tuples.select("folder", "position", *[value(c).alias(c) for c in CONTRACT_COLUMNS], ok.alias("ok"), "tuple")


def load_folders(fragments: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the batches of all folders back into one typed table, written at ``path``.

    Returns its rows, and the tuples that give none, ``(folder, position, tuple)``; both read the
    written table, in which ``ok`` tells them apart.
    """
    typed_tuples(fragments).write.mode("errorifexists").parquet(path)
    written = fragments.sparkSession.read.parquet(path)
    return written.filter("ok").drop("ok", "tuple"), written.filter("not ok").select("folder", "position", "tuple")


# ----------------------------------------------------------------------------- queries


def merge_batch_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each folder's kept files in natural name order, ready to be merged into one script."""
    return ordered_files(load(spark, data_dir, "fragments")).select("folder", "ordinal", "name", "content")


def batch_folder_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered tuples held by each batch folder."""
    return folder_tuples(load(spark, data_dir, "fragments"))


def load_batch_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of all batch folders as one typed table."""
    return load_folders(load(spark, data_dir, "fragments"), new_folder(spark, "folders"))[0]


def statement_limits(fragments: DataFrame, limit: int = MAX_VALUES_ROWS) -> DataFrame:
    """Kept files with tuples: tuple count, over the VALUES limit, INSERT header present."""
    scanned = kept_files(fragments).select(
        "fragment_id", "folder", "name", "content", scan_statements(F.col("content")).alias("_s")
    )
    with_tuples = scanned.filter(F.size("_s.tuples") > 0)
    before = F.expr("substring(content, 1, _s.first_at)")
    checked = with_tuples.select(
        "fragment_id", "folder", "name",
        F.size("_s.tuples").cast("long").alias("n_tuples"),
        (F.size("_s.tuples") > F.lit(limit)).alias("over_limit"),
        before.rlike("(?i)INSERT INTO").alias("has_insert"),
    )
    with small_batches(fragments.sparkSession):
        return materialize(checked)


def batch_statement_limit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch files whose statement exceeds 1,000 rows or lacks its INSERT header."""
    return statement_limits(load(spark, data_dir, "fragments"))


def stale_files(fragments: DataFrame) -> DataFrame:
    """Batch files an earlier, larger export left in a folder.

    The current run of a folder starts with its ``batch_0.sql`` and writes ``batch_0`` ..
    ``batch_<m>`` within moments. A ``batch_<n>.sql`` file is stale when it is empty
    (``empty``), was written before that run began (``older_than_run``), or comes after the
    first gap in the run's numbers (``after_last_batch``). Folders without a ``batch_0.sql``
    are not checked.
    """
    files = fragments.filter((F.col("entry_type") == "file") & F.col("name").rlike(_BATCH_NAME)).select(
        "fragment_id", "folder", "name", "modified_at",
        F.regexp_extract("name", _BATCH_NAME, 1).try_cast("decimal(38,0)").alias("batch_no"),
        F.coalesce(F.length("content"), F.lit(0)).alias("_len"),
    )
    starts = files.filter(F.col("batch_no") == 0).groupBy("folder").agg(F.min("modified_at").alias("_run_start"))
    checked = files.join(starts, "folder")
    current = (F.col("_len") > 0) & (F.col("modified_at") >= F.col("_run_start"))
    numbered = dense_number(
        checked.filter(current), order=["batch_no"], group=["folder"], buckets=[F.floor(F.col("batch_no") / 65536)],
        out="_seq",
    )
    gap = numbered.filter(F.col("_seq") - 1 != F.col("batch_no")).groupBy("folder").agg(
        F.min("batch_no").alias("_first_gap")
    )
    out = checked.join(gap, "folder", "left")
    reason = (
        F.when(F.col("_len") == 0, F.lit("empty"))
        .when(F.col("modified_at") < F.col("_run_start"), F.lit("older_than_run"))
        .when(F.col("batch_no") >= F.col("_first_gap"), F.lit("after_last_batch"))
    )
    return out.select(
        "folder", "fragment_id", "name", F.col("batch_no").cast("long").alias("batch_no"), "modified_at",
        reason.alias("reason"),
    ).filter(F.col("reason").isNotNull())


def stale_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch files left in a folder by an earlier, larger export run, with the reason."""
    return stale_files(load(spark, data_dir, "fragments"))


# ----------------------------------------------------------------------------- reference SQL
# DuckDB statement of the natural-order merge, over the fragments table as a view.

MERGE_BATCH_FOLDERS_SQL = """
WITH k AS (SELECT * FROM fragments
           WHERE entry_type = 'file' AND content IS NOT NULL AND length(content) > 0
             AND NOT starts_with(name, '.') AND NOT starts_with(name, '_')),
p AS (SELECT *,
             CASE WHEN regexp_matches(name, '[0-9]') THEN regexp_extract(name, '^(.*?)([0-9]+)([^0-9]*)$', 1)
                  ELSE name END AS prefix,
             CASE WHEN regexp_matches(name, '[0-9]')
                  THEN ltrim(regexp_extract(name, '^(.*?)([0-9]+)([^0-9]*)$', 2), '0') END AS digits
      FROM k)
SELECT folder,
       row_number() OVER (PARTITION BY folder
                          ORDER BY prefix, length(digits) NULLS FIRST, digits NULLS FIRST, name, fragment_id) AS ordinal,
       name, content
FROM p
"""
