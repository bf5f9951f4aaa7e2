"""Target-table jobs: guard against existing keys, load new rows, export and check the target.

The target holds typed contract columns plus a unique ``RowId``. Its business key is
``(HTSNum, Chapter99, TariffType, CountryofOrigin)``; earlier loads left padded values and empty
strings, so target keys are trimmed and empty strings read as null before they are compared,
null equal to null.

Scale notes: the target is as large as the worksheets, so it is never broadcast. Its keys are
reduced to distinct values first (a partial aggregate), then an anti-join with null-safe
equality runs as a sort-merge join whose skewed partitions adaptive execution splits. Work-item
and heading tables are joined to aggregates of the target, not to its rows, where the contract
allows it.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwright.contract import (
    CONTRACT_COLUMNS,
    DATA_SHEET,
    DATE_COLUMNS,
    DEFAULT_BATCH_SIZE,
    DEFAULT_TABLE,
    DELETION_SHEET,
    KEY_COLUMNS,
    OPEN_END,
    ROW_ID,
)
from sheetwright.functions.cells import cell_code, format_timestamp, pack_cells, unpack_cells
from sheetwright.functions.text import blank_to_null, is_digits, trim_ws
from sheetwright.functions.tuples import scan_values
from sheetwright.operators.dedupe import keep_first
from sheetwright.operators.export import insert_statements, typed_tuple
from sheetwright.operators.joins import bind_lookup
from sheetwright.operators.numbering import assign_batches, dense_number
from sheetwright.plans import reference_sql as R
from sheetwright.plans import worksheets as wsq
from sheetwright.plans.rows_files import classified_lines, file_tuples
from sheetwright.session import materialize, write_and_reread
from sheetwright.sources.tables import load

ROW_KEY = ("workbook_id", "row_no")
TARGET_COLUMNS = (ROW_ID, *CONTRACT_COLUMNS)


# ----------------------------------------------------------------------------- building blocks


def target_keys(target: DataFrame) -> DataFrame:
    """Distinct business keys of the target, trimmed, empty strings as null."""
    return target.select(*[blank_to_null(F.col(k)).alias(k) for k in KEY_COLUMNS]).distinct()


def key_match(left: DataFrame, right: DataFrame) -> Column:
    """Business keys equal column by column, null equal to null."""
    cond = left[KEY_COLUMNS[0]].eqNullSafe(right[KEY_COLUMNS[0]])
    for k in KEY_COLUMNS[1:]:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def cleansed_survivors(sheet_rows: DataFrame) -> DataFrame:
    """Keep-first survivors of every workbook, cleansed."""
    return wsq.cleansed(wsq.survivors(wsq.contract_rows(sheet_rows)))


def new_rows(sheet_rows: DataFrame, target: DataFrame) -> DataFrame:
    """Cleansed survivors whose business key the target does not hold."""
    rows = cleansed_survivors(sheet_rows)
    keys = target_keys(target)
    return rows.join(keys, key_match(rows, keys), "left_anti")


def tuples_in_target(tuples: DataFrame, target: DataFrame) -> DataFrame:
    """Tuples of ten values, in contract order, whose business key the target holds, with that key."""
    values = tuples.withColumn("_values", scan_values("tuple")).filter(F.size("_values") == len(CONTRACT_COLUMNS))
    keyed = values.select(*tuples.columns, *[
        blank_to_null(F.get(F.col("_values.text"), F.lit(CONTRACT_COLUMNS.index(k)))).alias(k) for k in KEY_COLUMNS])
    keys = target_keys(target)
    order = [c for c in CONTRACT_COLUMNS if c in KEY_COLUMNS]
    return keyed.join(keys, key_match(keyed, keys), "left_semi").select(*tuples.columns, *order)


def row_changes(rows: DataFrame, target: DataFrame) -> DataFrame:
    """``(workbook_id, row_no, RowId, changed)``: rows that differ from the target row of their key.

    Of several target rows with one key, the one with the largest RowId counts. ``changed`` names the
    differing columns outside the key, in contract order. Target text is trimmed, empty text null,
    dates are compared to the second, and an export date of 1900-01-01 counts as none.
    """
    others = [c for c in CONTRACT_COLUMNS if c not in KEY_COLUMNS]

    def compared(c: str) -> Column:
        value = format_timestamp(F.col(c)) if c in DATE_COLUMNS else blank_to_null(F.col(c))
        return F.nullif(value, F.lit("1900-01-01 00:00:00")) if c == "ExportDate" else value

    latest = target.select(ROW_ID, *trimmed_keys(target), F.struct(*[compared(c).alias(c) for c in others]).alias("held")).groupBy(
        *KEY_COLUMNS).agg(F.max(ROW_ID).alias(ROW_ID), F.max_by("held", ROW_ID).alias("held"))
    differs = F.filter(F.array(*[
        F.when(~compared(c).eqNullSafe(F.col(f"held.{c}")), F.lit(c)) for c in others]), lambda c: c.isNotNull())
    matched = rows.join(latest, key_match(rows, latest)).select(
        *[rows[c] for c in (*ROW_KEY, *others)], latest[ROW_ID], latest["held"])
    return matched.select(*ROW_KEY, ROW_ID, differs.alias("changed")).filter(F.size("changed") > 0)


def workbook_changes(workbooks: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Cleansed rows of the data and deletion sheets of all ``workbooks``, as changes to the target.

    ``at`` orders them: arrival (null first), workbook, deletions before data, row. ``inserts`` tells a
    data row from a deletion. ``usable`` rows have a whole business key and, to insert, both dates.
    A workbook listed several times arrives at its earliest time.
    """
    books = workbooks.groupBy("workbook_id").agg(F.min("received_at").alias("received_at"))

    def changes(sheet: str) -> DataFrame:
        rows = wsq.ws.read_workbooks(sheet_rows, sheet=sheet, workbooks=books, carry=("received_at",))
        return wsq.cleansed(rows, carry=("received_at",)).withColumn("inserts", F.lit(sheet == DATA_SHEET))

    needed = [F.col(k).isNotNull() for k in KEY_COLUMNS]
    dated = F.col("StartEffDate").isNotNull() & F.col("EndEffDate").isNotNull()
    return changes(DELETION_SHEET).unionByName(changes(DATA_SHEET)).select(
        F.struct("received_at", "workbook_id", "inserts", "row_no").alias("at"), "workbook_id", "row_no", "inserts",
        reduce(and_, needed, ~F.col("inserts") | dated).alias("usable"), *CONTRACT_COLUMNS)


def last_changes(changes: DataFrame) -> DataFrame:
    """The usable change of each business key that comes last and so decides about it."""
    others = [c for c in CONTRACT_COLUMNS if c not in KEY_COLUMNS]
    last = changes.filter("usable").groupBy(*KEY_COLUMNS).agg(F.max(F.struct("at", *others)).alias("_last"))
    return last.select(*KEY_COLUMNS, "_last.at.workbook_id", "_last.at.row_no", "_last.at.inserts", *[f"_last.{c}" for c in others])


def replayed(decisions: DataFrame, target: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The target after the :func:`last_changes`, and the rows that they removed or replaced.

    Rows whose key no change names stay as they are. A key that is inserted has one row afterwards,
    with its smallest RowId so far or a new one. Removed rows carry the ``workbook_id`` that did it;
    a row that is replaced by an equal one is not among them.
    """
    names = [f"_{k}" for k in KEY_COLUMNS]
    held = target.select(*TARGET_COLUMNS, *[blank_to_null(F.col(k)).alias(n) for k, n in zip(KEY_COLUMNS, names)])
    keys = decisions.select("workbook_id", *[F.col(k).alias(n) for k, n in zip(KEY_COLUMNS, names)])
    touched = write_and_reread(held.join(keys, names))
    kept_ids = touched.groupBy(*[F.col(n).alias(k) for k, n in zip(KEY_COLUMNS, names)]).agg(F.min(ROW_ID).alias(ROW_ID))
    inserted = write_and_reread(decisions.filter("inserts").join(kept_ids, list(KEY_COLUMNS), "left"))
    replaced = inserted.filter(F.col(ROW_ID).isNotNull()).select(*TARGET_COLUMNS)
    added = with_new_row_ids(inserted.filter(F.col(ROW_ID).isNull()), largest_row_id(target))
    after = held.join(keys, names, "left_anti").select(*TARGET_COLUMNS).unionByName(replaced).unionByName(added)
    same = reduce(and_, [touched[c].eqNullSafe(replaced[c]) for c in TARGET_COLUMNS])
    return after, touched.join(replaced, same, "left_anti").select("workbook_id", *TARGET_COLUMNS)


def repaired(target: DataFrame) -> DataFrame:
    """The target without what earlier loads left in it.

    Text is trimmed, empty text becomes null, tariff codes lose a final ``.0`` and then all dots, and an
    open end date without its time gets it. Of rows that are then equal but for their RowId, the one
    with the smallest stays.
    """
    def clean(c: str) -> Column:
        if c == "HTSNum":
            code = F.regexp_replace(blank_to_null(F.col(c)), r"^([0-9]+)\.0\z", "$1")
            return blank_to_null(F.replace(code, F.lit("."), F.lit("")))
        if c == "EndEffDate":
            day = F.lit(OPEN_END[:10]).cast("timestamp_ntz")
            return F.when(F.col(c) == day, F.lit(OPEN_END).cast("timestamp_ntz")).otherwise(F.col(c))
        return F.col(c) if c in DATE_COLUMNS else blank_to_null(F.col(c))

    rows = target.select(ROW_ID, *[clean(c).alias(c) for c in CONTRACT_COLUMNS])
    return keep_first(rows, CONTRACT_COLUMNS, [ROW_ID]).select(*TARGET_COLUMNS)


def with_new_row_ids(rows: DataFrame, base: int) -> DataFrame:
    """Give rows RowIds ``base + k``, k = 1..m in ``(workbook_id, row_no)`` order."""
    numbered = dense_number(materialize(rows), order=list(ROW_KEY), out="_k")
    return numbered.select((F.col("_k") + F.lit(base)).cast("long").alias(ROW_ID), *CONTRACT_COLUMNS)


def largest_row_id(target: DataFrame) -> int:
    value = target.agg(F.max(ROW_ID)).first()[0]
    return int(value) if value is not None else 0


def merged_target(sheet_rows: DataFrame, target: DataFrame) -> DataFrame:
    """The whole target after appending the new rows with fresh RowIds."""
    added = with_new_row_ids(new_rows(sheet_rows, target), largest_row_id(target))
    return target.select(*TARGET_COLUMNS).unionByName(added)


def item_headings(work_items: DataFrame, heading_targets: DataFrame) -> DataFrame:
    """Each work item's headings with the country and tariff type its target rows must carry.

    A heading whose work item is unknown keeps null settings, so no target row matches it.
    """
    headings = heading_targets.dropDuplicates(["work_item_id", "Chapter99"])
    items = work_items.select("work_item_id", "country", "tariff_type")
    return headings.join(items, "work_item_id", "left")


def item_rows(work_items: DataFrame, heading_targets: DataFrame, target: DataFrame) -> DataFrame:
    """Target rows of each work item: one of its headings, its country and its tariff type.

    The item headings are a small lookup: broadcast after counting, or joined by RowId bucket
    beyond the limit, so a heading that holds many target rows never lands in one task.
    """
    wanted = item_headings(work_items, heading_targets).select(
        F.col("Chapter99"), F.col("country").alias("_country"), F.col("tariff_type").alias("_type"), "work_item_id"
    )
    rows = target.withColumn("_country", trim_ws(F.col("CountryofOrigin"))).withColumn(
        "_type", trim_ws(F.col("TariffType"))
    )
    joined = bind_lookup(rows, wanted, ["Chapter99", "_country", "_type"], F.floor(F.col(ROW_ID) / F.lit(1 << 16)))
    return joined.select("work_item_id", *TARGET_COLUMNS)


def heading_counts(work_items: DataFrame, heading_targets: DataFrame, target: DataFrame) -> DataFrame:
    """Per heading target, the target rows that match it, against the expected count."""
    counted = target.groupBy(
        F.col("Chapter99"),
        trim_ws(F.col("CountryofOrigin")).alias("country"),
        trim_ws(F.col("TariffType")).alias("tariff_type"),
    ).agg(F.count("*").alias("_n"))
    wanted = item_headings(work_items, heading_targets)
    joined = wanted.join(counted, ["Chapter99", "country", "tariff_type"], "left")
    actual = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return joined.select(
        "work_item_id", "Chapter99", "expected_rows", actual.alias("actual"),
        (actual == F.col("expected_rows")).alias("passed"),
    )


def open_ended(end: Column) -> Column:
    return end.eqNullSafe(F.lit(OPEN_END).cast("timestamp_ntz"))


def sentinel_rows(rows: DataFrame) -> DataFrame:
    """Rows whose end date is not the open end, with the kind of deviation."""
    end = F.col("EndEffDate")
    return rows.filter(~open_ended(end)).select(
        "work_item_id", ROW_ID, "EndEffDate",
        F.when(end == F.lit("9999-12-31 00:00:00").cast("timestamp_ntz"), F.lit("date_only"))
        .otherwise(F.lit("other")).alias("kind"),
    )


def trimmed_keys(target: DataFrame) -> list[Column]:
    return [blank_to_null(F.col(k)).alias(k) for k in KEY_COLUMNS]


def duplicate_keys(target: DataFrame) -> DataFrame:
    """Business keys held by two or more target rows."""
    return (
        target.groupBy(*trimmed_keys(target))
        .agg(F.count("*").alias("n"), F.min(ROW_ID).alias("first_row_id"))
        .filter(F.col("n") >= 2)
    )


def dotted_rows(target: DataFrame) -> DataFrame:
    """Target rows whose HTSNum is not one or more ASCII digits."""
    hts = F.col("HTSNum")
    return target.filter(~is_digits(hts)).select(
        ROW_ID, "HTSNum", F.coalesce(hts.contains("."), F.lit(False)).alias("has_dot")
    )


# ----------------------------------------------------------------------------- queries


def insert_only_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed survivors whose business key is not already in the target."""
    return new_rows(load(spark, data_dir, "sheet_rows"), load(spark, data_dir, "hts_additional"))


def existing_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook: survivors, those already in the target by key, and those that are new."""
    rows = cleansed_survivors(load(spark, data_dir, "sheet_rows"))
    keys = target_keys(load(spark, data_dir, "hts_additional")).withColumn("_hit", F.lit(True))
    flagged = rows.join(keys, key_match(rows, keys), "left").select(rows["workbook_id"], "_hit")
    out = flagged.groupBy("workbook_id").agg(
        F.count("*").alias("rows"), F.count_if(F.col("_hit").isNotNull()).alias("existing")
    )
    return out.withColumn("new", F.col("rows") - F.col("existing"))


def rows_file_target_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rows file, the tuples whose business key is already in the target."""
    tuples = file_tuples(classified_lines(load(spark, data_dir, "rows_files"))).withColumnRenamed("k", "row_id")
    return tuples_in_target(tuples, load(spark, data_dir, "hts_additional"))


def skipped_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worksheet rows that a load skips because the target has their key, although they differ from it."""
    return row_changes(cleansed_survivors(load(spark, data_dir, "sheet_rows")), load(spark, data_dir, "hts_additional"))


def merge_new_rows_into_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole target after loading the new worksheet rows with fresh RowIds."""
    return merged_target(load(spark, data_dir, "sheet_rows"), load(spark, data_dir, "hts_additional"))


def backup_target_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target as it stands, every column unchanged, to be written as a dated backup."""
    return load(spark, data_dir, "hts_additional").select(*TARGET_COLUMNS)


def target_batches(target: DataFrame, size: int = DEFAULT_BATCH_SIZE, table: str = DEFAULT_TABLE) -> DataFrame:
    """A typed table in RowId order as INSERT statements of ``size`` rows, RowId included."""
    rows = target.select(*TARGET_COLUMNS)
    tupled = rows.select(ROW_ID, typed_tuple(rows, CONTRACT_COLUMNS, leading=ROW_ID).alias("tuple"))
    numbered = assign_batches(dense_number(tupled, order=[ROW_ID], out="_k"), size, row_id="_k")
    return insert_statements(numbered, [], row_id="_k", table=table, columns=TARGET_COLUMNS)


def table_insert_batches(spark: SparkSession, data_dir: str, size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """The target as INSERT statements of 712 rows, RowId included."""
    return target_batches(load(spark, data_dir, "hts_additional"), size)


def broken_load_rules() -> Column:
    """Names of the load rules that a cleansed row breaks, in order."""
    return F.filter(
        F.array(
            F.when(~is_digits(F.col("HTSNum")), F.lit("hts_not_digits")),
            F.when(~open_ended(F.col("EndEffDate")), F.lit("end_not_open")),
        ),
        lambda x: x.isNotNull(),
    )


def load_rule_failures(rows: DataFrame) -> DataFrame:
    """Rows breaking a load rule, with the failed rules in order."""
    return rows.withColumn("reasons", broken_load_rules()).filter(F.size("reasons") > 0)


def judged_rows(rows: DataFrame, target: DataFrame) -> DataFrame:
    """Contract rows of workbooks that load one after another, with what becomes of each.

    ``outcome`` is the first that applies: ``repeated`` within its workbook, ``quarantined`` for the
    rules in ``reasons``, ``known`` if the target or an earlier workbook has its key, else ``loaded``.
    Loaded rows get the next free RowIds in ``(workbook_id, row_no)`` order. Cleansed values are there
    for all rows but repeated ones.
    """
    kept = write_and_reread(wsq.cleansed(wsq.survivors(rows)).withColumn("reasons", broken_load_rules()))
    fit = kept.filter(F.size("reasons") == 0)
    keys = target_keys(target)
    fresh = fit.join(keys, key_match(fit, keys), "left_anti")
    # Of the workbooks that bring a new key, the first loads all its rows with it.
    first = fresh.groupBy(*KEY_COLUMNS).agg(F.min("workbook_id").alias("_first"))
    loaded = fresh.join(first, [key_match(fresh, first), fresh["workbook_id"] == first["_first"]], "left_semi").select(*ROW_KEY)
    numbered = dense_number(materialize(loaded), order=list(ROW_KEY), out="_k").select(
        *ROW_KEY, (F.col("_k") + F.lit(largest_row_id(target))).cast("long").alias(ROW_ID))
    outcome = (F.when(F.col("reasons").isNull(), F.lit("repeated")).when(F.size("reasons") > 0, F.lit("quarantined"))
               .when(F.col(ROW_ID).isNull(), F.lit("known")).otherwise(F.lit("loaded")))
    return rows.select(*ROW_KEY).join(kept, list(ROW_KEY), "left").join(numbered, list(ROW_KEY), "left").select(
        *ROW_KEY, outcome.alias("outcome"), ROW_ID, "reasons", *CONTRACT_COLUMNS)


def validate_load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed survivors that break the load rules, with their reasons."""
    rows = cleansed_survivors(load(spark, data_dir, "sheet_rows"))
    return load_rule_failures(rows).select(*ROW_KEY, "reasons")


def load_heading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per heading target, survivors of the item's workbooks with that cleansed heading."""
    books = load(spark, data_dir, "workbooks").filter(F.col("work_item_id").isNotNull())
    rows = wsq.ws.read_workbooks(load(spark, data_dir, "sheet_rows"), workbooks=books, carry=("work_item_id",))
    packed = pack_cells(rows, CONTRACT_COLUMNS)
    kept = keep_first(packed, ["workbook_id", "work_item_id", *wsq.PACKED], ["row_no"])
    counted = (
        unpack_cells(kept, CONTRACT_COLUMNS).select("work_item_id", cell_code(F.col("Chapter99")).alias("Chapter99"))
        .groupBy("work_item_id", "Chapter99")
        .agg(F.count("*").alias("_n"))
    )
    headings = load(spark, data_dir, "heading_targets").dropDuplicates(["work_item_id", "Chapter99"])
    joined = headings.join(counted, ["work_item_id", "Chapter99"], "left")
    actual = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return joined.select(
        "work_item_id", "Chapter99", "expected_rows", actual.alias("actual"),
        (actual == F.col("expected_rows")).alias("passed"),
    )


def _post_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        load(spark, data_dir, "work_items"),
        load(spark, data_dir, "heading_targets"),
        load(spark, data_dir, "hts_additional"),
    )


def rows_per_heading_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per heading target, the deployed target rows against the expected count."""
    return heading_counts(*_post_tables(spark, data_dir))


def end_date_sentinel_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each work item's target rows whose end date is not 9999-12-31 23:59:59."""
    return sentinel_rows(item_rows(*_post_tables(spark, data_dir)))


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business keys held by more than one target row."""
    return duplicate_keys(load(spark, data_dir, "hts_additional"))


def dotted_hts_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target rows whose HTSNum is not digits only."""
    return dotted_rows(load(spark, data_dir, "hts_additional"))


CHECKS = ("heading_counts", "end_date", "duplicates", "dotted_hts")


def acceptance(work_items: DataFrame, heading_targets: DataFrame, target: DataFrame) -> DataFrame:
    """PASS/FAIL per work item and check, and overall.

    The work items' rows are grouped by business key once; the groups give all checks but the
    heading counts. Rows without an end date or a tariff code fail the checks of these.
    """
    rows = item_rows(work_items, heading_targets, target)
    headings = (
        heading_counts(work_items, heading_targets, target)
        .groupBy("work_item_id").agg(F.count_if(~F.col("passed")).alias("heading_counts"))
    )
    keys = rows.groupBy("work_item_id", *trimmed_keys(rows)).agg(
        F.count("*").alias("_n"), F.count_if(~open_ended(F.col("EndEffDate"))).alias("_ends"),
        F.count_if(~is_digits(F.col("HTSNum"))).alias("_dotted"))
    by_rows = keys.groupBy("work_item_id").agg(
        F.sum("_ends").alias("end_date"), F.count_if(F.col("_n") >= 2).alias("duplicates"), F.sum("_dotted").alias("dotted_hts"))
    per_item = (
        work_items.select("work_item_id")
        .join(headings, "work_item_id", "left")
        .join(by_rows, "work_item_id", "left")
        .fillna(0, subset=list(CHECKS))
    )
    overall = sum((F.col(c) for c in CHECKS[1:]), F.col(CHECKS[0]))
    items = [F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("failures")) for c in CHECKS]
    items.append(F.struct(F.lit("overall").alias("check"), overall.cast("long").alias("failures")))
    long = per_item.select("work_item_id", F.inline(F.array(*items)))
    return long.withColumn("passed", F.col("failures") == 0)


def acceptance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-deployment checks rolled up into PASS or FAIL per work item and check."""
    return acceptance(*_post_tables(spark, data_dir))


# ----------------------------------------------------------------------------- reference SQL
# DuckDB statements of what some of the queries above return, over the tables as views.

BACKUP_TARGET_SNAPSHOT_SQL = "SELECT * FROM hts_additional"

DOTTED_HTS_CHECK_SQL = """
SELECT RowId, HTSNum, coalesce(contains(HTSNum, '.'), false) AS has_dot
FROM hts_additional WHERE NOT coalesce(regexp_full_match(HTSNum, '[0-9]+'), false)
"""

DUPLICATE_KEY_CHECK_SQL = f"""
SELECT HTSNum, Chapter99, TariffType, CountryofOrigin, count(*) AS n, min(RowId) AS first_row_id
FROM (SELECT RowId, {R.KEY_TRIMMED} FROM hts_additional) t
GROUP BY HTSNum, Chapter99, TariffType, CountryofOrigin HAVING count(*) >= 2
"""

_ITEM_HEADINGS = """
SELECT h.work_item_id, h.Chapter99, h.expected_rows, w.country, w.tariff_type
FROM (SELECT DISTINCT work_item_id, Chapter99, expected_rows FROM heading_targets) h
LEFT JOIN work_items w USING (work_item_id)
"""

_ITEM_ROWS = f"""
SELECT i.work_item_id, t.*
FROM hts_additional t JOIN ({_ITEM_HEADINGS}) i
  ON t.Chapter99 = i.Chapter99 AND trim(t.CountryofOrigin, {R.WS}) = i.country
 AND trim(t.TariffType, {R.WS}) = i.tariff_type
"""

ROWS_PER_HEADING_CHECK_SQL = f"""
SELECT i.work_item_id, i.Chapter99, i.expected_rows, count(t.RowId) AS actual,
       count(t.RowId) = i.expected_rows AS passed
FROM ({_ITEM_HEADINGS}) i LEFT JOIN hts_additional t
  ON t.Chapter99 = i.Chapter99 AND trim(t.CountryofOrigin, {R.WS}) = i.country
 AND trim(t.TariffType, {R.WS}) = i.tariff_type
GROUP BY i.work_item_id, i.Chapter99, i.expected_rows
"""

END_DATE_SENTINEL_CHECK_SQL = f"""
SELECT work_item_id, RowId, EndEffDate,
       CASE WHEN EndEffDate = TIMESTAMP '9999-12-31 00:00:00' THEN 'date_only' ELSE 'other' END AS kind
FROM ({_ITEM_ROWS}) r WHERE EndEffDate <> TIMESTAMP '9999-12-31 23:59:59'
"""

ACCEPTANCE_REPORT_SQL = f"""
WITH r AS ({_ITEM_ROWS}),
hc AS (SELECT work_item_id, count(*) FILTER (WHERE NOT passed) AS f FROM ({ROWS_PER_HEADING_CHECK_SQL}) x GROUP BY 1),
ed AS (SELECT work_item_id, count(*) AS f FROM r WHERE EndEffDate <> TIMESTAMP '9999-12-31 23:59:59' GROUP BY 1),
dk AS (SELECT work_item_id, count(*) AS f FROM (
         SELECT work_item_id FROM (SELECT work_item_id, {R.KEY_TRIMMED} FROM r) k
         GROUP BY work_item_id, HTSNum, Chapter99, TariffType, CountryofOrigin HAVING count(*) >= 2) g GROUP BY 1),
dh AS (SELECT work_item_id, count(*) AS f FROM r WHERE NOT coalesce(regexp_full_match(HTSNum, '[0-9]+'), false) GROUP BY 1),
b AS (SELECT w.work_item_id, coalesce(hc.f, 0) AS hc, coalesce(ed.f, 0) AS ed, coalesce(dk.f, 0) AS dk,
             coalesce(dh.f, 0) AS dh
      FROM work_items w LEFT JOIN hc USING (work_item_id) LEFT JOIN ed USING (work_item_id)
      LEFT JOIN dk USING (work_item_id) LEFT JOIN dh USING (work_item_id))
SELECT work_item_id, "check", failures, failures = 0 AS passed FROM (
  SELECT work_item_id, 'heading_counts' AS "check", hc AS failures FROM b UNION ALL
  SELECT work_item_id, 'end_date', ed FROM b UNION ALL
  SELECT work_item_id, 'duplicates', dk FROM b UNION ALL
  SELECT work_item_id, 'dotted_hts', dh FROM b UNION ALL
  SELECT work_item_id, 'overall', hc + ed + dk + dh FROM b) u
"""
