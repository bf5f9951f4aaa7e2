"""Cell-level expressions: blanks, code text, date text, timestamps and T-SQL literals.

A worksheet cell is ``struct<kind, text, num, ts, flag>`` where ``kind`` is ``text``,
``number``, ``datetime`` or ``bool`` and only the matching field is set; a null struct is an
empty cell. Every function here builds a plain Catalyst expression, so rendering runs inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetwright.contract import DEFAULT_NA_TOKENS
from sheetwright.functions.text import WS_CLASS, sql_text_literal, trim_ws

TEXT, NUMBER, DATETIME, BOOL = "text", "number", "datetime", "bool"

CELL_TYPE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("num", T.DoubleType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("flag", T.BooleanType()),
    ]
)

# Accepted date text after trimming, whole string: yyyy-M-d with an optional H:m:s, and M/d/yyyy
# with an optional H:m. Fields have one or two digits, the year four; date and time are
# separated by one or more whitespace characters; month comes before day.
_ONE_DIGIT = r"(?<![0-9])([0-9])(?![0-9])"
_US_WITH_TIME = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$"
_US_DATE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"
_ISO_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})$"
_DATE_START = r"^[0-9]{1,4}[-/][0-9]"
_CANONICAL = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

TWO_POW_63 = 9.223372036854775807e18


def _kind(cell: Column) -> Column:
    return cell.getField("kind")


# Separates cells in packed rows; text that holds it is kept beside them.
_SEPARATOR = "\x1f"


def _cell_code(cell: Column) -> Column:
    """A kind's first letter and the value as text; null if these would not give the cell back."""
    kind, text, num, ts, flag = (cell.getField(f) for f in CELL_TYPE.fieldNames())
    only = ((text.isNull() | (kind == TEXT)) & (num.isNull() | (kind == NUMBER))
            & (ts.isNull() | (kind == DATETIME)) & (flag.isNull() | (kind == BOOL)))
    return (
        F.when(~only, F.lit(None).cast("string"))
        .when((kind == TEXT) & ~F.contains(text, F.lit(_SEPARATOR)), F.concat(F.lit("t"), text))
        # Adding zero makes -0 and 0 equal, as they are in grouping.
        .when(kind == NUMBER, F.concat(F.lit("n"), (num + F.lit(0.0)).cast("string")))
        .when((kind == DATETIME) & F.year(ts).between(1, 9999), F.concat(F.lit("d"), ts.cast("string")))
        .when(kind == BOOL, F.concat(F.lit("b"), flag.cast("string")))
    )


def pack_cells(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace cell columns by ``_packed``, one text that takes about a quarter of their memory, and
    ``_unpacked``, the cells that the text cannot hold (null in nearly all rows).

    Two rows have equal cells exactly if they have equal ``_packed`` and ``_unpacked``.
    """
    others = [c for c in rows.columns if c not in columns]
    coded = rows.select(*others, F.array(*columns).alias("_cells")).withColumn("_codes", F.transform("_cells", _cell_code))
    rest = F.transform("_cells", lambda c, i: F.when(F.get("_codes", i).isNull(), c))
    return coded.select(*others, F.array_join("_codes", _SEPARATOR, "").alias("_packed"), rest.alias("_rest")).select(
        *others, "_packed", F.when(F.exists("_rest", lambda c: c.isNotNull()), F.col("_rest")).alias("_unpacked"))


def unpack_cells(packed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows given to :func:`pack_cells`, with their cell ``columns``."""
    def cell(code: Column, i: Column) -> Column:
        kind, value = F.substring(code, 1, 1), F.substring(code, 2, 1 << 30)
        values = {TEXT: value, NUMBER: value.try_cast("double"), DATETIME: value.try_cast("timestamp_ntz"), BOOL: value.try_cast("boolean")}
        names = F.create_map(*[F.lit(x) for k in values for x in (k[0], k)])
        held = F.struct(names[kind].alias("kind"), *[
            F.when(kind == k[0], v).alias(f) for f, (k, v) in zip(CELL_TYPE.fieldNames()[1:], values.items())])
        return F.coalesce(F.get("_unpacked", i), F.when(code != "", held))

    others = [c for c in packed.columns if c not in ("_packed", "_unpacked")]
    cells = packed.select(*others, F.transform(F.split("_packed", _SEPARATOR, -1), cell).alias("_cells"))
    return cells.select(*others, *[F.get("_cells", F.lit(i)).alias(c) for i, c in enumerate(columns)])


def cell_is_blank(cell: Column) -> Column:
    """Missing: an empty cell, a NaN number, or text that is empty or only whitespace.

    Zero, ``False``, datetimes and texts such as ``NA`` are present.
    """
    kind = _kind(cell)
    present = (
        ((kind == TEXT) & (trim_ws(cell.getField("text")) != F.lit("")))
        | ((kind == NUMBER) & ~F.isnan(cell.getField("num")))
        | ((kind == DATETIME) & cell.getField("ts").isNotNull())
        | ((kind == BOOL) & cell.getField("flag").isNotNull())
    )
    return ~F.coalesce(present, F.lit(False))


def cell_is_blank_na(cell: Column, na_tokens: tuple[str, ...] = DEFAULT_NA_TOKENS) -> Column:
    """As :func:`cell_is_blank`, and also text equal to an NA token, exactly and untrimmed."""
    token = (_kind(cell) == TEXT) & cell.getField("text").isin(list(na_tokens))
    return cell_is_blank(cell) | F.coalesce(token, F.lit(False))


def _decimal_text(a: Column) -> Column:
    """Shortest round-trip decimal of a positive double in plain notation, of any size.

    The digits come from scientific notation, with 16 digits where these give the number back
    and 17 otherwise; the point is then placed by the exponent. Java writes the smallest
    subnormal numbers with two digits, which are kept.
    """
    short = F.format_string("%.15e", a)
    parts = F.split(F.when(short.cast("double") == a, short).otherwise(F.format_string("%.16e", a)), "e")
    digits = F.regexp_replace(F.regexp_replace(parts[0], "[.]", ""), "0+$", "")
    power = parts[1].cast("int")
    whole = F.rpad(digits, F.greatest(power + 1, F.length(digits)), F.lit("0"))
    return (
        F.when(power < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits))
        .when(F.length(digits) <= power + 1, whole)
        .otherwise(F.concat(F.substring(digits, F.lit(1), power + 1), F.lit("."), F.substring(digits, power + 2, F.length(digits))))
    )


def number_text(num: Column) -> Column:
    """Code text of a number: integral values as digits (``850132.0`` -> ``850132``, ``-0`` ->
    ``0``), others in shortest round-trip decimal, plain notation (``8501.32``, ``0.00001``).

    Infinity gives ``inf`` / ``-inf``; NaN and null give null. Integral values below 2^116 have all
    their digits; larger ones are their shortest round-trip digits followed by zeros.
    """
    x = num.cast("double")
    a = F.abs(x)
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    # Both parts are whole doubles below 2^63.
    high = F.floor(a / F.lit(float(1 << 53)))
    low = a - high.cast("double") * F.lit(float(1 << 53))
    digits = high.cast("decimal(19,0)") * F.lit(Decimal(1 << 53)) + low.cast("long")
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .when((x == F.rint(x)) & (a < F.lit(TWO_POW_63)), x.cast("long").cast("string"))
        .when((a >= F.lit(TWO_POW_63)) & (a < F.lit(float(1 << 116))), F.concat(sign, digits.cast("string")))
        .otherwise(F.concat(sign, _decimal_text(a)))
    )


def format_timestamp(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a timestamp, fraction truncated, independent of time zone."""
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19)


def canonical_date_text(trimmed: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of trimmed text in an accepted date format, else null.

    Runs of whitespace become one space and one-digit fields get a leading zero, so the four
    formats reduce to two fixed shapes that are rearranged into one. Only the shape is checked
    here; :func:`parse_date_text` also checks the calendar. Text that does not start like a
    date skips the rewriting.
    """
    s = F.regexp_replace(trimmed, WS_CLASS + "+", " ")
    s = F.regexp_replace(s, _ONE_DIGIT, "0$1")
    s = F.regexp_replace(s, _US_WITH_TIME, "$3-$1-$2 $4:$5:00")
    s = F.regexp_replace(s, _US_DATE, "$3-$1-$2 00:00:00")
    s = F.regexp_replace(s, _ISO_DATE, "$1 00:00:00")
    return F.when(trimmed.rlike(_DATE_START), F.when(s.rlike(_CANONICAL), s))


def parse_date_text(text: Column) -> Column:
    """Timestamp denoted by trimmed text in one of the four accepted formats, else null.

    The fields must form a real calendar date-time: year 0001-9999, month 1-12, hour 0-23,
    minute and second 0-59. A missing time means midnight. The session time zone never matters.
    """
    return canonical_date_text(trim_ws(text)).try_cast("timestamp_ntz")


def cell_date(cell: Column) -> Column:
    """Timestamp of a date cell: datetimes to the second, date text parsed, else null."""
    kind = _kind(cell)
    truncated = format_timestamp(cell.getField("ts")).cast("timestamp_ntz")
    return (
        F.when(kind == DATETIME, truncated)
        .when(kind == TEXT, parse_date_text(cell.getField("text")))
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def cell_code(cell: Column) -> Column:
    """Code text of a code cell: numbers as :func:`number_text`, text trimmed, others null."""
    kind = _kind(cell)
    return (
        F.when(cell_is_blank(cell), F.lit(None).cast("string"))
        .when(kind == NUMBER, number_text(cell.getField("num")))
        .when(kind == TEXT, trim_ws(cell.getField("text")))
        .otherwise(F.lit(None).cast("string"))
    )


def cell_text(cell: Column) -> Column:
    """Cleansed text of a free-text cell: text trimmed, numbers as code text, bools as
    ``True``/``False``, datetimes formatted to the second; blanks give null."""
    kind = _kind(cell)
    return (
        F.when(cell_is_blank(cell), F.lit(None).cast("string"))
        .when(kind == TEXT, trim_ws(cell.getField("text")))
        .when(kind == NUMBER, number_text(cell.getField("num")))
        .when(kind == BOOL, F.when(cell.getField("flag"), F.lit("True")).otherwise(F.lit("False")))
        .when(kind == DATETIME, format_timestamp(cell.getField("ts")))
        .otherwise(F.lit(None).cast("string"))
    )


def datetime_literal(ts: Column) -> Column:
    return F.concat(F.lit("CAST(N'"), format_timestamp(ts), F.lit("' AS DATETIME)"))


def text_literal(text: Column) -> Column:
    """Literal of present text: date text becomes a ``DATETIME`` cast, other text is quoted."""
    t = trim_ws(text)
    cast = datetime_literal(canonical_date_text(t).try_cast("timestamp_ntz"))
    return F.coalesce(cast, sql_text_literal(t))


def cell_literal(cell: Column, blank: str = "N''", detect_dates: Column | bool = True) -> Column:
    """T-SQL literal of a worksheet cell; by default the column it sits in never matters.

    ``detect_dates`` false (or a false boolean column) quotes date text as plain text, for
    callers that only want date text read as dates in their date columns.
    """
    kind = _kind(cell)
    text = cell.getField("text")
    if detect_dates is True:
        text_branch = text_literal(text)
    elif detect_dates is False:
        text_branch = sql_text_literal(trim_ws(text))
    else:
        text_branch = F.when(detect_dates, text_literal(text)).otherwise(sql_text_literal(trim_ws(text)))
    return (
        F.when(cell_is_blank(cell), F.lit(blank))
        .when(kind == DATETIME, datetime_literal(cell.getField("ts")))
        .when(kind == NUMBER, F.concat(F.lit("N'"), number_text(cell.getField("num")), F.lit("'")))
        .when(kind == BOOL, F.when(cell.getField("flag"), F.lit("N'True'")).otherwise(F.lit("N'False'")))
        .when(kind == TEXT, text_branch)
        .otherwise(F.lit(blank))
    )


def value_literal(col: Column, data_type: T.DataType, blank: str = "N''") -> Column:
    """T-SQL literal of a typed column value, picking the branch from the column type."""
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.when(col.isNull(), F.lit(blank)).otherwise(datetime_literal(col))
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return F.when(col.isNull() | F.isnan(col), F.lit(blank)).otherwise(
            F.concat(F.lit("N'"), number_text(col), F.lit("'"))
        )
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        return F.when(col.isNull(), F.lit(blank)).otherwise(
            F.concat(F.lit("N'"), col.cast("string"), F.lit("'"))
        )
    if isinstance(data_type, T.BooleanType):
        return F.when(col.isNull(), F.lit(blank)).when(col, F.lit("N'True'")).otherwise(F.lit("N'False'"))
    text = col.cast("string")
    return F.when(trim_ws(text) != F.lit(""), text_literal(text)).otherwise(F.lit(blank))
