"""Removing lines that repeat, exactly or within one edit, anywhere in the corpus.

Near-equal lines are found by partition: cut in two halves, two lines one edit apart agree on
one half. The half that differs is cut again the same way, so that lines meet only if they agree
on all but a quarter. Texts that share long boilerplate then no longer meet in one place, as
they would on a common half. The keys include the line length the cut was made for; a line is
looked up under its own length and the next shorter one. Lines that meet are verified with a
banded edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwright.llm.text import let
from sheetwright.session import write_and_reread
from sheetwright.sources.tables import load

PARTS = 4
# A line repeated more often than one in this many lines sends its keys from one place only.
# At most this many lines can be that frequent, which bounds the table that is broadcast.
FREQUENT_SHARE = 100_000
# Larger groups of lines that agree on all but a part are matched by that part's characters.
PAIRED_LINES = 40
BROADCAST_ROWS = 1_000_000


def _cut(length: Column, i: Column) -> Column:
    return F.floor(length * i / PARTS).cast("int")


def line_keys(line: Column) -> Column:
    """``(key, length, part)`` of a line: hashes of all but one part, for its length and one less."""
    def key(length: Column, i: Column) -> Column:
        start, rest = _cut(length, i), length - _cut(length, i + 1)
        return F.struct(F.xxhash64(F.left(line, start), F.right(line, rest), length, i).alias("key"),
                        length.alias("length"), i.alias("part"))

    parts = F.array(*[F.lit(i) for i in range(PARTS)])
    return let(F.length(line), lambda n: F.concat(
        F.transform(parts, lambda i: key(n, i)), F.transform(parts, lambda i: key(n - 1, i))))


def _small(df: DataFrame) -> DataFrame:
    df = write_and_reread(df)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _near_lines(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """Hashes ``h`` of the lines that are one edit away from a line that occurs earlier."""
    total = firsts.agg(F.sum("copies")).first()[0] or 0
    frequent = F.broadcast(firsts.filter(F.col("copies") > max(1, total // FREQUENT_SHARE)).select(F.col("h").alias("fh"), "at"))
    once = lines.join(frequent, F.col("h") == F.col("fh"), "left").filter(
        "fh is null or at = struct(doc_id, line_no)")
    by_key = Window.partitionBy("key")
    meet = write_and_reread(
        once.select("h", F.explode(line_keys(F.col("line"))).alias("k")).select("h", "k.key", "k.length", "k.part")
        .withColumn("low", F.min("h").over(by_key)).withColumn("top", F.max("h").over(by_key))
        .filter("low <> top").drop("low", "top").distinct())
    wanted = _small(meet.select("h").distinct())
    texts = write_and_reread(once.join(wanted, "h", "left_semi").groupBy("h").agg(F.first("line").alias("line"))
                             .join(firsts, "h").select("h", "line", "at"))
    members = write_and_reread(meet.join(texts, "h").withColumn("together", F.count("*").over(by_key)))

    few = members.filter(F.col("together") <= PAIRED_LINES)
    x, y = few.select("key", F.col("at").alias("x_at"), F.col("line").alias("x_line")), few
    paired = y.join(x, "key").filter((F.col("x_at") < F.col("at")) & F.levenshtein("x_line", "line", 1).between(0, 1)).select("h")

    # In a large group only the differing part can have the edit. Parts of one length that agree
    # without the character at one position are one edit apart; so are a part and a longer one
    # that equals it without some character. Both are found by grouping, without pairs.
    start = _cut(F.col("length"), F.col("part"))
    inner = F.length("line") - (F.col("length") - _cut(F.col("length"), F.col("part") + 1)) - start
    many = members.filter(F.col("together") > PAIRED_LINES).select(
        "h", "at", "key", F.expr("length(line) > length").alias("longer"), F.substring("line", start + 1, inner).alias("r"))
    without = many.filter(F.length("r") > 0).select("h", "at", "key", "longer", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("r")),
        lambda p: F.struct(p.alias("p"), F.concat(F.left("r", p - 1), F.substring("r", p + 1, F.length("r"))).alias("v")))).alias("e")
    ).select("h", "at", "key", "longer", "e.*")
    replaced = without.withColumn("first", F.min("at").over(Window.partitionBy("key", "longer", "p", "v"))).filter("first < at").select("h")
    both = without.filter("longer").select("h", "at", "key", "v", "longer").union(
        many.filter("not longer").select("h", "at", "key", F.col("r").alias("v"), "longer"))
    part = Window.partitionBy("key", "v")
    inserted = both.withColumn("other", F.when(F.col("longer"), F.min(F.when(~F.col("longer"), F.col("at"))).over(part))
                               .otherwise(F.min(F.when(F.col("longer"), F.col("at"))).over(part))).filter("other < at").select("h")
    return paired.union(replaced).union(inserted).distinct()


def dedupe_lines(docs: DataFrame, shortest: int = 20) -> DataFrame:
    """``docs`` with ``text`` lacking its repeated lines, and ``n_lines`` and ``n_removed`` added.

    A line of at least ``shortest`` characters goes if an equal line, or one within one edit,
    comes before it by ``(doc_id, line number)``; shorter lines stay. The other columns are
    unchanged. A null text stays null and has no lines; a text that loses all its lines becomes
    empty. Rows that share a ``doc_id`` count as one document with the same lines. Equal lines are
    recognised by 64-bit hashes. An empty table gives an empty result.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).filter(
        F.length("line") >= shortest).withColumn("h", F.xxhash64("line"))
    seen = write_and_reread(lines.select("doc_id", "line_no", "h"))
    firsts = write_and_reread(seen.groupBy("h").agg(F.min(F.struct("doc_id", "line_no")).alias("at"), F.count("*").alias("copies")))
    near = write_and_reread(_near_lines(lines, firsts)).withColumn("near", F.lit(True))
    judged = firsts.join(near, "h", "left").filter("copies > 1 or near")
    gone = seen.join(judged, "h").filter(F.col("near").isNotNull() | (F.struct("doc_id", "line_no") != F.col("at")))
    gone = gone.groupBy(F.col("doc_id").alias("_of")).agg(F.collect_set("line_no").alias("_gone"))
    parts = F.split("text", "\n")
    kept = let(parts, lambda x: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("_gone")), lambda i: F.get(x, i)), "\n"))
    return docs.drop("n_lines", "n_removed").join(gone, F.col("doc_id") == F.col("_of"), "left").withColumns({
        "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(parts)).cast("long"),
        "n_removed": F.coalesce(F.size("_gone"), F.lit(0)).cast("long"),
        "text": F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept)}).drop("_of", "_gone")


def deduped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's ``documents`` without repeated lines, with the number of lines removed."""
    return dedupe_lines(load(spark, data_dir, "documents").select("doc_id", "text"))
