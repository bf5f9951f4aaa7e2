"""SimHash fingerprints of documents and the search for fingerprints a few bits apart.

Every pair of neighbouring words is a term. The bits of its 64-bit hash vote for or against the
bits of the fingerprint, with the term's length as weight, so documents that share most of their
terms have fingerprints that differ in few bits.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwright.llm.text import full_text, let, words
from sheetwright.session import write_and_reread
from sheetwright.sources.tables import load

# Two vote counters share a long: bit i counts in the low half, bit i + 32 in the high half.
_LANES = (1 << 32) + 1
# Documents whose ids fall in one range of this width are placed next to each other by one task.
ID_RANGE = 4096
# Fingerprints with near ones that are broadcast; more are joined with a shuffle.
BROADCAST_ROWS = 1_000_000


def terms(text: Column) -> Column:
    """Hash and weight of each pair of neighbouring words; a single word is a term of its own."""
    return let(words(text), lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.least(F.size(w), F.lit(1)))),
        lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1)).alias("h"), F.least(F.length(x), F.lit(16)).cast("long").alias("w"))))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``(*keys, fingerprint)``, 0 for a text without words; rows with equal keys vote together."""
    votes = texts.select(*keys, F.explode_outer(terms(F.col(text))).alias("t")).select(*keys, "t.h", "t.w")
    counted = votes.groupBy(*keys).agg(F.sum("w").alias("all"), *[
        F.sum(F.shiftrightunsigned("h", i).bitwiseAND(F.lit(_LANES)) * F.col("w")).alias(f"b{i}") for i in range(32)])
    bits = F.lit(0).cast("long")
    for i in range(32):
        low, high = F.col(f"b{i}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"b{i}", 32)
        for at, votes_for in ((i, low), (i + 32, high)):
            value = (1 << at) - (1 << 64 if at == 63 else 0)
            bits = bits.bitwiseOR(F.when(2 * votes_for > F.col("all"), F.lit(value)).otherwise(F.lit(0)).cast("long"))
    return counted.select(*keys, bits.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of two documents' weighted terms, 0 to 1, from the bits that differ."""
    differing = F.bit_count(a.bitwiseXOR(b))
    return F.when(differing == 0, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.cos(differing * (3.141592653589793 / 64))))


def within_radius(prints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs ``(a, b, distance)`` of different fingerprints at most ``radius`` bits apart, a < b.

    The 64 bits are cut into ``blocks``; two such fingerprints agree on ``blocks - radius`` of
    them at least. There is one table for each such choice of blocks, keyed by their bits, and
    fingerprints that meet in a table are compared. Equal fingerprints are taken once, so a
    large group of copies costs as much as one document.
    """
    if not 0 <= radius < blocks <= 64:
        raise ValueError("radius must be below the number of blocks")
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    choices = [sum(c) for c in combinations(masks, blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in choices]
    tables = prints.select("fingerprint").filter("fingerprint is not null").distinct().select("fingerprint", F.posexplode(
        F.transform(F.array(*map(F.lit, signed)), lambda m: F.col("fingerprint").bitwiseAND(m))).alias("choice", "key"))
    x, y = tables.alias("x"), tables.alias("y")
    met = x.join(y, (F.col("x.choice") == F.col("y.choice")) & (F.col("x.key") == F.col("y.key"))
                 & (F.col("x.fingerprint") < F.col("y.fingerprint"))
                 & (F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= radius))
    return met.select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b"),
                      F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))).alias("distance")).distinct()


def near_counts(prints: DataFrame) -> DataFrame:
    """``(fingerprint, n_near)``: how many other rows have a fingerprint within the radius, if any."""
    copies = write_and_reread(prints.groupBy("fingerprint").agg(F.count("*").alias("copies")))
    pairs = within_radius(copies).select(F.explode(F.array(
        F.struct(F.col("a").alias("fingerprint"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("fingerprint"), F.col("a").alias("other")))).alias("p")).select("p.*")
    others = pairs.join(copies.withColumnRenamed("fingerprint", "other"), "other").select("fingerprint", F.col("copies").alias("n"))
    return others.union(copies.filter("copies > 1").select("fingerprint", F.col("copies") - 1)).groupBy("fingerprint").agg(
        F.sum("n").alias("n_near"))


def with_next(docs: DataFrame) -> DataFrame:
    """Each document ``(doc_id, text)`` with ``next_id`` and ``next_text`` of the one after it by ``doc_id``.

    The last is followed by the first. Documents are grouped by id range; the first of every
    range is also sent to the range before it, so no task needs more than its own range.
    """
    ranged = docs.withColumn("_range", F.coalesce(F.floor(F.col("doc_id") / ID_RANGE), F.lit(-(1 << 62))))
    every = Window.orderBy("_range")
    firsts = write_and_reread(ranged.groupBy("_range").agg(F.min("doc_id").alias("_first")))
    last = F.max("_range").over(Window.partitionBy())
    before = write_and_reread(firsts.select(
        F.col("_range").alias("_of"), "_first", F.coalesce(F.lag("_range").over(every), last).alias("_before")))
    placed = ranged.join(before, F.col("_range") == F.col("_of")).select(
        "doc_id", "text", F.explode(F.when(F.col("doc_id").eqNullSafe(F.col("_first")), F.array(
            F.struct(F.col("_range").alias("range"), F.lit(0).alias("extra")),
            F.struct(F.col("_before").alias("range"), F.lit(1).alias("extra"))))
            .otherwise(F.array(F.struct(F.col("_range").alias("range"), F.lit(0).alias("extra"))))).alias("at"))
    order = Window.partitionBy("at.range").orderBy("at.extra", "doc_id", F.xxhash64("text"))
    return placed.select("doc_id", "text", "at", F.lead("doc_id").over(order).alias("next_id"),
                         F.lead("text").over(order).alias("next_text")).filter("at.extra = 0").drop("at")


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint of every document and of a copy whose last quarter comes from the next document.

    In the copy the last ``n_chars div 4`` code points are replaced by the first as many (or
    all) of the next document by ``doc_id``; the last is followed by the first. ``near_edited``
    and ``near_next`` are the :func:`likeness` to the copy's and to the next document's
    fingerprint. ``n_near`` counts the other documents of the whole table whose fingerprints are
    within the radius of :func:`within_radius`. A null text counts as empty; texts without words have the fingerprint 0, and
    are alike only to each other. Rows equal in ``doc_id`` and text are returned once. An empty
    table gives an empty result.
    """
    chained = with_next(docs.select("doc_id", full_text("text").alias("text")))
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.left(F.col("text"), F.length("text") - quarter), F.left(F.col("next_text"), quarter))
    key = ["doc_id", "next_id", "n_chars", "edited_sha256"]
    both = chained.withColumn("edited", edited).select(
        "doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.explode(F.array(F.struct(F.lit(0).alias("copy"), "text"), F.struct(F.lit(1).alias("copy"), F.col("edited").alias("text")))).alias("v"),
    ).select(*key, "v.*")
    prints = write_and_reread(fingerprints(both, [*key, "copy"]).groupBy(*key).agg(*[
        F.max(F.when(F.col("copy") == i, F.col("fingerprint"))).alias(name)
        for i, name in enumerate(["own", "changed"])]))
    following = prints.groupBy(F.col("doc_id").alias("of")).agg(F.min("own").alias("next"))

    near = write_and_reread(near_counts(prints.select(F.col("own").alias("fingerprint")))).withColumnRenamed("fingerprint", "own")
    near = F.broadcast(near) if near.count() <= BROADCAST_ROWS else near

    def text_of(bits: str) -> Column:
        return F.lower(F.lpad(F.hex(bits), 16, "0"))

    return prints.join(following, F.col("next_id").eqNullSafe(F.col("of"))).join(near, "own", "left").select(
        "doc_id", "n_chars", "edited_sha256", text_of("own").alias("fingerprint"),
        text_of("changed").alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the folder's ``documents`` and of their edited copies."""
    return compare_neighbours(load(spark, data_dir, "documents"))
