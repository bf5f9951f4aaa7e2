"""Mixing the sources of a corpus to target weights.

Every source gets a word budget. A source whose budget covers it is taken whole as often as it
fits; the rest of the budget is a weighted sample without replacement: each document draws an
exponential key divided by its quality weight (Efraimidis and Spirakis), and the documents with
the smallest keys are taken until their running word count meets the budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwright.llm.text import full_text, word_count
from sheetwright.operators.numbering import dense_number
from sheetwright.session import write_and_reread
from sheetwright.sources.tables import load

KEY_BUCKETS = 4096


def letter_share(text: Column) -> Column:
    """Quality weight: the share of letters among a text's characters, at least 0.05."""
    return F.greatest(F.lit(0.05), F.length(F.regexp_replace(text, r"\P{L}+", "")) / F.greatest(F.length(text), F.lit(1)))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Word budget of each source, one row per source: ``sizes``, ``source_no`` and ``target``.

    Sources in code point order, null last, weigh ``weights``, repeating. They split ``share``
    times the whole size by weight, none above ``most`` times its own size; what a source cannot
    take is split again among the others. That ends at one level per unit of weight, found by
    filling the sources in the order in which they reach their limit.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("full_at", "source_no")
    every = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") % len(weights) + 1).cast("int"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.withColumn("source_no", F.row_number().over(order) - 1)
            .withColumn("w", weight).withColumn("limit", most * F.col("source_size"))
            .withColumn("full_at", F.col("limit") / F.col("w"))
            .withColumn("level", (share * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                        / F.sum("w").over(filling.rowsBetween(0, Window.unboundedFollowing)))
            # The first source that the level does not fill sets the level for all.
            .withColumn("level", F.coalesce(F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_no", "level")))
                                            .over(every)["level"], F.lit(float("inf"))))
            .select(*sizes.columns, "source_no",
                    F.least(F.col("limit"), F.col("level") * F.col("w")).alias("target")))


def key_bucket(key: Column, mean_key: Column) -> Column:
    """Bucket of a key, rising with it; exponential keys with that mean fill all buckets alike."""
    return F.floor((1 - F.exp(-key / F.greatest(mean_key, F.lit(1e-9)))) * KEY_BUCKETS)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns ``(doc_id, size, source_size, target, taken)`` for every row. ``size`` is the number
    of words, 0 for a null or blank text, of which nothing is taken. A null source counts as a
    source of its own. ``taken`` is a whole multiple of ``size``, at most ``most`` times rounded
    up, and a source's sum misses its target by half a document at most. Keys depend on
    ``doc_id`` and ``seed`` only, so reruns agree; repeated rows may each be taken. An empty
    table gives an empty result.
    """
    text = full_text("text")
    draw = (F.xxhash64("doc_id", F.lit(seed)) % (1 << 52)).cast("double") / (1 << 53) + 0.5
    sized = write_and_reread(docs.select(
        "doc_id", "source", word_count(text).alias("size"),
        (-F.log(F.greatest(draw, F.lit(1e-16))) / letter_share(text)).alias("key")))
    sizes = write_and_reread(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("key").alias("mean_key")))
    targets = write_and_reread(source_targets(sizes, weights, share, most))
    # One row per source: broadcast by Spark when small, and joined null-safe.
    rows = sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    placed = dense_number(rows, ["key", "doc_id"], ["source_no"], weight=F.col("size"), out="before", start=0,
                          buckets=[key_bucket(F.col("key"), F.col("mean_key"))])
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    part = F.col("before") + F.col("size") / 2 <= F.col("target") - epochs * F.col("source_size")
    return placed.select("doc_id", "size", "source_size", "target",
                         (F.col("size") * (epochs + part.cast("int"))).cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of the folder's ``documents`` table: 150% of its words, sources weighing 5, 2, 1."""
    return mix_sources(load(spark, data_dir, "documents"))
