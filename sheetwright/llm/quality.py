"""Quality rules whose cutoffs are proven to spare good documents.

Each rule rejects documents whose signal exceeds a cutoff. Cutoffs are chosen on labelled
documents, per stratum (language). A part of the labels proposes sets of cutoffs; on the rest,
held out, the exact binomial bound on the share of good documents that a whole set rejects must
stay below a limit, and the strictest such set is taken. The confidence is divided among all
sets tried (Bonferroni), so it holds for every stratum at once. A stratum with too few labels to
prove any set keeps all its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwright.llm.text import full_text, let, words
from sheetwright.session import write_and_reread
from sheetwright.sources.tables import load

SYMBOLS = r"[#*$%&|<>]"
# Cutoffs tried for every signal; each signal is a share between 0 and 1.
CUTOFFS = [0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
# Proposed sets of cutoffs reject up to these parts of the limit in the labels they come from.
STRICTNESS = [0.8, 0.6, 0.4, 0.2, 0.0]
# One in so many labelled documents proposes cutoffs, the others test them.
SAMPLE_PART = 4


def repeated_words(hashes: Column) -> Column:
    """Words lying in a 3-word window that occurs twice or more, given the hash of every word.

    Windows are sorted by their 64-bit hash and position, so equal ones are neighbours; the sort
    costs n log n however repetitive the text is.
    """
    def runs(h: Column) -> Column:
        return F.transform(F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))),
                           lambda x, i: F.struct(F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)).alias("window"), i.cast("long").alias("at")))

    def same(x: Column, y: Column) -> Column:
        return x["window"] == y["window"]

    def repeated(k: Column) -> Column:
        return F.transform(F.filter(k, lambda x, i: F.coalesce(same(x, F.get(k, i + 1)), F.lit(False))
                                    | F.coalesce(same(x, F.get(k, i - 1)), F.lit(False))),
                           lambda x: x["at"])

    found = F.sort_array(let(F.sort_array(let(hashes, runs)), repeated))
    return F.aggregate(found, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last")),
                       lambda a, p: F.struct((a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"), p.alias("last")),
                       lambda a: a["n"])


def measures(docs: DataFrame) -> DataFrame:
    """Counts of every document's words, symbols, repeated lines and repeated word windows."""
    text = full_text("text")
    lines = F.transform(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.xxhash64(x))
    found = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(F.transform(w, lambda x: F.xxhash64(x))).alias("n_repeat_words")))
    return docs.select(
        "doc_id", "lang", found.alias("found"), F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("*", "found.*").drop("found")


def signals() -> dict[str, Column]:
    """What the rules look at, each a share that is high in poor documents."""
    some = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
        "repeats": F.col("n_repeat_words") / some,
        "lines": F.least(F.lit(1.0), F.col("n_dup_lines") * 5 / some),
        "long_words": F.greatest(F.lit(0.0), 1 - 12 * some / F.greatest(F.col("word_chars"), F.lit(1))),
        "short_words": F.greatest(F.lit(0.0), 1 - F.col("word_chars") / (3 * some)),
    }


def proven(n: Column, rejected: Column, limit: float, error: float) -> Column:
    """Whether the exact binomial test shows a rejection rate below ``limit``.

    True when seeing ``rejected`` or fewer of ``n`` has a probability of at most ``error`` at
    the rate ``limit``, which is when the Clopper-Pearson bound lies below it. Sums logarithms,
    as the terms underflow for many labels.
    """
    odds = limit / (1 - limit)
    first = n * F.log(F.lit(1 - limit))
    total = F.aggregate(
        F.sequence(F.lit(0).cast("long"), rejected), F.struct(first.alias("term"), F.lit(float("-inf")).alias("sum")),
        lambda a, i: F.struct(
            (a["term"] + F.log(F.greatest(n - i, F.lit(1)) / (i + 1) * odds)).alias("term"),
            (F.greatest(a["sum"], a["term"]) + F.log1p(F.exp(-F.abs(a["sum"] - a["term"])))).alias("sum")),
        lambda a: a["sum"])
    return F.when(rejected < n * limit, total <= F.log(F.lit(error))).otherwise(False)


def rejected_by(cutoffs: Column) -> Column:
    """Whether any signal exceeds its cutoff in the map ``cutoffs``; false where there are none."""
    return F.coalesce(F.greatest(*[F.coalesce(F.col(name) > cutoffs[name], F.lit(False)) for name in signals()]), F.lit(False))


def candidate_cutoffs(sample: DataFrame, limit: float) -> DataFrame:
    """``(of, strictness, cutoffs)``: per language, maps from signal to cutoff to choose from.

    Each rule takes the strictest cutoff that rejects its share of ``strictness * limit`` of the
    sample, or none. Languages with fewer than ``1 / limit`` documents can prove nothing later and
    are left out, which bounds the result by a small part of the labels.
    """
    rules = signals()
    counts = sample.groupBy("lang").agg(F.count("*").alias("n"), *[
        F.array(*[F.count_if(F.col(name) > c) for c in CUTOFFS]).alias(name) for name in rules]).filter(F.col("n") >= 1 / limit)
    tried = F.array(*map(F.lit, CUTOFFS))

    def strictest(name: str) -> Column:
        allowed = F.col("n") * F.col("strictness") * (limit / len(rules))
        return F.try_element_at(F.filter(tried, lambda c, i: F.get(F.col(name), i) <= allowed), F.lit(1))

    return counts.withColumn("strictness", F.explode(F.array(*map(F.lit, STRICTNESS)))).select(
        F.col("lang").alias("of"), "strictness",
        F.create_map(*[x for name in rules for x in (F.lit(name), strictest(name))]).alias("cutoffs"))


def proven_cutoffs(labelled: DataFrame, limit: float, error: float) -> DataFrame:
    """``(of, cutoffs)``: per language, the strictest cutoffs proven to spare good documents.

    ``labelled`` has the signals of good documents. One in ``SAMPLE_PART`` proposes cutoffs; the
    others, held out, test how many documents all the rules of a proposal reject together.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_PART))
    proposed = write_and_reread(candidate_cutoffs(labelled.filter(part == 0), limit))
    tests = labelled.filter(part != 0).join(F.broadcast(proposed), F.col("lang").eqNullSafe(F.col("of"))).groupBy("of", "strictness").agg(
        F.count("*").alias("n"), F.count_if(rejected_by(F.col("cutoffs"))).alias("rejected"), F.first("cutoffs").alias("cutoffs"))
    each = error / max(1, proposed.count())
    return tests.filter(proven(F.col("n"), F.col("rejected"), limit, each)).groupBy("of").agg(
        F.max_by("cutoffs", "strictness").alias("cutoffs"))


def apply_rules(docs: DataFrame, labels: DataFrame, limit: float = 0.01, error: float = 0.05) -> DataFrame:
    """Every document's measures and whether the rules keep it.

    ``labels`` has ``(doc_id, quality)``, 1 for good. ``base_failed`` marks documents with fewer
    than 50 words or with more than half their words in repeated windows; they are not kept. Of
    the good documents of a language, the further rules together reject at most ``limit``, with
    confidence ``1 - error`` for all languages at once. A null or empty text has no words and fails;
    documents with a null language are a stratum of their own. Rows are returned as often as they
    occur. Labels that repeat or name no document do no harm. An
    empty table gives an empty result.
    """
    measured = write_and_reread(measures(docs.select("doc_id", "text", "lang")))
    scored = measured.withColumns(signals()).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).filter("quality = 1").select("doc_id")
    labelled = scored.filter(~F.col("base_failed")).join(good, "doc_id", "left_semi")
    cutoffs = write_and_reread(proven_cutoffs(labelled, limit, error))
    return scored.join(F.broadcast(cutoffs), F.col("lang").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~rejected_by(F.col("cutoffs"))).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict on every document of the folder's ``documents``, cutoffs from its ``labels``."""
    return apply_rules(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))
