"""Personal data in texts, and the terms around it that would still give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by pattern. Hiding
them is not enough when other words of the text identify the same person. The corpus shows which
do: if a term occurs almost only in texts that hold one protected value, seeing the term
discloses the value. A term is hidden too when, once it is seen, less than a set number of bits is
missing to know the value. That depends on the term's uses alone, not on the size of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwright.llm.text import full_text, let
from sheetwright.session import write_and_reread
from sheetwright.sources.tables import load

# Possessive repeats and look-behinds keep the search linear in very long runs; they match what
# the plain patterns would.
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Cheap tests that a text may hold a match at all.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){12}", "phone": r"\+[0-9]"}
_TERM_GAP = r"[^\p{L}\p{N}]+"
# Candidate terms or documents that are broadcast; more are joined with a shuffle.
BROADCAST_ROWS = 1_000_000


def matches(text: Column, pattern: Column) -> Column:
    """Every match of a pattern as ``(start, end, value)``, in code points, end exclusive."""
    pieces = F.zip_with(F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1),
                        lambda m, gap: F.struct(m.alias("value"), F.length(gap).alias("gap")))
    span = "array<struct<start:int,end:int,value:string>>"
    return F.aggregate(
        F.filter(pieces, lambda p: p["value"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("found")),
        lambda a, p: F.struct(
            (a["at"] + p["gap"] + F.length(p["value"])).alias("at"),
            F.concat(a["found"], F.array(F.struct(
                (a["at"] + p["gap"]).alias("start"), (a["at"] + p["gap"] + F.length(p["value"])).alias("end"),
                p["value"].alias("value")))).alias("found")),
        lambda a: a["found"])


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check."""
    def share(i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda a, i: a + share(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]+", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
        "card": F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def base_spans(text: Column) -> Column:
    """Spans ``(kind, start, end, value)`` of the four kinds, by kind as listed, then start."""
    def of(kind: str) -> Column:
        found = F.transform(
            F.filter(matches(text, F.lit(PATTERNS[kind])), lambda m: _valid(kind, m["value"])),
            lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value")))
        return F.when(text.rlike(_HINTS[kind]), found).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>"))

    return F.concat(*[of(kind) for kind in PATTERNS])


def _small(df: DataFrame) -> DataFrame:
    """A written table, marked for broadcast when it is counted small."""
    df = write_and_reread(df)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _terms(text: Column, shortest: int) -> Column:
    return F.filter(F.split(text, _TERM_GAP), lambda t: F.length(t) >= shortest)


def disclosing_terms(docs: DataFrame, found: DataFrame, bits: float, shortest: int) -> DataFrame:
    """``(doc_id, text_key, extra)``: where terms stand that disclose a protected value of the document.

    The probability of a value is the share of the corpus' terms that stand in texts with it. Its
    probability given a term comes from the term's uses, with one more use added that follows the
    corpus; so a single sighting leaves a whole bit open, and rarer values need no more evidence than
    others. Equal texts count once. Values that stand in the same texts are judged together.
    """
    text = full_text("text")
    copies = _small(found.groupBy("text_key").agg(F.count("*").alias("copies")).filter("copies > 1"))

    def weighed(df: DataFrame) -> DataFrame:
        return df.join(copies, "text_key", "left").withColumn("weight", 1 / F.coalesce("copies", F.lit(1))).drop("copies")

    all_terms = weighed(found.select("text_key", "n_terms")).agg(F.sum(F.col("n_terms") * F.col("weight"))).first()[0] or 1
    held = found.filter(F.size("spans") > 0).select("doc_id", "text_key", "n_terms", F.explode("spans.value").alias("value")).distinct()
    places = held.select("value", "text_key", "n_terms").distinct().groupBy("value").agg(
        F.xxhash64(F.bit_xor(F.xxhash64("text_key")), F.bit_xor(F.xxhash64("text_key", F.lit(1))), F.count("*")).alias("place"),
        (F.sum("n_terms") / all_terms).alias("chance"))
    holders = _small(held.join(_small(places), "value").select("doc_id", "text_key", "place", "chance").distinct())
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"))

    def telling(uses: Column) -> Column:
        # What is missing to know the value is the negative logarithm of its probability given the term.
        return (F.col("together") + F.col("chance")) / (uses + 1) >= F.lit(2.0 ** -bits)

    pairs = write_and_reread(
        weighed(texts.join(holders, ["doc_id", "text_key"])).select("place", "chance", "weight", F.explode(_terms(F.col("text"), shortest)).alias("term"))
        .groupBy("place", "chance", "term").agg(F.round(F.sum("weight"), 6).alias("together")).filter(telling(F.col("together"))))
    uses = weighed(texts.select("text_key", "text")).select("weight", F.explode(_terms(F.col("text"), shortest)).alias("term")).groupBy("term").agg(
        F.round(F.sum("weight"), 6).alias("uses"))
    hidden = _small(pairs.join(uses, "term").filter(telling(F.col("uses"))).select("place", "term"))

    pieces = F.zip_with(F.split("text", _TERM_GAP, -1), F.regexp_extract_all("text", F.lit(_TERM_GAP), F.lit(0)),
                        lambda t, gap: F.struct(t.alias("term"), F.coalesce(F.length(gap), F.lit(0)).alias("gap")))
    before = Window.partitionBy("doc_id", "text_key").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    located = (texts.join(holders.select("doc_id", "text_key").distinct(), ["doc_id", "text_key"], "left_semi")
               .groupBy("doc_id", "text_key").agg(F.first("text").alias("text"))
               .select("doc_id", "text_key", F.posexplode(pieces).alias("pos", "piece")).select("doc_id", "text_key", "pos", "piece.*")
               .withColumn("start", F.coalesce(F.sum(F.length("term") + F.col("gap")).over(before), F.lit(0)).cast("int"))
               .filter(F.length("term") >= shortest))
    return located.join(holders, ["doc_id", "text_key"]).join(hidden, ["place", "term"], "left_semi").groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.length("term")).alias("end"), F.col("term").alias("value")))).alias("extra"))


def personal_data(docs: DataFrame, bits: float = 0.6, shortest: int = 2) -> DataFrame:
    """``(doc_id, text_key, spans)`` of every document, spans as ``(kind, start, end, value)``.

    After the four pattern kinds come spans of kind ``term``: words of at least ``shortest`` characters
    that disclose a protected value of the same document, unless they lie inside another span. With
    0.6 ``bits``, a term must be used twice or more, and nearly always beside the value. A null text counts as empty
    and has no spans. Repeated rows are each returned. ``text_key`` is the text's 64-bit hash. An
    empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    text = full_text("text")
    found = write_and_reread(docs.select("doc_id", F.xxhash64(text).alias("text_key"), base_spans(text).alias("spans"),
                                         F.size(_terms(text, shortest)).alias("n_terms")))
    located = disclosing_terms(docs, found, bits, shortest)
    extra = F.transform(
        F.filter(F.coalesce("extra", F.array().cast("array<struct<start:int,end:int,value:string>>")),
                 lambda e: ~F.exists("spans", lambda s: (e["start"] < s["end"]) & (s["start"] < e["end"]))),
        lambda e: F.struct(F.lit("term").alias("kind"), e["start"].alias("start"), e["end"].alias("end"), e["value"].alias("value")))
    return found.join(located, ["doc_id", "text_key"], "left").select("doc_id", "text_key", F.concat("spans", extra).alias("spans"))


def sanitise(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets, overlaps once."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    return F.aggregate(
        ordered, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda a, s: F.when(s["start"] >= a["at"], F.struct(
            F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit("["), s["kind"], F.lit("]")).alias("out"),
            s["end"].alias("at"))).otherwise(F.struct(a["out"].alias("out"), F.greatest(a["at"], s["end"]).alias("at"))),
        lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))


def sanitised_texts(docs: DataFrame, bits: float = 0.6, shortest: int = 2) -> DataFrame:
    """``(doc_id, spans, sanitised)``: every document's spans, and its text with each replaced by its kind.

    Spans are those of :func:`personal_data`. A null text counts as empty.
    """
    text = full_text("text")
    found = _small(personal_data(docs, bits, shortest).filter(F.size("spans") > 0).dropDuplicates(["doc_id", "text_key"]))
    spans = F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key")).join(found, ["doc_id", "text_key"], "left").select(
        "doc_id", spans.alias("spans"), F.when(F.col("spans").isNull(), F.col("text")).otherwise(sanitise(F.col("text"), F.col("spans"))).alias("sanitised"))


def document_disclosures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and digests of the personal data in every document of the folder's ``documents``, and
    the texts without it."""
    found = sanitised_texts(load(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select(
        "doc_id", *[F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), "sanitised")
