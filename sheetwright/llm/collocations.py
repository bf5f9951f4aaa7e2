"""Phrases whose words stand together more often than their parts do elsewhere.

Texts are parsed without prefixes: a run of words is cut wherever the hash of three words in a row
says so, and neighbouring chunks share those three words. Equal passages are therefore cut alike, and
the corpus becomes a dictionary of distinct chunks with their frequencies. Phrases are counted inside
the distinct chunks only, each weighted by its frequency. A phrase belongs to the chunk in which it
starts before the shared words, so none is counted twice.

Counts go from short to long: a phrase is counted only if the shorter ones in it are frequent, as it
can't be more frequent than they are. Word pairs and longer phrases are first counted by hash; only
those whose hash is frequent are then counted by their text, which makes the counts exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwright.llm.arrays import Shards, shard_bits, write_shards
from sheetwright.llm.hashing import cut_ranges, mix, prefix_sums, range_hashes, text_chunks, word_ranges
from sheetwright.session import write_and_reread
from sheetwright.sources.tables import load

LONGEST = 4
# Words that neighbouring chunks share; a phrase that starts before them ends inside the chunk.
SHARED = LONGEST - 1
# A chunk ends at about one in this many word triples.
CHUNK_WORDS = 64
# Ranked phrases are first cut to the best of each of this many parts of a language.
RANK_PARTS = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PIECE_END = np.zeros(256, bool)
_PIECE_END[list(b".,;:!?\n\x0b\x0c\r")] = True
_GAP = _PIECE_END.copy()
_GAP[[9, 32]] = True


def spaced_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts reduced to lower-case words with one space behind each.

    Returns the bytes, the start and end of every word in them, its text, and the number of its run:
    words of one run have no punctuation, line end or end of text between them.
    """
    solid = ~_GAP[data]
    new_text = np.zeros(len(data) + 1, bool)
    new_text[offsets] = True
    starts = solid & (np.concatenate([[True], ~solid[:-1]])[:len(data)] | new_text[:-1])
    at = np.flatnonzero(starts)
    run = np.cumsum(_PIECE_END[data] | new_text[:-1])[at]
    word = np.cumsum(starts)[solid] - 1
    held = np.full(len(word) + len(at), 32, np.uint8)
    held[np.arange(len(word)) + word] = _LOWER[data[solid]]
    sizes = np.bincount(word, minlength=len(at))
    ends = np.cumsum(sizes + 1) - 1
    return held, ends - sizes, ends, np.searchsorted(offsets, at, "right") - 1, run


def _summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of the first of each distinct key, and the sum of its weights."""
    _, at, of = np.unique(keys, return_index=True, return_inverse=True)
    sums = np.zeros(len(at), np.int64)
    np.add.at(sums, of, weights)
    return at, sums


def _salted(h: np.ndarray, salt: np.ndarray) -> np.ndarray:
    return mix(h ^ salt)


def _language_salts(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def parse_chunks(docs: DataFrame) -> DataFrame:
    """``(lang, chunk, shared, weight)``: distinct chunks of each language and how often they occur.

    ``shared`` is how many words at the chunk's end also start the next chunk: three, or none at the
    end of a run.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            salts = _language_salts(batch.column("salt"))
            for first, data, offsets in text_chunks(batch.column("text")):
                held, starts, ends, text, run = spaced_words(data, offsets)
                if not len(run):
                    continue
                sums, n = prefix_sums(held), len(run)
                last = np.searchsorted(run, run, "right")
                ahead = np.minimum(np.arange(n) + SHARED, n) - 1
                triples = range_hashes(sums, starts, ends[ahead])
                new_run = np.concatenate([[True], run[1:] != run[:-1]])
                cut = new_run | ((triples % np.uint64(CHUNK_WORDS) == 0) & (np.arange(n) + SHARED <= last))
                begin = np.flatnonzero(cut)
                following = np.append(begin[1:], n)
                ended = following >= last[begin]
                stop = np.where(ended, last[begin], following + SHARED) - 1
                h = _salted(range_hashes(sums, starts[begin], ends[stop]) + ended, salts[first + text[begin]])
                at, weights = _summed(h, np.ones(len(h), np.int64))
                yield pa.record_batch({
                    "lang": batch.column("lang").take(pa.array(first + text[begin[at]])), "chunk": cut_ranges(held, starts[begin[at]], ends[stop[at]]),
                    "shared": pa.array(np.where(ended[at], 0, SHARED).astype(np.int32)), "weight": weights})

    lang = F.coalesce("lang", F.lit("und"))
    parsed = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("salt"), "text").mapInArrow(
        rows, "lang string, chunk string, shared int, weight long")
    return parsed.groupBy("lang", "chunk", "shared").agg(F.sum("weight").alias("weight"))


def count_phrases(chunks: DataFrame, lengths: range, known: list[Shards], bits: int = 64,
                  wanted: Shards | None = None, texts: bool = True) -> DataFrame:
    """``(lang, phrase, f)`` of the phrases of these lengths, or ``(h, f)`` without ``texts``.

    ``known`` holds the hashes of frequent words, then of frequent word pairs, as far as they have been
    counted; a phrase with a word or pair that is not among them is left out, as is one of three words
    or more that is not among the ``wanted``. Hashes of several words keep their upper ``bits``.
    """
    upper = np.uint64((1 << 64) - (1 << (64 - bits)))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            salts, shared = _language_salts(batch.column("salt")), batch.column("shared").to_numpy()
            weight = batch.column("weight").to_numpy()
            for first, data, offsets in text_chunks(batch.column("chunk")):
                starts, ends, edges = word_ranges(data, offsets)
                sums, n = prefix_sums(data), len(starts)
                chunk = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
                last, salt = edges[chunk + 1], salts[first + chunk]
                own = np.arange(n) < last - shared[first + chunk]

                def hashed(at: np.ndarray, size: int) -> np.ndarray:
                    h = _salted(range_hashes(sums, starts[at], ends[at + size - 1]), salt[at])
                    return h if size == 1 else h & upper

                def among(shards: Shards, at: np.ndarray, size: int) -> np.ndarray:
                    different, of = np.unique(hashed(at, size), return_inverse=True)
                    return at[(shards.find(different, "there")[0] > 0)[of]]

                frequent = np.zeros(n, bool)
                for size, shards in enumerate(known, 1):
                    fits = np.flatnonzero(np.arange(n) + size <= last)
                    if size > 1:
                        fits = fits[frequent[fits] & frequent[fits + 1]]
                    found = among(shards, fits, size)
                    frequent = np.zeros(n, bool)
                    frequent[found] = True
                for size in lengths:
                    at = np.flatnonzero(own & (np.arange(n) + size <= last))
                    for i in range(size - len(known) + 1 if known else 0):
                        at = at[frequent[at + i]]
                    if wanted is not None and size > 2:
                        at = among(wanted, at, size)
                    h = hashed(at, size)
                    found, f = _summed(h, weight[first + chunk[at]])
                    at = at[found]
                    yield pa.record_batch({"f": f} | ({
                        "lang": batch.column("lang").take(pa.array(first + chunk[at])),
                        "phrase": cut_ranges(data, starts[at], ends[at + size - 1])} if texts else {"h": h[found].view(np.int64)}))

    keys = ["lang", "phrase"] if texts else ["h"]
    counted = chunks.withColumn("salt", F.xxhash64("lang")).mapInArrow(rows, "f long, " + ("lang string, phrase string" if texts else "h long"))
    return counted.groupBy(*keys).agg(F.sum("f").alias("f"))


def _word_hashes(words: DataFrame) -> DataFrame:
    """``(h)``: the hashes of single words ``(lang, phrase)`` as :func:`count_phrases` looks them up."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            salts = _language_salts(batch.column("salt"))
            for first, data, offsets in text_chunks(batch.column("phrase")):
                h = range_hashes(prefix_sums(data), offsets[:-1], offsets[1:])
                yield pa.record_batch({"h": _salted(h, salts[first:first + len(h)]).view(np.int64)})

    return words.select("phrase", F.xxhash64("lang").alias("salt")).mapInArrow(rows, "h long")


def _hash_set(hashes: DataFrame) -> Shards:
    def build(table: pa.Table) -> dict[str, np.ndarray]:
        keys = np.unique(table.column("h").to_numpy().view(np.uint64))
        return {"keys": keys, "there": np.ones(len(keys), np.uint8)}

    hashes = write_and_reread(hashes.select("h"))
    return write_shards(hashes, "h", shard_bits(hashes.count()), build)


def frequent_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, f)`` of all phrases of up to four words found ``least`` times or more,
    and ``(lang, n)``, the number of words of each language."""
    often = F.col("f") >= least
    chunks = write_and_reread(parse_chunks(docs))
    words = write_and_reread(count_phrases(chunks, range(1, 2), []))
    totals = write_and_reread(words.groupBy("lang").agg(F.sum("f").alias("n")))
    # With 8 bits more than it takes to number all words, few different phrases share a hash.
    bits = min(64, 8 + int(totals.agg(F.sum("n")).first()[0] or 1).bit_length())
    known = [_hash_set(_word_hashes(words.filter(often)))]
    for lengths in (range(2, 3), range(3, LONGEST + 1)):
        known.append(_hash_set(count_phrases(chunks, lengths, known, bits, texts=False).filter(often)))
    longer = count_phrases(chunks, range(2, LONGEST + 1), known[:2], bits, known[2])
    return write_and_reread(words.union(longer).filter(often)), totals


def _part(words: Column, first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def collocations(docs: DataFrame, least: int = 30, covered: int = 80, best: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``best`` phrases of 2 to 4 words.

    Words are runs without white space, A-Z in lower case; punctuation (``.,;:!?``) and line ends
    separate phrases. A phrase occurs ``a`` times, ``least`` or more. Cut in two, its parts occur ``l`` and
    ``r`` times, and ``score`` is the whole part of ``2000000 * a / (l + r)``; of all cuts the lowest
    score counts, of equal ones the first. Phrases inside a longer one that has ``covered`` percent of
    their occurrences are left out. Equal scores rank by ``a``, then by phrase. ``n`` is the number of the
    language's words. A null language is ``und``; a null text has no words. An empty table gives an
    empty result.
    """
    found, totals = frequent_phrases(docs, least)
    whole = found.select("lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("words")).withColumn(
        "size", F.size("words")).filter("size > 1")
    k = F.col("k")
    cuts = whole.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", _part(F.col("words"), 1, k).alias("left"), _part(F.col("words"), k + 1, F.col("size") - k).alias("right"))
    # A frequent word starts or ends many phrases; adaptive execution splits such skewed joins.
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side]).drop(side)
    score = F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = whole.filter("size > 2").select("lang", F.col("a").alias("longer"), F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size") - 1), lambda s: F.transform(
            F.sequence(F.lit(1), F.col("size") - s + 1), lambda i: _part(F.col("words"), i, s))))).alias("phrase"))
    cover = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    share = F.col("longer").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * covered
    kept = scored.join(cover, ["lang", "phrase"], "left").filter(~F.coalesce(share, F.lit(False)))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    listed = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)).alias("at"))
    for parts in (["lang", "at"], ["lang"]):
        listed = listed.withColumn("rank", F.row_number().over(Window.partitionBy(*parts).orderBy(*order))).filter(F.col("rank") <= best)
    return listed.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language of the folder's ``documents``."""
    return collocations(load(spark, data_dir, "documents"))
