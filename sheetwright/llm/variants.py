"""Spelling variants: words one letter apart, and the common form that a rare one stands for.

Every word's possible neighbours, one letter deleted or replaced, are generated as hashes and
probed against Bloom filters of the vocabulary, one filter for each word length. What a filter
lets through is joined to the vocabulary, which sorts out its false positives; nothing else is
shuffled. An inserted letter is found from the longer word, and a replaced one from the word with
the smaller letter, so each pair is generated once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwright.llm.hashing import mix, powers
from sheetwright.session import write_and_reread

LETTERS = "A-Za-zÀ-ÿ"
_BASE = 0xBF58476D1CE4E5B9
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 256, dtype=np.uint64)
# Filter blocks have four 64-bit lanes; a word sets two bits in each lane of one block.
LANES = 4
BITS_PER_WORD = 20
# Words whose filters are broadcast at once, about 84 MB; a larger vocabulary takes several turns.
FILTER_WORDS = 1 << 25
# Letters whose neighbours are generated at once.
PROBED_LETTERS = 1 << 18


def letter_runs(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """``(doc_id, word)`` for every run of at least ``shortest`` letters, A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{shortest},}}+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", F.translate(
        "word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("word"))


def _letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words' letters, one byte each, and the offsets of the words."""
    words = column.to_pylist()
    return (np.frombuffer("".join(words).encode("latin-1"), np.uint8),
            np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64))


def _sums(letters: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(_CODES[letters] * powers(_BASE, len(letters))[:len(letters)], out=sums[1:])
    return sums


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        letters, offsets = _letters(batch.column("word"))
        sums, starts, sizes = _sums(letters), offsets[:-1], np.diff(offsets)
        h = mix((sums[offsets[1:]] - sums[starts]) * powers(_INVERSE, len(sums))[starts] + sizes.astype(np.uint64))
        yield pa.record_batch({"word": batch.column("word"), "n": batch.column("n"), "h": h.view(np.int64), "size": sizes})


class LengthFilters:
    """Where the Bloom filter of each word length lies in one array of blocks."""

    def __init__(self, words_by_size: dict[int, int]):
        self.sizes = np.array(sorted(words_by_size), np.int64)
        self.blocks = np.array([-(-words_by_size[s] * BITS_PER_WORD // (64 * LANES)) for s in self.sizes.tolist()], np.uint64)
        self.starts = np.cumsum(self.blocks) - self.blocks
        self.total = int(self.blocks.sum())

    def of(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each length's filter, and whether there is one."""
        at = np.minimum(np.searchsorted(self.sizes, sizes), len(self.sizes) - 1)
        return at, self.sizes[at] == sizes

    def block(self, h: np.ndarray, at: np.ndarray) -> np.ndarray:
        return (self.starts[at] + ((h >> np.uint64(32)) * self.blocks[at] >> np.uint64(32))).astype(np.int64)


def _lane_bits(h: np.ndarray, lane: int) -> np.ndarray:
    """The two bits that a hash sets in a lane, from its own 12 bits of a second hash."""
    one, low = np.uint64(1), np.uint64(63)
    return (one << (h >> np.uint64(12 * lane) & low)) | (one << (h >> np.uint64(12 * lane + 6) & low))


def build_filters(vocabulary: DataFrame) -> tuple[LengthFilters, np.ndarray]:
    """Bloom filters of the words, combined block by block in Spark."""
    layout = LengthFilters({r["size"]: r["count"] for r in vocabulary.groupBy("size").count().collect()})
    lanes = [f"lane{i}" for i in range(LANES)]

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h = batch.column("h").to_numpy().view(np.uint64)
            at, _ = layout.of(batch.column("size").to_numpy())
            yield pa.record_batch({"block": layout.block(h, at)} | {
                name: _lane_bits(mix(h), i).view(np.int64) for i, name in enumerate(lanes)})

    rows = vocabulary.select("h", "size").mapInArrow(bits, ", ".join(f"{c} long" for c in ["block", *lanes])).groupBy(
        "block").agg(*[F.bit_or(c).alias(c) for c in lanes]).toArrow()
    filters = np.zeros((LANES, layout.total), np.uint64)
    for i, name in enumerate(lanes):
        filters[i, rows.column("block").to_numpy()] = rows.column(name).to_numpy().view(np.uint64)
    return layout, filters


def neighbours(letters: np.ndarray, offsets: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words, hashes and lengths of what the words become by one deletion or one larger letter.

    Deleting either of two equal neighbouring letters gives the same word; only the last is deleted.
    """
    sums, up, down = _sums(letters), powers(_BASE, len(letters) + 1), powers(_INVERSE, len(letters) + 2)
    for first in range(0, len(letters), PROBED_LETTERS):
        at = np.arange(first, min(first + PROBED_LETTERS, len(letters)))
        word = np.searchsorted(offsets, at, "right") - 1
        start, end = offsets[word], offsets[word + 1]
        size, letter = end - start, letters[at]
        run_ends = np.append(letters, 0)[at + 1] != letter
        run_ends |= at + 1 == end
        rest = ((sums[at] - sums[start]) * down[start] + (sums[end] - sums[at + 1]) * down[start + 1])[run_ends]
        yield word[run_ends], mix(rest + (size[run_ends] - 1).astype(np.uint64)), size[run_ends] - 1
        whole, place = (sums[end] - sums[start]) * down[start] + size.astype(np.uint64), up[at - start]
        for new in alphabet.tolist():
            below = np.flatnonzero(letter < new)
            yield word[below], mix(whole[below] + (_CODES[new] - _CODES[letter[below]]) * place[below]), size[below]


def probe_neighbours(vocabulary: DataFrame, layout: LengthFilters, filters: np.ndarray, alphabet: np.ndarray) -> DataFrame:
    """``(a, b)``: hashes of words and of those neighbours that the filters let through."""
    spark = vocabulary.sparkSession
    shared = spark.sparkContext.broadcast(filters)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("h").to_numpy()
            for word, h, size in neighbours(*_letters(batch.column("word")), alphabet):
                at, known = layout.of(size)
                word, h, at = word[known], h[known], at[known]
                block, second = layout.block(h, at), mix(h)
                for lane in range(LANES):
                    wanted = _lane_bits(second, lane)
                    found = np.flatnonzero(shared.value[lane][block] & wanted == wanted)
                    word, h, block, second = word[found], h[found], block[found], second[found]
                if len(h):
                    yield pa.record_batch({"a": own[word], "b": h.view(np.int64)})

    found = write_and_reread(vocabulary.select("word", "h").mapInArrow(rows, "a long, b long"))
    shared.destroy()
    return found


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, near, near_n)``, both ways, for all words ``(word, n, h, size)`` one letter apart."""
    seen = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(r.letter) for r in seen if r.letter), np.int64)
    turns = max(1, -(-vocabulary.count() // FILTER_WORDS))
    probed = None
    for turn in range(turns):
        part = vocabulary.filter(F.pmod("h", F.lit(turns)) == turn)
        if part.isEmpty():
            continue
        found = probe_neighbours(vocabulary, *build_filters(part), alphabet)
        probed = found if probed is None else probed.union(found)
    if probed is None:
        return vocabulary.select("word", F.col("word").alias("near"), F.col("n").alias("near_n")).limit(0)
    x, y = (vocabulary.select(F.col("h").alias(k), F.col("word").alias(f"{k}_word"), F.col("n").alias(f"{k}_n")) for k in "ab")
    pairs = probed.join(y, "b").join(x, "a").filter(F.levenshtein("a_word", "b_word", 1) == 1)
    return pairs.select(F.inline(F.array(
        F.struct(F.col("a_word").alias("word"), F.col("b_word").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b_word").alias("word"), F.col("a_word").alias("near"), F.col("a_n").alias("near_n"))))).distinct()


def follow_forms(forms: DataFrame, steps: int) -> DataFrame:
    """``(word, root)``: where the links ``(word, form)`` end, for chains of at most ``steps`` links."""
    links = write_and_reread(forms.select("word", F.col("form").alias("root")))
    for _ in range(math.ceil(math.log2(max(1, steps)))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = write_and_reread(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return links


def spelling_variants(words: DataFrame, shortest: int = 7, least: int = 2, dominance: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every word that occurs ``least`` times or more.

    ``words`` has one row per occurrence, in column ``word``; words of fewer than ``shortest``
    letters, with other characters than A-Z, a-z and U+00C0 to U+00FF, and nulls are left out.
    ``n_near`` counts the words one inserted, deleted or replaced letter away. The most frequent
    of them (of equals, the first in code point order) is the word's ``form`` if it occurs at
    least ``dominance`` (over 1) times as often; else ``form`` and ``form_n`` are null. ``root``
    is the last word reached from form to form, or the word itself. An empty table gives an
    empty result.
    """
    kept = words.filter(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).filter(
        (F.col("n") >= least) & F.col("word").rlike(f"^[{LETTERS}]+\\z"))
    vocabulary = write_and_reread(kept.mapInArrow(_hash_words, "word string, n long, h long, size long"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    dominant = -F.col("best.order") >= F.col("n") * dominance
    judged = write_and_reread(vocabulary.select("word", "n").join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(dominant, F.col("best.form")).alias("form"), F.when(dominant, -F.col("best.order")).alias("form_n")))
    most = judged.agg(F.max("n")).first()[0] or 1
    roots = follow_forms(judged.filter("form is not null"), math.floor(math.log(most, dominance)) + 1)
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
