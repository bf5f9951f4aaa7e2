"""Language identification with unigram piece models that sum over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary. The probability
of a word is the sum over all ways to write it as pieces, computed by a forward pass over its
bytes. Piece probabilities are fitted by expectation maximisation on a bounded sample of
labelled texts. A text gets the language that makes its words most likely.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwright.llm.hashing import prefix_sums, range_hashes, text_chunks, word_ranges
from sheetwright.llm.kneser_ney import fold
from sheetwright.llm.pieces import SPACE, read_pieces
from sheetwright.llm.text import words
from sheetwright.sources.tables import load

# The classifier is fitted on about this many documents of each language, and on the most
# frequent of their words.
SAMPLED_DOCUMENTS = 1000
SAMPLED_WORDS = 30_000
LONGEST = 10  # bytes of a piece
WORD_BYTES = 32  # longer words are scored in parts of this size
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Vocabulary:
    """Pieces of at most ``LONGEST`` bytes, and every single byte, found by hash."""

    def __init__(self, pieces: list[tuple[str, float, bool]]):
        found = {bytes([b]) for b in range(256)}
        found |= {p.replace(SPACE, " ").encode().lower() for p, score, is_byte in pieces if score < 0 and not is_byte}
        raw = sorted(p for p in found if 0 < len(p) <= LONGEST)
        data = np.frombuffer(b"".join(raw), np.uint8)
        ends = np.cumsum([len(p) for p in raw])
        hashes = range_hashes(prefix_sums(data), ends - np.array([len(p) for p in raw]), ends)
        self.hashes = np.sort(hashes)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes & np.uint64((1 << 20) - 1)] = True

    def lattice(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
        """Rows and piece numbers of the edges from byte ``t`` of a word, ``n`` bytes long, by ``(t, n)``."""
        sums, edges = prefix_sums(data), {}
        for t in range(int(sizes.max(initial=0))):
            for n in range(1, LONGEST + 1):
                rows = np.flatnonzero(sizes >= t + n)
                if not len(rows):
                    break
                at = starts[rows] + t
                h = range_hashes(sums, at, at + n)
                likely = self.maybe[h & np.uint64((1 << 20) - 1)]
                rows, h = rows[likely], h[likely]
                i = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
                known = self.hashes[i] == h
                edges[t, n] = rows[known], i[known]
        return edges


def forward(edges: dict, sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """``[word, byte, language]``: probability of all segmentations up to each byte."""
    sums = np.zeros((len(sizes), int(sizes.max(initial=0)) + 1, chances.shape[1]))
    sums[:, 0] = 1
    for (t, n), (rows, piece) in sorted(edges.items()):
        sums[rows, t + n] += sums[rows, t] * chances[piece]
    return sums


def expected_counts(edges: dict, sizes: np.ndarray, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each piece is used, over all segmentations, in words seen ``counts`` times."""
    ahead = forward(edges, sizes, chances)[:, :, 0]
    back = np.zeros_like(ahead)
    back[np.arange(len(sizes)), sizes] = counts / ahead[np.arange(len(sizes)), sizes]
    used = np.zeros(len(chances))
    for (t, n), (rows, piece) in sorted(edges.items(), reverse=True):
        step = chances[piece, 0] * back[rows, t + n]
        back[rows, t] += step
        used += np.bincount(piece, ahead[rows, t] * step, len(chances))
    return used


def _spaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The byte ranges one after another, lower-cased, each behind a space, with starts and sizes."""
    sizes = ends - starts + 1
    to = np.cumsum(sizes) - sizes
    out = _LOWER[data[np.maximum(np.repeat(starts - 1 - to, sizes) + np.arange(int(sizes.sum())), 0)]]
    out[to] = 32
    return out, to, sizes


def _parts(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut long words; also returns how many parts each word has."""
    n = (ends - starts + WORD_BYTES - 1) // WORD_BYTES
    first = np.repeat(starts, n) + WORD_BYTES * (np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n))
    return first, np.minimum(first + WORD_BYTES, np.repeat(ends, n)), n


def fit(labelled: DataFrame, vocabulary: Vocabulary, rounds: int = 4) -> tuple[list[str], np.ndarray]:
    """Languages of ``(doc_id, text, lang)`` and ``[piece, language]`` probabilities."""
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return [], np.zeros((len(vocabulary.hashes), 0))
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, SAMPLED_DOCUMENTS / r["count"]))])
    sample = labelled.filter(F.abs(F.xxhash64("doc_id") % 1_000_000) < share[F.col("lang")] * 1_000_000)
    counted = sample.select("lang", F.explode(words(F.col("text"))).alias("word")).groupBy("lang", "word").count()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    rows = counted.withColumn("rank", rank).filter(F.col("rank") <= SAMPLED_WORDS).toPandas()
    languages, columns = sorted(r["lang"] for r in sizes), []
    for language in languages:
        of = rows[rows["lang"] == language]
        raw = [w.encode() for w in of["word"]]
        data, ends = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([len(w) for w in raw]).astype(np.int64)
        starts, ends, n = _parts(ends - np.array([len(w) for w in raw], np.int64), ends)
        counts = np.repeat(of["count"].to_numpy(float), n)
        chances = np.full((len(vocabulary.hashes), 1), 1 / len(vocabulary.hashes))
        if len(starts):
            spaced, to, size = _spaced(data, starts, ends)
            edges = vocabulary.lattice(spaced, to, size)
            for _ in range(rounds):
                used = expected_counts(edges, size, chances, counts) + 0.1
                chances = (used / used.sum())[:, None]
        columns.append(chances)
    return languages, np.hstack(columns)


def identify(docs: DataFrame, vocabulary: Vocabulary, languages: list[str], chances: np.ndarray) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every document, from its whole text alone.

    ``score`` is the language's posterior probability when all are equally likely before. A text
    that is null or has no letter is ``und`` with score 0, as is every text if no language was
    learned. Of equally likely languages the first by name wins. Repeated rows are each returned.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, scores = np.zeros(0, np.uint64), np.zeros((0, len(languages)))
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column("text")):
                starts, ends, owner = word_ranges(data, offsets)
                starts, ends, n = _parts(starts, ends)
                owner = np.concatenate([[0], np.cumsum(n)])[owner]
                hashes, at, of = np.unique(range_hashes(prefix_sums(data, fold_case=True), starts, ends), return_index=True, return_inverse=True)
                new = np.flatnonzero(~np.isin(hashes, known, assume_unique=True))
                if len(known) > 1 << 19:
                    known, scores, new = known[:0], scores[:0], np.arange(len(hashes))
                for i in range(0, len(new), 1 << 14):
                    part = new[i:i + (1 << 14)]
                    spaced, to, size = _spaced(data, starts[at[part]], ends[at[part]])
                    sums = forward(vocabulary.lattice(spaced, to, size), size, chances)
                    known = np.concatenate([known, hashes[part]])
                    scores = np.vstack([scores, np.log(sums[np.arange(len(size)), size])])
                order = np.argsort(known)
                known, scores = known[order], scores[order]
                each = scores[np.searchsorted(known, hashes)][of]
                total = np.zeros((len(offsets) - 1, len(languages)))
                full = np.flatnonzero(np.diff(owner))
                if len(full):
                    total[full] = np.add.reduceat(each, owner[:-1][full], axis=0)
                best = total.argmax(axis=1)
                sure = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                letters = batch.column("letters").slice(first, len(total)).to_numpy(zero_copy_only=False)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(first, len(total)),
                    "lang_pred": pa.array([languages[b] if x else "und" for b, x in zip(best, letters)], pa.string()),
                    "score": np.where(letters, sure, 0.0)})

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    if not languages:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.select("doc_id", "text", letters).mapInArrow(rows, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of the folder's ``documents``, learned from two folds of three."""
    docs = load(spark, data_dir, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False))
    vocabulary = Vocabulary(read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    labelled = docs.filter(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull())
    languages, chances = fit(labelled.select("doc_id", "text", "lang"), vocabulary)
    return identify(docs, vocabulary, languages, chances).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
