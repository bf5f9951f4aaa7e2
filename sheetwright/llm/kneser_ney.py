"""A word bigram language model with interpolated modified Kneser-Ney smoothing.

Bigrams are counted in Spark, sharded by their first word, and kept as sorted hash arrays that
the workers map into memory (:mod:`sheetwright.llm.arrays`). The model grows with the corpus and
is never held by one process. A text is a sequence of words, A-Z lower-cased, and one end mark;
the end mark also precedes the first word. Words are recognised by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwright.llm.arrays import Shards, save, shard_bits, write_shards
from sheetwright.llm.hashing import mix, prefix_sums, range_hashes, text_chunks, word_ranges
from sheetwright.session import checkpoint_root, write_and_reread
from sheetwright.sources.tables import load

END = np.uint64(0x5BD1E9955BD1E995)
# Tokens whose bigrams are combined before they are sent on.
COMBINED_TOKENS = 1 << 21


def tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, token hashes and row offsets of runs of rows; every row ends with ``END``."""
    for first, data, offsets in text_chunks(column):
        starts, ends, rows = word_ranges(data, offsets)
        words = range_hashes(prefix_sums(data, fold_case=True), starts, ends)
        yield first, np.insert(words, rows[1:], END), rows + np.arange(len(rows))


def contexts(found: np.ndarray) -> np.ndarray:
    """The token before each token; an end mark comes before the first of a row."""
    return np.concatenate([[END], found[:-1]]).astype(np.uint64)


def pair_keys(before: np.ndarray, after: np.ndarray, bits: int) -> np.ndarray:
    """Hash of a bigram that keeps the leading bits of its first word, which name the shard."""
    low = np.uint64(64 - bits)
    return (before >> low << low) | (mix(before * np.uint64(3) + mix(after)) >> np.uint64(bits))


def _runs(*sorted_keys: np.ndarray) -> np.ndarray:
    """Start of every run of equal keys."""
    new = np.zeros(len(sorted_keys[0]), bool)
    new[:1] = True
    for k in sorted_keys:
        new[1:] |= k[1:] != k[:-1]
    return np.flatnonzero(new)


def _combine(before: np.ndarray, after: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((after, before))
    before, after = before[order], after[order]
    at = _runs(before, after)
    return before[at], after[at], np.add.reduceat(counts[order], at) if len(at) else counts[:0]


def word_counts(docs: DataFrame) -> DataFrame:
    """``(h, n)`` of every different token of the texts."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.unique(found, return_counts=True) for _, found, _ in tokens(batch.column(0))]
            if parts:
                h, n = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
                order = np.argsort(h)
                at = _runs(h[order])
                yield pa.record_batch({"h": h[order][at].view(np.int64), "n": np.add.reduceat(n[order], at)})

    return docs.select("text").mapInArrow(rows, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))


def bigram_blocks(docs: DataFrame, bits: int) -> DataFrame:
    """Combined bigrams, one binary row per shard and run of texts."""
    def block(parts: list[np.ndarray], before: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        after, first = np.concatenate(parts), np.concatenate(before)
        first, after, counts = _combine(first, after, np.ones(len(after), np.uint32))
        owner = (first >> np.uint64(64 - bits)).astype(np.int32)
        edges = np.concatenate([_runs(owner), [len(owner)]])
        for a, b in zip(edges[:-1], edges[1:]):
            at = _runs(first[a:b])
            yield pa.record_batch({
                "shard": pa.array([owner[a]], pa.int32()), "words": [first[a:b][at].tobytes()],
                "sizes": [np.diff(np.append(at, b - a)).astype(np.uint32).tobytes()],
                "after": [after[a:b].tobytes()], "counts": [counts[a:b].astype(np.uint32).tobytes()]})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before = [], []
        for batch in batches:
            for _, found, _ in tokens(batch.column(0)):
                held.append(found)
                before.append(contexts(found))
                if sum(map(len, held)) >= COMBINED_TOKENS:
                    yield from block(held, before)
                    held, before = [], []
        if held:
            yield from block(held, before)

    return docs.select("text").mapInArrow(
        rows, "shard int, words binary, sizes binary, after binary, counts binary")


def write_bigrams(blocks: DataFrame, bits: int) -> DataFrame:
    """Write each shard's bigrams and first words as arrays.

    Returns one row with the ``stem`` and the numbers of bigrams seen once to four times per
    shard, and rows ``(h, n)`` with the number of different first words before a word.
    """
    folder = f"{checkpoint_root(blocks.sparkSession).rstrip('/')}/bigrams"

    def write(shard: int, parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        before, after, counts = _combine(*[np.concatenate(p) for p in zip(*parts)])
        at = _runs(before)
        keys = pair_keys(before, after, bits)
        order = np.argsort(keys)
        seen = [np.add.reduceat((counts == i).astype(np.uint32), at) for i in (1, 2)]
        stem = save(folder, {
            "pairs": keys[order], "pair_counts": counts[order].astype(np.uint32), "keys": before[at],
            "total": np.add.reduceat(counts.astype(np.uint64), at), "once": seen[0], "twice": seen[1],
            "more": np.diff(np.append(at, len(before))).astype(np.uint32) - seen[0] - seen[1]})
        yield pa.record_batch({"stem": pa.array([stem]), "shard": pa.array([shard], pa.int64()), "h": pa.array([None], pa.int64()),
                               "n": pa.array([None], pa.int64()), "often": pa.array([[int((counts == i).sum()) for i in range(1, 5)]])})
        words, n = np.unique(after, return_counts=True)
        none = pa.nulls(len(words))
        yield pa.record_batch({"stem": none.cast(pa.string()), "shard": none.cast(pa.int64()), "h": pa.array(words.view(np.int64)),
                               "n": pa.array(n), "often": none.cast(pa.list_(pa.int64()))})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, ...]]] = {}
        for batch in batches:
            for shard, words, sizes, after, counts in zip(*[c.to_pylist() for c in batch.columns]):
                words = np.repeat(np.frombuffer(words, np.uint64), np.frombuffer(sizes, np.uint32))
                held.setdefault(shard, []).append((words, np.frombuffer(after, np.uint64), np.frombuffer(counts, np.uint32)))
        for shard in sorted(held):
            yield from write(shard, held.pop(shard))

    return blocks.repartition(1 << bits, "shard").mapInArrow(rows, "stem string, shard long, h long, n long, often array<long>")


def discounts(often: list[int]) -> np.ndarray:
    """What is taken off a count of 0, 1, 2 and 3 or more, from the numbers of counts 1 to 4.

    Too small a corpus for the estimates gets one half.
    """
    n1, n2, n3, n4 = often
    if not n1 or not n2 or not n3:
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0, *[min(max(d, 0.01), i + 0.99) for i, d in enumerate(found)]])


@dataclass
class Model:
    """A trained model: where its arrays lie, and its totals."""

    words: Shards
    bigrams: Shards
    n_tokens: int
    n_words: int
    n_bigrams: int
    word_discounts: np.ndarray
    bigram_discounts: np.ndarray
    spare: float  # probability left to all words alike

    def score(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Training count and log10 probability of each token of a run of texts."""
        words, of = np.unique(found, return_inverse=True)
        counts, before = self.words.find(words, "counts", "before")
        low = np.maximum(before - self.word_discounts[np.minimum(before, 3).astype(int)], 0) / max(1, self.n_bigrams)
        low = (low + self.spare / (self.n_words + 1))[of]
        first = contexts(found)
        words, at = np.unique(first, return_inverse=True)
        total, once, twice, more = (x.astype(float) for x in self.bigrams.find(words, "total", "once", "twice", "more"))
        d = self.bigram_discounts
        left = np.where(total > 0, (d[1] * once + d[2] * twice + d[3] * more) / np.maximum(total, 1), 1.0)
        keys, back = np.unique(pair_keys(first, found, self.bigrams.bits), return_inverse=True)
        pairs = np.zeros(len(keys))
        for shard, run in self.bigrams.groups(keys):
            known = self.bigrams.array(shard, "pairs")
            i = np.minimum(np.searchsorted(known, keys[run]), len(known) - 1)
            pairs[run] = np.where(known[i] == keys[run], self.bigrams.array(shard, "pair_counts")[i], 0)
        pairs = pairs[back]
        high = np.maximum(pairs - d[np.minimum(pairs, 3).astype(int)], 0) / np.maximum(total, 1)[at]
        return counts[of], np.log10(high + left[at] * low)


def train(docs: DataFrame) -> Model:
    """Count and store the model of the documents' texts; a null text counts as empty."""
    counts = write_and_reread(word_counts(docs))
    n_words, n_tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    bits = shard_bits(n_tokens)
    found = write_and_reread(write_bigrams(bigram_blocks(docs, bits), bits))
    stems = found.filter("stem is not null").select("stem", "shard", "often").collect()
    before = found.filter("h is not null").groupBy("h").agg(F.sum("n").alias("before"))
    both = write_and_reread(counts.join(before, "h"))
    seen = both.agg(*[F.count_if(F.col("before") == i) for i in range(1, 5)], F.count_if(F.col("before") > 2),
                    F.coalesce(F.sum("before"), F.lit(0))).first()

    def build(table: pa.Table) -> dict[str, np.ndarray]:
        keys = table.column("h").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        return {"keys": keys[order], "counts": table.column("n").to_numpy()[order], "before": table.column("before").to_numpy()[order]}

    d = discounts(seen[:4])
    return Model(
        words=write_shards(both, "h", shard_bits(n_words), build), bigrams=Shards(bits, {r.shard: r.stem for r in stems}),
        n_tokens=n_tokens, n_words=n_words, n_bigrams=seen[5], word_discounts=d,
        bigram_discounts=discounts([sum(r.often[i] for r in stems) for i in range(4)]),
        spare=float(d[1] * seen[0] + d[2] * seen[1] + d[3] * seen[4]) / seen[5] if seen[5] else 1.0)


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Token counts and log10 probabilities of every document's whole text.

    ``score`` is the model's, ``base_score`` that of single words with half a count added to
    each. A null or empty text is just its end mark. Repeated rows are each scored. Perplexity is
    ``10 ** (-score / n_tokens)``.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found, offsets in tokens(batch.column("text")):
                counts, scores = model.score(found)
                base = np.log10((counts + 0.5) / (model.n_tokens + 0.5 * (model.n_words + 1)))
                n = len(offsets) - 1
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(first, n), "n_tokens": np.diff(offsets),
                    "n_known": np.add.reduceat((counts > 0).astype(np.int64), offsets[:-1]),
                    "base_score": np.add.reduceat(base, offsets[:-1]), "score": np.add.reduceat(scores, offsets[:-1])})

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, the same in every run."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the folder's ``documents``, by a model trained on four folds of five."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 1, F.lit(False))
    model = train(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
