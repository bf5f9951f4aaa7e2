"""Removing every passage of the corpus that occurs a second time, byte for byte.

A byte goes if some string of ``length`` bytes that covers it also starts elsewhere. Sorting the
suffixes of the whole corpus would move a multiple of its size, so suffixes are first narrowed:

1. Every window of ``length`` bytes picks the smallest hash of its short substrings. Equal
   windows pick the same one, and neighbouring windows mostly share it, so a text falls into
   runs of windows with one pick each. Only runs whose pick occurs elsewhere can repeat.
2. A run whose whole stretch of text occurs elsewhere repeats entirely; hashes of the stretches
   settle that.
3. The windows of the other runs whose pick occurs elsewhere, at the edges of repeated passages,
   are counted one by one by their hashes. Equal windows are added up before they are shuffled,
   so a passage with many different surroundings gathers nowhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwright.llm.arrays import Shards, shard_bits, write_shards
from sheetwright.llm.hashing import mix, prefix_sums, range_hashes, text_chunks
from sheetwright.session import write_and_reread
from sheetwright.sources.tables import load


@dataclass
class Runs:
    """Runs of window starts ``first..last`` of a chunk of texts that share a pick."""

    first: np.ndarray
    last: np.ndarray
    pick: np.ndarray
    stretch: np.ndarray  # hash of the text the windows cover, and of where the pick lies in it
    row: np.ndarray


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Runs:
    """Runs of all windows that lie within one row."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return Runs(none, none, none.view(np.uint64), none.view(np.uint64), none)
    part = length // 4
    sums = prefix_sums(data)
    at = np.arange(len(data) - part + 1)
    hashes = range_hashes(sums, at, at + part)
    low = np.uint64((1 << int(len(data)).bit_length()) - 1)
    best, width, wanted = (hashes & ~low) | at.astype(np.uint64), 1, length - part + 1
    while width * 2 <= wanted:  # smallest of 1, 2, 4, ... neighbours
        best = np.minimum(best[:len(best) - width], best[width:])
        width *= 2
    best = np.minimum(best[:len(best) - (wanted - width)], best[wanted - width:])
    inside = np.zeros(len(best) + 1, np.int32)
    begins, ends = offsets[:-1], offsets[1:] - length + 1
    some = ends > begins
    np.add.at(inside, begins[some], 1)
    np.add.at(inside, ends[some], -1)
    starts = np.flatnonzero(np.cumsum(inside[:-1]))
    picks = (best[starts] & low).astype(np.int64)
    rows = np.searchsorted(offsets, starts, "right") - 1
    new = np.ones(len(starts), bool)
    new[1:] = (picks[1:] != picks[:-1]) | (rows[1:] != rows[:-1])
    a = np.flatnonzero(new)
    b = np.append(a[1:], len(starts)) - 1 if len(a) else a
    first, last, picks = starts[a], starts[b], picks[a]
    stretch = mix(range_hashes(sums, first, last + length) * np.uint64(3) + (picks - first).astype(np.uint64))
    return Runs(first, last, hashes[picks], stretch, rows[a])


def _places(ids: pa.Array, runs: Runs, offsets: np.ndarray) -> np.ndarray:
    """A hash that names the place of each run, to choose one of equal stretches."""
    doc = ids.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return mix(mix(doc[runs.row]) + (runs.first - offsets[runs.row]).astype(np.uint64)) >> np.uint64(1)


def stretches_of(docs: DataFrame, length: int) -> DataFrame:
    """``(pick, stretch, place, n)`` of all runs; ``place`` names one of the ``n`` places of a stretch."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for first, data, offsets in text_chunks(batch.column("text")):
                runs = window_runs(data, offsets, length)
                parts.append((runs.pick, runs.stretch, _places(batch.column("doc_id").slice(first), runs, offsets)))
            pick, stretch, place = (np.concatenate(p) for p in zip(*parts)) if parts else [np.zeros(0, np.uint64)] * 3
            order = np.lexsort((place, stretch))
            pick, stretch, place = pick[order], stretch[order], place[order]
            stretch, at, n = np.unique(stretch, return_index=True, return_counts=True)
            yield pa.record_batch({"pick": pick[at].view(np.int64), "stretch": stretch.view(np.int64),
                                   "place": place[at].view(np.int64), "n": n})

    found = docs.mapInArrow(rows, "pick long, stretch long, place long, n long")
    return found.groupBy("pick", "stretch").agg(F.min("place").alias("place"), F.sum("n").alias("n"))


def _sorted_arrays(table: pa.Table) -> dict[str, np.ndarray]:
    keys = table.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return {"keys": keys[order], "value": table.column("value").to_numpy()[order]}


def _lookup(df: DataFrame, key: str, value: Column) -> Shards:
    """Sorted arrays of a table's keys and values."""
    df = write_and_reread(df.select(F.col(key).alias("key"), value.alias("value")))
    return write_shards(df, "key", shard_bits(df.count()), _sorted_arrays)


def _find(table: Shards, hashes: np.ndarray, missing: int) -> np.ndarray:
    """Values of hashes in any order."""
    names, of = np.unique(hashes, return_inverse=True)
    return table.find(names, "value", missing=missing)[0][of]


def _windows(data: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of all windows of the runs ``first..last``."""
    sizes = last - first + 1
    at = np.arange(int(sizes.sum())) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
    return at, range_hashes(prefix_sums(data), at, at + length)


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``(doc_id, text, n_bytes, n_removed, n_spans)``: every text without its repeated bytes.

    Texts are UTF-8 bytes; ``text`` is what remains, as binary, since a passage may begin inside a
    character. Strings are judged on the input, overlapping ones count, and none crosses from one
    document to another. ``n_spans`` counts the maximal runs of removed bytes. A null text counts
    as empty; rows that repeat are documents of their own and lose what they share. An empty table
    gives an empty result. Strings are compared by 64-bit hashes.
    """
    docs = docs.select("doc_id", "text")
    known = write_and_reread(stretches_of(docs, length))
    repeated = _lookup(known.filter("n > 1"), "stretch", F.col("place"))
    picks = known.groupBy("pick").agg(F.min("stretch").alias("low"), F.max("stretch").alias("top")).filter("low <> top")
    shared = _lookup(picks, "pick", F.lit(1).cast("byte"))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column("text")):
                runs = window_runs(data, offsets, length)
                place = _find(repeated, runs.stretch, -1)
                once = (place == -1) | (place == _places(batch.column("doc_id").slice(first), runs, offsets).view(np.int64))
                sent = once & (_find(shared, runs.pick, 0) > 0)
                windows, n = np.unique(_windows(data, runs.first[sent], runs.last[sent], length)[1], return_counts=True)
                yield pa.record_batch({"window": windows.view(np.int64), "n": n})

    counted = docs.mapInArrow(edges, "window long, n long").groupBy("window").agg(F.sum("n").alias("n"))
    windows = _lookup(counted.filter("n > 1"), "window", F.lit(1).cast("byte"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column("text")):
                runs = window_runs(data, offsets, length)
                whole = _find(repeated, runs.stretch, -1) != -1
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, runs.first[whole], 1)
                np.add.at(change, runs.last[whole] + length, -1)
                edge = ~whole & (_find(shared, runs.pick, 0) > 0)
                at, hashes = _windows(data, runs.first[edge], runs.last[edge], length)
                at = at[_find(windows, hashes, 0) > 0]
                np.add.at(change, at, 1)
                np.add.at(change, at + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                begins[offsets[:-1][offsets[:-1] < len(gone)]] = gone[offsets[:-1][offsets[:-1] < len(gone)]]
                removed, spans = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, begins))
                kept, left = data[~gone].tobytes(), offsets - removed
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(first, len(offsets) - 1),
                    "text": pa.array([kept[a:b] for a, b in zip(left[:-1].tolist(), left[1:].tolist())], pa.binary()),
                    "n_bytes": np.diff(offsets), "n_removed": np.diff(removed), "n_spans": np.diff(spans)})

    return docs.mapInArrow(rows, "doc_id long, text binary, n_bytes long, n_removed long, n_spans long")


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of the folder's ``documents`` without passages of 200 bytes that repeat."""
    found = remove_repeats(load(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
