"""Documents whose sets of word shingles overlap, grouped into components.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold. The
search counts occurrences in inverted lists, split into short and long ones: lists of rare
shingles are merged (one shuffle on the shingle), lists of common shingles are never read but
probed by binary search in the sorted sets of the candidates the short lists gave. A pair that
reaches the threshold must share one of its rarest shingles, so nothing is missed.

Inside a list the documents are first compared with one hub, the one with the most common
shingles, which links groups of near copies in linear time. Only documents that are still in
different components are then compared with each other, and only if enough of both sets lies
behind the shared shingle.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwright.llm.arrays import mapped, save
from sheetwright.llm.graph import connected_components
from sheetwright.llm.hashing import mix, shingle_sets
from sheetwright.session import checkpoint_root, write_and_reread
from sheetwright.sources.tables import load

# One document in this many is read to learn which shingles are common; at most so many of those
# are kept (8 bytes each). They only set the order in which lists are searched: links do not
# depend on them.
SAMPLED_ONE_IN = 10
COMMON_SHINGLES = 1_000_000
# Candidate documents whose ids are broadcast (8 bytes each); more are joined with a shuffle.
BROADCAST_IDS = 2_000_000


def _signed(a: np.ndarray) -> pa.Array:
    return pa.array(a.view(np.int64))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), _signed(values))


def set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """64-bit key of each set; equal sets have equal keys."""
    return mix(np.array([mix(s + np.uint64(len(s))).sum(dtype=np.uint64) for s in sets], np.uint64))


def common_shingles(docs: DataFrame, width: int, one_in: int, most: int) -> np.ndarray:
    """Shingles found more than once in a sample of one document in ``one_in``, most frequent first."""
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in shingle_sets(batch.column(0), width):
                yield pa.record_batch({"h": _signed(s)})

    sampled = docs.filter(F.xxhash64("doc_id") % one_in == 0).select("text")
    found = sampled.mapInArrow(explode, "h long").groupBy("h").count().filter("count > 1")
    rows = found.orderBy(F.desc("count"), "h").limit(most).select("h").toArrow()
    return rows.column(0).to_numpy().view(np.uint64)


def _prefix_rows(width: int, share: Fraction, common: np.ndarray):
    """Mapper giving each document's set size, set key and rarest shingles."""
    order = np.argsort(common)
    ordered, ranks = common[order], (len(common) - order).astype(np.int64)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), width))
            keys, firsts, known = set_keys(sets), [], []
            for key, s in zip(keys.tolist(), sets):
                rank = np.zeros(len(s), np.int64)
                if len(ordered) and len(s):
                    at = np.minimum(np.searchsorted(ordered, s), len(ordered) - 1)
                    rank = np.where(ordered[at] == s, ranks[at], 0)
                known.append(int(1000 * np.count_nonzero(rank) / max(1, len(s))))
                if key in sent or not len(s):  # a task sends the shingles of equal sets once
                    firsts.append(s[:0])
                    continue
                sent.add(key)
                needed = -(-len(s) * share.numerator // share.denominator)
                firsts.append(s[np.lexsort((s, rank))[:len(s) - needed + 1]])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n": pa.array([len(s) for s in sets], pa.int64()),
                "node": _signed(keys), "common": pa.array(known, pa.int32()), "rare": _lists(firsts)})

    return rows


def _store_sets(width: int, folder: str):
    """Mapper writing whole sets to a file of each batch; returns where each set lies."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), width))
            sizes = np.array([len(s) for s in sets], np.int64)
            stem = save(folder, {"sets": np.concatenate(sets)})
            yield pa.record_batch({"node": _signed(set_keys(sets)), "stem": [stem] * len(sets),
                                   "start": np.cumsum(sizes) - sizes, "size": sizes})

    return rows


def _reaching(share: Fraction):
    """Mapper keeping the pairs whose sets overlap enough, by binary probes of the longer set."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files: dict[str, np.ndarray] = {}

        def found(place: dict) -> np.ndarray:
            if place["stem"] not in files:
                files[place["stem"]] = mapped(place["stem"], "sets")
            return files[place["stem"]][place["start"]:place["start"] + place["size"]]

        for batch in batches:
            keep = []
            for a, b in zip(batch.column("at").to_pylist(), batch.column("bt").to_pylist()):
                x, y = sorted((found(a), found(b)), key=len)
                both = int(np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x))
                keep.append(both * share.denominator >= share.numerator * (len(x) + len(y) - both))
            yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b")}).filter(pa.array(keep, pa.bool_()))

    return rows


def stored_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """Write the sets of the ``wanted`` documents once; returns ``(node, at)``, the place of each set.

    Sets stay in files that the workers map into memory, so only their places are shuffled.
    """
    wanted = write_and_reread(wanted)
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    folder = f"{checkpoint_root(docs.sparkSession).rstrip('/')}/sets-{uuid.uuid4().hex}"
    places = write_and_reread(docs.join(wanted, "doc_id", "left_semi").select("text").mapInArrow(
        _store_sets(width, folder), "node long, stem string, start long, size long"))
    return places.groupBy("node").agg(F.min(F.struct("stem", "start", "size")).alias("at"))


def linked(pairs: DataFrame, places: DataFrame, share: Fraction) -> DataFrame:
    """The candidate pairs ``(a, b)`` of set keys that reach the threshold."""
    one, two = places.withColumnsRenamed({"node": "a"}), places.withColumnsRenamed({"node": "b", "at": "bt"})
    return write_and_reread(pairs.join(one, "a").join(two, "b").select("a", "b", "at", "bt").mapInArrow(
        _reaching(share), "a long, b long"))


def overlap_components(docs: DataFrame, width: int = 5, threshold: str = "0.75") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document.

    Shingles are runs of ``width`` words, A-Z lower-cased; a document with fewer words has its
    whole word sequence as one. Documents link when the Jaccard similarity of their sets is at
    least ``threshold``; ``component_id`` is the smallest ``doc_id`` reachable by links. A null,
    empty or blank text has no shingles and is a component of its own. Rows that repeat a
    ``doc_id`` are returned once each. An empty table gives an empty result. Shingles and sets
    are compared by 64-bit hashes.
    """
    share = Fraction(threshold)
    docs = docs.select("doc_id", "text")
    common = common_shingles(docs, width, SAMPLED_ONE_IN, COMMON_SHINGLES)
    rows = write_and_reread(docs.mapInArrow(
        _prefix_rows(width, share, common), "doc_id long, n long, node long, common int, rare array<long>"))
    firsts = rows.filter("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))

    shingle = Window.partitionBy("h")
    lists = (rows.select(F.posexplode("rare").alias("pos", "h"), "node", "n", "common")
             .withColumn("hub", F.max(F.struct("common", "n", "node", "pos")).over(shingle))
             .withColumn("low", F.min("node").over(shingle)).withColumn("top", F.max("node").over(shingle)))
    lists = write_and_reread(lists.filter("low <> top").select("h", "node", "n", "pos", "hub"))

    places = stored_sets(docs, firsts.join(lists.select("node").distinct(), "node", "left_semi").select("doc_id"), width)

    def may_reach(x: str, y: str) -> Column:
        """Whether two sets can reach the threshold if this is the first shingle they share.

        All sets are ordered alike, so nothing before its places in them is shared.
        """
        most = F.least(F.col(f"{x}n") - F.col(f"{x}pos"), F.col(f"{y}n") - F.col(f"{y}pos"))
        return most * (share.denominator + share.numerator) >= (F.col(f"{x}n") + F.col(f"{y}n")) * share.numerator

    near = lists.filter((F.col("node") != F.col("hub.node")) & may_reach("", "hub.")).select(
        F.greatest("node", "hub.node").alias("a"), F.least("node", "hub.node").alias("b")).distinct()
    links = linked(near, places, share)

    groups = connected_components(links)
    open_lists = (lists.select("h", "node", "n", "pos").distinct().join(groups, "node", "left")
                  .withColumn("component", F.coalesce("component", "node"))
                  .withColumn("low", F.min("component").over(shingle)).withColumn("top", F.max("component").over(shingle))
                  .filter("low <> top").drop("low", "top"))
    open_lists = write_and_reread(open_lists)
    x, y = open_lists.alias("x"), open_lists.alias("y")
    rest = x.join(y, (F.col("x.h") == F.col("y.h")) & (F.col("x.node") > F.col("y.node"))
                  & (F.col("x.component") != F.col("y.component")) & may_reach("x.", "y.")).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct().join(near, ["a", "b"], "left_anti")
    links = links.union(linked(rest, places, share))

    groups = connected_components(links)
    named = firsts.join(groups, "node").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    members = firsts.withColumnRenamed("doc_id", "first").join(groups.join(named, "component"), "node", "left").select(
        "node", F.coalesce("component_id", "first").alias("component_id"))
    return rows.select("doc_id", "n", F.when(F.col("n") > 0, F.col("node")).alias("node")).join(members, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle-overlap component of every document of the folder's ``documents`` table."""
    return overlap_components(load(spark, data_dir, "documents"))
