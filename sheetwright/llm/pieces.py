"""SentencePiece encoding and decoding with a fixed vocabulary.

Texts are cut wherever two neighbouring bytes never stand side by side in a piece, so that no
piece crosses a cut, and every different segment is encoded once for the whole corpus. A segment's
substrings are joined to the piece table; the matches are the edges of its lattice, over which a
fold keeps the best-scoring path to every position (Viterbi). The resulting dictionary of
segments is written as sorted hash arrays, which the workers map into memory to encode texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwright.llm.arrays import shard_bits, write_shards
from sheetwright.llm.hashing import cut_ranges, prefix_sums, range_hashes, text_chunks
from sheetwright.llm.text import let
from sheetwright.session import write_and_reread
from sheetwright.sources.tables import load

SPACE = "▁"
# Segments a worker remembers as sent, one for each remainder of their hashes.
SENT_SLOTS = 1 << 20
# Partitions of the segments for each one of the texts.
EDGE_PARTITIONS = 8
# Characters of a segment whose edges are folded together, a power of two.
BLOCK = 256


def read_pieces(path: str) -> list[tuple[str, float, bool]]:
    """``(piece, score, is_byte)`` of every id of a SentencePiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i), model.is_byte(i)) for i in range(model.get_piece_size())]


def joined_bytes(pieces: list[tuple[str, float, bool]]) -> np.ndarray:
    """Table of the byte pairs that stand side by side inside some piece or character."""
    table = np.zeros((256, 256), bool)
    table[:, 0x80:0xC0] = True  # never cut inside a character
    for piece, _, is_byte in pieces:
        if not is_byte:
            data = np.frombuffer(piece.replace(SPACE, " ").encode(), np.uint8)
            table[data[:-1], data[1:]] = True
    return table


def segment_ranges(data: np.ndarray, offsets: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the segments no piece can cross, and each row's segment offsets."""
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    cut[1:-1] |= ~joined[data[:-1], data[1:]]
    edges = np.flatnonzero(cut)
    return edges[:-1], edges[1:], np.searchsorted(edges[:-1], offsets)


def with_leading_space(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The encoder starts every text that is not empty with a space of its own."""
    filled = np.flatnonzero(np.diff(offsets))
    return np.insert(data, offsets[filled], 32), offsets + np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])


def different_segments(docs: DataFrame, joined: np.ndarray) -> DataFrame:
    """``(h, segment)`` of every different segment of the texts, spaces written as in the pieces."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = np.zeros(SENT_SLOTS, np.uint64)
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0)):
                data, offsets = with_leading_space(data, offsets)
                starts, ends, _ = segment_ranges(data, offsets, joined)
                hashes = range_hashes(prefix_sums(data), starts, ends)
                slots = (hashes % np.uint64(SENT_SLOTS)).astype(np.int64)
                fresh = np.flatnonzero(sent[slots] != hashes)
                hashes, at = np.unique(hashes[fresh], return_index=True)
                sent[slots[fresh[at]]] = hashes
                yield pa.record_batch({"h": hashes.view(np.int64), "segment": cut_ranges(data, starts[fresh[at]], ends[fresh[at]])})

    # Dealt out by hash alone, so that the segments' edges can be grouped without another shuffle.
    # Edges take far more memory than texts, hence more partitions than the texts have.
    partitions = EDGE_PARTITIONS * docs.rdd.getNumPartitions()
    found = docs.select("text").mapInArrow(rows, "h long, segment string").repartition(partitions, "h").distinct()
    return found.select("h", F.replace("segment", F.lit(" "), F.lit(SPACE)).alias("segment"))


def best_path(blocks: Column, n: Column, longest: int) -> Column:
    """Ids on the best path through a lattice of ``n`` characters.

    ``blocks`` holds the edges ``(end, start, id, score)``, a sorted array for every ``BLOCK`` end
    positions. They are folded into the best last step to every position; of equal scores the first
    wins, that is the longest last piece. A block starts from the last ``longest`` steps of the one
    before, so the work grows in proportion to ``n``.
    """
    step = "struct<score:double,start:int,id:int>"

    def fold_block(edges: Column, border: Column, before: Column) -> Column:
        # Position p is at index p - 1 - before.
        def fold(best: Column, e: Column) -> Column:
            score = F.when(e["start"] == 0, e["score"]).otherwise(e["score"] + F.get(best, e["start"] - 1 - before)["score"])
            found = F.array(F.struct(score.alias("score"), e["start"].alias("start"), e["id"].alias("id")))
            at = e["end"] - before
            return (F.when(at > F.size(best), F.concat(best, found))
                    .when(score > F.get(best, at - 1)["score"], F.concat(F.slice(best, 1, at - 1), found)).otherwise(best))

        return F.aggregate(edges, border, fold)

    def next_block(state: Column, edges: Column) -> Column:
        border = F.size(state["border"])
        return let(fold_block(edges, state["border"], F.size(state["done"]) * BLOCK - border), lambda best: F.struct(
            F.slice(best, F.greatest(F.lit(1), F.size(best) - longest + 1), F.lit(longest)).alias("border"),
            F.concat(state["done"], F.array(F.slice(best, border + 1, F.lit(BLOCK)))).alias("done")))

    def walk_block(state: Column, steps: Column) -> Column:
        first = state["left"] * BLOCK
        start = F.struct(state["at"].alias("at"), F.array().cast("array<int>").alias("ids"))
        return let(F.aggregate(steps, start, lambda w, _: F.when(w["at"] <= first, w).otherwise(
            let(F.get(steps, w["at"] - 1 - first), lambda s: F.struct(
                s["start"].alias("at"), F.concat(F.array(s["id"]), w["ids"]).alias("ids"))))), lambda w: F.struct(
                    w["at"].alias("at"), (state["left"] - 1).alias("left"), F.concat(state["ids"], F.array(w["ids"])).alias("ids")))

    done = F.aggregate(blocks, F.struct(F.array().cast(f"array<{step}>").alias("border"), F.array().cast(f"array<array<{step}>>").alias("done")),
                       next_block, lambda state: state["done"])
    end = F.struct(n.alias("at"), (F.size(blocks) - 1).alias("left"), F.array().cast("array<array<int>>").alias("ids"))
    return let(done, lambda d: F.aggregate(F.reverse(d), end, walk_block, lambda w: F.flatten(F.reverse(w["ids"]))))


def utf8_bytes(code: Column) -> Column:
    """The UTF-8 bytes of a code point."""
    def tail(shift: int) -> Column:
        return F.shiftright(code, shift).bitwiseAND(63) + 128

    return (F.when(code < 0x80, F.array(code)).when(code < 0x800, F.array(F.shiftright(code, 6) + 192, tail(0)))
            .when(code < 0x10000, F.array(F.shiftright(code, 12) + 224, tail(6), tail(0)))
            .otherwise(F.array(F.shiftright(code, 18) + 240, tail(12), tail(6), tail(0))))


def encode_segments(segments: DataFrame, pieces: list[tuple[str, float, bool]]) -> DataFrame:
    """``(h, ids)`` of every segment; characters without a piece become the ids of their bytes.

    Substrings and pieces are joined by their 64-bit hashes. Segments arrive dealt out by ``h`` and
    the piece table is broadcast, so collecting a segment's edges needs no further shuffle.
    """
    spark = segments.sparkSession
    longest = max(len(p) for p, _, is_byte in pieces if not is_byte)
    normal = [(p, i, float(score)) for i, (p, score, is_byte) in enumerate(pieces) if not is_byte and score < 0]
    table = F.broadcast(spark.createDataFrame(normal, "piece string, id int, score double").select(
        F.xxhash64("piece").alias("p"), "id", "score"))
    unknown = min(score for _, _, score in normal) - 10
    byte_ids = {int(p[3:5], 16): i for i, (p, _, is_byte) in enumerate(pieces) if is_byte}
    of_byte = F.array(*[F.lit(byte_ids[b]) for b in range(256)])

    windows = segments.select("h", F.length("segment").alias("size"), "segment").withColumn(
        "first", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(BLOCK)))).select(
        "h", "size", "first", F.substring("segment", F.col("first") + 1, F.lit(BLOCK + longest - 1)).alias("window"))
    parts = windows.withColumn("at", F.explode(F.sequence(F.lit(0), F.least(F.lit(BLOCK), F.length("window")) - 1))).withColumn(
        "n", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), F.length("window") - F.col("at"))))).select(
        "h", "size", (F.col("first") + F.col("at")).alias("start"), "n", F.substring("window", F.col("at") + 1, F.col("n")).alias("part"))
    edges = parts.withColumn("p", F.xxhash64("part")).join(table, "p", "left").filter("id is not null or n = 1").select("h", "size", F.struct(
        (F.col("start") + F.col("n")).alias("end"), "start", F.coalesce("id", -F.ascii("part")).alias("id"),
        F.coalesce("score", F.lit(unknown)).alias("score")).alias("edge"))
    blocks = edges.groupBy("h", "size", F.shiftright(F.col("edge.end") - 1, BLOCK.bit_length() - 1).alias("block")).agg(
        F.sort_array(F.collect_list("edge")).alias("edges"))
    found = blocks.groupBy("h", "size").agg(F.sort_array(F.collect_list(F.struct("block", "edges")))["edges"].alias("blocks")).select(
        "h", best_path(F.col("blocks"), F.col("size"), longest).alias("path"))
    return found.select("h", F.when(F.exists("path", lambda i: i <= 0), F.flatten(F.transform("path", lambda i: F.when(
        i <= 0, F.transform(utf8_bytes(-i), lambda b: F.get(of_byte, b))).otherwise(F.array(i))))).otherwise(F.col("path")).alias("ids"))


def _dictionary(table: pa.Table) -> dict[str, np.ndarray]:
    table = table.select(["h", "ids"]).combine_chunks()
    keys = table.column("h").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    ids = table.column("ids").take(pa.array(order)).combine_chunks()
    ids = ids.chunk(0) if isinstance(ids, pa.ChunkedArray) else ids
    offsets = ids.offsets.to_numpy().astype(np.int64)
    return {"keys": keys[order], "starts": offsets[:-1], "sizes": np.diff(offsets).astype(np.int32),
            "ids": ids.values.to_numpy().astype(np.int32)}


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + size]`` one after another."""
    ends = np.cumsum(sizes, dtype=np.int64)
    return values[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``(doc_id, n_pieces, ids, restored)`` of every document, for the model file ``path``.

    ``ids`` encode the whole text with the model's pieces and scores; ``restored`` tells whether
    decoding them gives the text back, which fails only for texts with the character that
    stands for a space. A null or empty text has no pieces. Repeated rows are each returned. An
    empty table gives an empty result.
    """
    pieces = read_pieces(path)
    joined = joined_bytes(pieces)
    docs = docs.select("doc_id", "text")
    segments = different_segments(docs, joined)
    encoded = write_and_reread(encode_segments(segments, pieces))
    shards = write_shards(encoded, "h", shard_bits(encoded.count()), _dictionary)
    raw = [bytes([int(p[3:5], 16)]) if is_byte else p.replace(SPACE, " ").encode() for p, _, is_byte in pieces]
    piece_sizes = np.array([len(r) for r in raw], np.int64)
    piece_starts, piece_bytes = np.cumsum(piece_sizes) - piece_sizes, np.frombuffer(b"".join(raw), np.uint8)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column("text")):
                data, offsets = with_leading_space(data, offsets)
                starts, ends, owners = segment_ranges(data, offsets, joined)
                hashes, of = np.unique(range_hashes(prefix_sums(data), starts, ends), return_inverse=True)
                sizes, known, base = np.zeros(len(hashes), np.int64), [], 0
                places = np.zeros(len(hashes), np.int64)
                for shard, run in shards.groups(hashes):
                    at = np.searchsorted(shards.array(shard, "keys"), hashes[run])
                    size = shards.array(shard, "sizes")[at].astype(np.int64)
                    known.append(_gather(shards.array(shard, "ids"), shards.array(shard, "starts")[at], size))
                    sizes[run], places[run] = size, base + np.cumsum(size) - size
                    base += int(size.sum())
                ids = _gather(np.concatenate(known) if known else np.zeros(0, np.int32), places[of], sizes[of])
                edges = np.concatenate([[0], np.cumsum(sizes[of])])[owners]
                decoded = _gather(piece_bytes, piece_starts[ids], piece_sizes[ids])
                ends_at = np.concatenate([[0], np.cumsum(piece_sizes[ids])])[edges]
                same = [np.array_equal(decoded[a:b], data[c:d]) for a, b, c, d in zip(
                    ends_at[:-1], ends_at[1:], offsets[:-1], offsets[1:])]
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(first, len(same)), "n_pieces": np.diff(edges),
                    "ids": pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(ids)), "restored": pa.array(same, pa.bool_())})

    return docs.mapInArrow(rows, "doc_id long, n_pieces long, ids array<int>, restored boolean")


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """``(doc_id, text)`` of texts given as ``(doc_id, ids)``; null ids give a null text."""
    raw = [bytes([int(p[3:5], 16)]) if is_byte else p.replace(SPACE, " ").encode() for p, _, is_byte in read_pieces(path)]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if ids is None else b"".join(raw[i] for i in ids)[1:].decode(errors="replace")
                     for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(rows, "doc_id long, text string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the folder's ``documents`` as piece ids of the vocabulary in TOKENIZER_DIR."""
    return encode_texts(load(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
