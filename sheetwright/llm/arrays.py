"""Sorted hash arrays in the shared checkpoint folder, mapped into memory by the workers.

A table keyed by 64-bit hashes is cut into shards by the leading bits of the hash. The task that
holds a shard writes its arrays as ``.npy`` files under a name of its own, so a repeated task
never touches files that others read. Workers map only the files they look into; pages are
shared between the workers of a machine and can be dropped, so tables may exceed memory. Folders
that are no local or mounted path are read through a temporary copy without a name, which
disappears with the worker.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwright.session import checkpoint_root

# Rows meant for one shard.
SHARD_ROWS = 1 << 20


def _place(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def save(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Write arrays under a new name in ``folder`` and return their common path."""
    stem = f"{folder}/{uuid.uuid4().hex}"
    store, path = _place(stem)
    store.create_dir(os.path.dirname(path), recursive=True)
    for name, values in arrays.items():
        with store.open_output_stream(f"{path}-{name}.npy") as out:
            np.lib.format.write_array(out, np.ascontiguousarray(values), allow_pickle=False)
    return stem


def mapped(stem: str, name: str) -> np.ndarray:
    """One array of a saved set, mapped read-only."""
    store, path = _place(stem)
    path = f"{path}-{name}.npy"
    if isinstance(store, fs.LocalFileSystem):
        return np.load(path, mmap_mode="r")
    with tempfile.NamedTemporaryFile() as copy, store.open_input_stream(path) as source:
        while block := source.read(1 << 22):
            copy.write(block)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")


class Shards:
    """Lookup in the shards that :func:`write_shards` wrote; small enough to send with a task."""

    def __init__(self, bits: int, stems: dict[int, str]):
        self.bits, self.stems, self._open = bits, stems, {}

    def __getstate__(self):
        return {"bits": self.bits, "stems": self.stems, "_open": {}}

    def array(self, shard: int, name: str) -> np.ndarray:
        if (shard, name) not in self._open:
            self._open[shard, name] = mapped(self.stems[shard], name)
        return self._open[shard, name]

    def groups(self, hashes: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Shards that sorted hashes fall into, with the run of hashes of each."""
        owner = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        edges = np.flatnonzero(np.diff(owner, prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:]):
            if int(owner[a]) in self.stems:
                yield int(owner[a]), slice(a, b)

    def find(self, hashes: np.ndarray, *names: str, missing: float = 0) -> list[np.ndarray]:
        """Values of the arrays ``names`` for sorted hashes, ``missing`` where a hash is unknown."""
        out: list[np.ndarray] = [None] * len(names)
        for shard, run in self.groups(hashes):
            keys, wanted = self.array(shard, "keys"), hashes[run]
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            known = keys[at] == wanted
            for i, name in enumerate(names):
                values = self.array(shard, name)
                if out[i] is None:
                    out[i] = np.full(len(hashes), missing, values.dtype)
                out[i][run] = np.where(known, values[at], out[i].dtype.type(missing))
        return [np.full(len(hashes), missing, np.float64) if x is None else x for x in out]


def shard_bits(rows: int) -> int:
    return max(1, (rows // SHARD_ROWS).bit_length())


def write_shards(df: DataFrame, key: str, bits: int, build: Callable[[pa.Table], dict[str, np.ndarray]]) -> Shards:
    """Write a table as sorted arrays, one set for each shard of the hashes in ``key``.

    ``build`` gets one shard's rows and returns its arrays, ``keys`` among them, sorted. Only the
    names of the written files come to the driver.
    """
    folder = f"{checkpoint_root(df.sparkSession).rstrip('/')}/arrays-{uuid.uuid4().hex}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        owner = table.column("_shard").to_numpy()
        for shard in np.unique(owner):
            arrays = build(table.filter(pa.array(owner == shard)))
            yield pa.record_batch({"shard": [int(shard)], "stem": [save(folder, arrays)]})

    placed = df.withColumn("_shard", F.shiftrightunsigned(key, 64 - bits)).repartition(1 << bits, "_shard")
    rows = placed.mapInArrow(write, "shard long, stem string").collect()
    return Shards(bits, {r.shard: r.stem for r in rows})
