"""Count-min sketch of keys that are spread over blocks of documents.

Each block counts its keys in a sketch of its own and hands on the cells that
it has used, stripe by stripe. Stripes of all blocks are merged by adding them
up, and each block learns which of its cells were used at least twice. As cells
only ever count too much, no repeated key is missed. A stripe has a fixed
width; larger inputs have more stripes, so the share of false alarms stays and
neither a task nor the driver holds the whole sketch.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.llm.corpus import mixed, texts

#: Text bytes of a block of documents, about.
BLOCK_BYTES = 8 << 20
#: Cells of a stripe; cells per key; rows of the sketch.
WIDTH = 1 << 22
CELLS = 4
ROWS = 2
#: Stands for a null ``doc_id``.
LEAST_ID = -(1 << 63)
Keys = Callable[[list[bytes]], np.ndarray]


def in_blocks(docs: DataFrame, carried: bool = False) -> tuple[DataFrame, int]:
    """``doc_id``, ``body`` and ``block``, by a hash of both; and the bytes of all bodies. A null ``doc_id`` counts as the least.

    If ``carried``, the struct ``row`` has the document's other columns.
    """
    rows = texts(docs, F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row")) if carried else texts(docs)
    rows = rows.withColumn("doc_id", F.coalesce("doc_id", F.lit(LEAST_ID)))
    total = rows.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id", "body"), F.lit(total // BLOCK_BYTES + 1)).cast("int")
    return rows.withColumn("block", block), total


def stripes_for(keys: int) -> int:
    return 1 << max(0, (CELLS * keys // WIDTH).bit_length())


def cells(keys: np.ndarray, stripes: int) -> np.ndarray:
    """Cells of each key, first all of the first row, then all of the second."""
    n = np.uint64(stripes * WIDTH - 1)
    return np.concatenate([(mixed(keys + np.uint64(r)) & n) + np.uint64(r) * (n + np.uint64(1)) for r in range(ROWS)])


def _pack(cell: np.ndarray) -> bytes:
    """Ascending numbers as compressed differences, with bytes of equal weight side by side."""
    return pa.compress(np.diff(cell, prepend=np.uint64(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * n, "zstd"), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.int64)


def repeated_cells(blocks: DataFrame, keys_of: Keys, stripes: int) -> DataFrame:
    """``block``, ``stripe`` and ``bits``: which of the block's cells, in ascending order, were used twice or more in all."""

    def count(block: pa.Table) -> pa.Table:
        used, times = np.unique(cells(keys_of(block["body"].to_pylist()), stripes), return_counts=True)
        at = np.searchsorted(used, np.arange(ROWS * stripes + 1, dtype=np.uint64) * np.uint64(WIDTH))
        rows = [(s, b - a, _pack(used[a:b] & np.uint64(WIDTH - 1)), np.packbits(times[a:b] > 1).tobytes())
                for s, (a, b) in enumerate(zip(at, at[1:])) if a < b]
        stripe, n, cell, twice = zip(*rows) if rows else [()] * 4
        return pa.table({"stripe": pa.array(stripe, pa.int32()), "block": pa.array([block["block"][0].as_py()] * len(rows), pa.int32()),
                         "n": pa.array(n, pa.int32()), "cells": pa.array(cell, pa.binary()), "twice": pa.array(twice, pa.binary())})

    def merge(stripe: pa.Table) -> pa.Table:
        total = np.zeros(WIDTH, np.uint8)
        sketches = list(zip(stripe["n"].to_pylist(), stripe["cells"].to_pylist(), stripe["twice"].to_pylist()))
        for n, data, twice in sketches:
            used = _unpack(data, n)
            total[used] = np.minimum(total[used] + 1 + np.unpackbits(np.frombuffer(twice, np.uint8), count=len(used)), 2)
        bits = [np.packbits(total[_unpack(data, n)] > 1).tobytes() for n, data, _ in sketches]
        return pa.table({"block": stripe["block"], "stripe": stripe["stripe"], "bits": pa.array(bits, pa.binary())})

    sketches = blocks.groupBy("block").applyInArrow(count, "stripe int, block int, n int, cells binary, twice binary")
    return sketches.groupBy("stripe").applyInArrow(merge, "block int, stripe int, bits binary")


def repeated(keys: np.ndarray, stripes: int, bits: pa.Table) -> np.ndarray:
    """Which of a block's keys have only cells that were used at least twice; ``bits`` are the block's rows of ``repeated_cells``."""
    used, place = np.unique(cells(keys, stripes), return_inverse=True)
    sizes = np.bincount((used // np.uint64(WIDTH)).astype(np.int64), minlength=ROWS * stripes)
    bits = bits.take(pc.sort_indices(bits["stripe"]))
    parts = [np.unpackbits(np.frombuffer(b, np.uint8), count=sizes[s]) for s, b in zip(bits["stripe"].to_pylist(), bits["bits"].to_pylist())]
    flags = np.concatenate(parts) if parts else np.zeros(0, np.uint8)
    return flags[place].reshape(ROWS, -1).all(axis=0)
