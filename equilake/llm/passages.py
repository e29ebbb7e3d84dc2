"""Removal of passages of words that occur in an earlier document.

A count-min sketch of all windows of consecutive words tells which may occur
in more than one document. Only these are grouped exactly, by 96-bit hashes, to
find the first document of each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from equilake.llm import sketch
from equilake.llm.corpus import documents, mixed, word_hashes

WINDOW = 13


def window_hashes(words: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """64 and 32 bits for each run of ``window`` words."""
    n = len(words) - window + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    h = word_hashes(words)
    factors = np.random.default_rng(window).integers(1 << 62, size=(2, window), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    first, second = (sum((h[i : i + n] * f for i, f in enumerate(fs)), np.zeros(n, np.uint64)) for fs in factors)
    return mixed(first), (mixed(second) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _once_a_document(bodies: list[bytes]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(np.unique(window_hashes(x.split())[0]) for x in bodies)])


def shared_windows(blocks: DataFrame, stripes: int) -> DataFrame:
    """``block``, window hashes ``h`` and ``g``, and ``first``, for blocks with a document that isn't the first with that window.

    ``first`` is the first such document, or the least id of all if that lies in another block.

    Windows are joined in each block first, so a window has one row a block at most, however many documents hold it.
    """

    def candidates(block: pa.Table, bits: pa.Table) -> pa.Table:
        found = [window_hashes(x.split()) for x in block["body"].to_pylist()]
        once = [np.unique(h, return_index=True) for h, _ in found]
        h = np.concatenate([np.zeros(0, np.uint64), *(x for x, _ in once)])
        g = np.concatenate([np.zeros(0, np.int32), *(g[at] for (_, g), (_, at) in zip(found, once))])
        ids = np.repeat(block["doc_id"].to_numpy(), [len(x) for x, _ in once])
        keep = sketch.repeated(h, stripes, bits)
        h, g, ids = h[keep], g[keep], ids[keep]
        order = np.lexsort((ids, g, h))
        h, g, ids = h[order], g[order], ids[order]
        starts = np.flatnonzero(np.concatenate((np.ones(min(len(h), 1), bool), (h[1:] != h[:-1]) | (g[1:] != g[:-1]))))
        ends = np.append(starts[1:], len(h))[: len(starts)] - 1
        own = np.full(len(starts), block["block"][0].as_py() if len(block) else 0, np.int32)
        return pa.table({"block": own, "h": h[starts].view(np.int64), "g": g[starts], "low": ids[starts],
                         "several": ids[starts] < ids[ends]})

    bits = sketch.repeated_cells(blocks, _once_a_document, stripes)
    rows = blocks.groupBy("block").cogroup(bits.groupBy("block")).applyInArrow(
        candidates, "block int, h bigint, g int, low bigint, several boolean")
    first = F.min("low").over(W.partitionBy("h", "g"))
    elsewhere = F.when(F.col("first") == F.col("low"), F.col("low")).otherwise(F.lit(sketch.LEAST_ID))
    return rows.withColumn("first", first).where("first < low or several").select("block", "h", "g", elsewhere.alias("first"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words left, joined by spaces.

    A word goes if a window over it also starts in a document with a smaller
    ``doc_id``. Texts shorter than a window stay whole; null texts are empty.
    """
    blocks, size = sketch.in_blocks(docs)
    stripes = sketch.stripes_for(size // 7)

    def remove(block: pa.Table, shared: pa.Table) -> pa.Table:
        h, first = shared["h"].to_numpy().view(np.uint64), shared["first"].to_numpy()
        g = shared["g"].to_numpy()
        order = np.lexsort((g, h))
        h, g, first = h[order], g[order], first[order]
        rows = []
        for doc_id, body in zip(block["doc_id"].to_pylist(), block["body"].to_pylist()):
            words = body.split()
            covered = np.zeros(len(words), bool)
            own, check = window_hashes(words)
            if len(own) and len(h):
                at = np.searchsorted(h, own)
                hit = np.zeros(len(own), bool)
                while True:  # hashes that agree in the first 64 bits stand side by side
                    within = np.minimum(at, len(h) - 1)
                    same = (at < len(h)) & (h[within] == own)
                    if not same.any():
                        break
                    hit |= same & (g[within] == check) & (first[within] < doc_id)
                    at = at + 1
                edge = np.zeros(len(words) + 1, np.int32)
                np.add.at(edge, np.flatnonzero(hit), 1)
                np.add.at(edge, np.flatnonzero(hit) + WINDOW, -1)
                covered = np.cumsum(edge[:-1]) > 0
            kept = [w for w, gone in zip(words, covered.tolist()) if not gone] if covered.any() else words
            rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
        ids, n, removed, text = zip(*rows) if rows else ((), (), (), ())
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_words": pa.array(n, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "text": pa.array(text, pa.string())})

    left = blocks.groupBy("block").cogroup(shared_windows(blocks, stripes).groupBy("block")).applyInArrow(
        remove, "doc_id bigint, n_words bigint, n_removed bigint, text string")
    return left.withColumn("doc_id", F.when(F.col("doc_id") > sketch.LEAST_ID, F.col("doc_id")))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document earlier ones hold, and a digest of the rest."""
    left = without_repeats(documents(spark, root))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
