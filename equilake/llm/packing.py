"""Packing of token sequences into as few training sequences as possible.

How many pieces there are of each length is all that the optimum depends on:
at most ``size`` numbers, whatever the corpus. On this histogram a
configuration linear program (how often to use each way to fill a sequence) is
solved by multiplicative weights, with a knapsack as pricing step. Its rounded
solution, completed by best fit, becomes a table of slots, and each piece
finds its slot by its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from equilake.context import staged
from equilake.llm.corpus import documents, texts
from equilake.llm.tokens import encoded

SIZE = 4096
#: Length classes of the linear program; lengths are rounded up to one of them.
CLASSES = 256
ROUNDS = 3000


def fullest(worth: np.ndarray) -> Counter:
    """The most valuable multiset of classes 1..n (``worth[i]`` is that of class i) whose sum is n at most."""
    n = len(worth) - 1
    best, last = np.zeros(n + 1), np.zeros(n + 1, int)
    for room in range(1, n + 1):
        total = worth[1 : room + 1] + best[room - 1 :: -1][:room]
        last[room] = k = int(total.argmax()) + 1
        best[room] = total[k - 1]
    found, room = Counter(), n
    while room > 0 and worth[last[room]] > 0:
        found[int(last[room])] += 1
        room -= last[room]
    return found


def configurations(need: np.ndarray, rounds: int = ROUNDS) -> Counter:
    """How often to use each way to fill a sequence so that class i occurs ``need[i]`` times; fractional."""
    used, price = defaultdict(float), np.where(need > 0, 1.0, 0.0)
    covered = np.zeros(len(need))
    for _ in range(rounds):
        found = fullest(np.divide(price, need, out=np.zeros(len(need)), where=need > 0))
        kinds, times = np.array(list(found)), np.array(list(found.values()))
        step = (need[kinds] / times).min()
        used[tuple(sorted(found.items(), reverse=True))] += step
        covered[kinds] += step * times
        price[kinds] *= np.exp(-0.1 * step * times / need[kinds])
    least = (covered[need > 0] / need[need > 0]).mean()
    return Counter({k: v / least for k, v in used.items()})


def plan(histogram: dict[int, int], size: int = SIZE) -> list[tuple[tuple[int, ...], int]]:
    """Contents of sequences, as lengths, and how many sequences have them; every piece is in one of them."""
    left = np.zeros(size + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    groups: dict[int, list[list]] = defaultdict(list)  # by room left: contents, count
    width = -(-size // CLASSES)
    kind = -(-np.arange(size + 1) // width)
    need = np.bincount(kind, weights=left, minlength=size // width + 1)[: size // width + 1]
    need[-1] = 0 if size % width == 0 else need[-1]  # these fill a sequence alone, or nearly
    if need.sum() > 0:
        for found, times in configurations(need).most_common():
            times = round(times)
            while times > 0:  # the longest lengths of each class first; equal contents are made at once
                contents, taken = [], Counter()
                for k, n in found:
                    for _ in range(n):
                        among = range(min(k * width, size), (k - 1) * width, -1)
                        length = next((x for x in among if left[x] > taken[x]), 0)
                        if length:
                            contents.append(length)
                            taken[length] += 1
                if len(contents) < sum(n for _, n in found):
                    break
                at_once = min(times, *(int(left[x]) // n for x, n in taken.items()))
                for x, n in taken.items():
                    left[x] -= at_once * n
                groups[size - sum(contents)].append([tuple(contents), at_once])
                times -= at_once
    for length in range(size, 0, -1):  # best fit, longest first, for the rest
        while left[length]:
            room = min((r for r in groups if r >= length and groups[r]), default=None)
            contents, n = groups[room].pop() if room is not None else ((), int(left[length]))
            room = size if room is None else room
            put = min(n, int(left[length]))
            if put < n:
                groups[room].append([contents, n - put])
            groups[room - length].append([(*contents, length), put])
            left[length] -= put
    return [(tuple(c), n) for found in groups.values() for c, n in found]


def slots(found: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """Rows of ``length``, ``first`` rank, ``sequence_id`` of that rank and ``offset``; later ranks take the next sequences."""
    rows, ranks, sequence = [], Counter(), 0
    for contents, n in found:
        offset = 0
        for length in contents:
            rows.append((length, ranks[length], sequence, offset))
            ranks[length] += n
            offset += length
        sequence += n
    return pd.DataFrame(rows, columns=["length", "first", "sequence_id", "offset"]).sort_values(["length", "first"])


def packed(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; their ``length`` is from 1 to ``size``.

    Ranks are counted by part of the table and length, so that one frequent
    length isn't ranked by one task. ``part`` must be a column of a written table.
    """
    counts = pieces.groupBy("part", "length").count()
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    table = slots(plan(histogram, size))
    shift = 1 << 44
    keys = (table["length"] * shift + table["first"]).to_numpy(np.int64)
    first, sequence, offset = (table[c].to_numpy(np.int64) for c in ("first", "sequence_id", "offset"))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy(np.int64) * shift + rank.to_numpy(np.int64), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + rank.to_numpy(np.int64) - first[at], "offset": offset[at]})

    before = F.sum("count").over(W.partitionBy("length").orderBy("part")) - F.col("count")
    ranked = pieces.withColumn("rank", F.row_number().over(W.partitionBy("part", "length").orderBy("doc_id", "piece")) - 1)
    ranked = ranked.join(counts.select("part", "length", before.alias("before")), ["part", "length"])
    found = ranked.withColumn("slot", slot(F.col("length").cast("bigint"), F.col("rank") + F.col("before")))
    return found.select(*(c for c in pieces.columns if c != "part"), "slot.sequence_id", "slot.offset")


def token_pieces(docs: DataFrame, tokenizer: str, end: int = 1, size: int = SIZE) -> DataFrame:
    """Each document's ids, with ``end`` after them, cut every ``size`` ids: place, length and CRC-32 of each piece.

    A null text is empty and makes a piece of the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        for batch in batches:
            for ids, data in encoded(tokenizer, end, batch):
                rows = [(i, k, k * size, len(part) // 4, zlib.crc32(part))
                        for i, x in zip(ids, data)
                        for k, part in enumerate(x[a : a + 4 * size] for a in range(0, len(x), 4 * size))]
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=pa.schema(
                    [("doc_id", pa.int64()), ("piece", pa.int32()), *((n, pa.int64()) for n in names[2:])]))

    return texts(docs).mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Whole documents as pieces placed in sequences of ``SIZE`` tokens; only longer documents are cut."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, tokenizer).withColumn("part", F.spark_partition_id())
    return packed(staged(pieces, "pieces"))


def best_fit_packing(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in the packed sequences."""
    return pack_documents(documents(spark, root))
