"""Removal of byte strings that occur earlier in the corpus, by suffix arrays.

Every 100-byte string has an anchor: its least 32-byte gram, by hash. Strings
with the same anchor position follow each other and make up a region. Equal
strings have equal anchors, so only regions with a repeated anchor matter, and
all occurrences of a string lie in regions of one anchor. Equal regions are
merged first. The regions of anchors that stand in differing regions are dealt
to shards by anchor; each shard builds a suffix array and marks the strings
that its regions share.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from equilake.context import staged
from equilake.llm import sketch
from equilake.llm.corpus import documents, mixed, spans

LENGTH = 100
GRAM = 32
#: Bytes of regions in a shard, about.
SHARD_BYTES = 2 << 20
#: Differing regions of one anchor that a single shard takes; the strings of more are grouped by hash.
ANCHOR_REGIONS = 5000


class Regions(NamedTuple):
    """Regions of one text: hash of the anchor, its place after the first string's start, first and last start of a string."""

    anchor: np.ndarray
    lead: np.ndarray
    start: np.ndarray
    last: np.ndarray


def regions(body: bytes) -> Regions:
    n = len(body) - LENGTH + 1
    if n < 1:
        return Regions(*(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64)))
    h = np.frombuffer(body, np.uint8).astype(np.uint64) + np.uint64(1)
    width = 1
    while width < GRAM:  # a gram is made of two shorter ones, the last time of two that overlap
        step = min(width, GRAM - width)
        h = h[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + h[step:]
        width += step
    h = mixed(h)
    least = h >> np.uint64(32) << np.uint64(32) | np.arange(len(h), dtype=np.uint64)
    width, span = 1, LENGTH - GRAM + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[span - width : span - width + n])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    return Regions(h[at[start]], at[start] - start, start, np.append(start[1:], n) - 1)


def _anchors(bodies: list[bytes]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(regions(x).anchor for x in bodies)])


def region_hash(region: bytes) -> int:
    return xxhash.xxh3_64_intdigest(region) - (1 << 63)


def _keys(body: bytes, r: Regions) -> list[int]:
    return [region_hash(body[a : b + LENGTH]) for a, b in zip(r.start.tolist(), r.last.tolist())]


def suffix_ranks(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of ``text`` by its first ``depth`` bytes, and the rank of each suffix, equal for equal beginnings.

    Larsson-Sadakane refinement: suffixes are ranked by eight bytes; suffixes
    that still share a rank are ranked again by the rank of what follows, which
    doubles the length compared.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    first = np.zeros(n, np.uint64)
    for i in range(8):
        first = first << np.uint64(8) | padded[i : i + n]
    order = np.argsort(first, kind="stable")
    new = np.concatenate(([True], first[order][1:] != first[order][:-1]))
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    done = 8
    while done < depth:
        step = min(done, depth - done)
        open_ = np.flatnonzero(~(new & np.append(new[1:], True)))  # places in groups of several suffixes
        if not len(open_):
            break
        suffix = order[open_]
        group, then = rank[suffix], rank[np.minimum(suffix + step, n)]
        sorted_ = np.lexsort((then, group))
        suffix, group, then = suffix[sorted_], group[sorted_], then[sorted_]
        order[open_] = suffix
        new[open_] = np.concatenate(([True], (group[1:] != group[:-1]) | (then[1:] != then[:-1])))
        rank[suffix] = np.maximum.accumulate(np.where(new, np.arange(n), 0))[open_]
        done += step
    return order, rank[:n]


def seen_before(bodies: list[bytes], doc: np.ndarray, start: np.ndarray) -> list[np.ndarray]:
    """For each region, which of its strings occur in another region at an earlier place (``doc``, ``start``)."""
    text = np.frombuffer(b"".join(bodies), np.uint8)
    sizes = np.array([len(x) for x in bodies])
    begins = np.cumsum(sizes) - sizes
    strings = sizes - LENGTH + 1
    own = np.repeat(np.arange(len(bodies)), strings)
    within = np.arange(len(own)) - np.repeat(np.cumsum(strings) - strings, strings)
    _, rank = suffix_ranks(text, LENGTH)
    rank = rank[begins[own] + within]
    order = np.lexsort((start[own] + within, doc[own], rank))
    later = np.zeros(len(own), bool)
    later[order[1:]] = rank[order][1:] == rank[order][:-1]
    return np.split(later, np.cumsum(strings)[:-1])


PLACES = "block int, anchor bigint, lead int, region bigint, doc_id bigint, start bigint"
PLACE = [x.split()[0] for x in PLACES.split(", ")]


def candidate_regions(blocks: DataFrame, stripes: int) -> DataFrame:
    """Regions whose anchor may be repeated; equal ones of a block are one row with their first place and their number."""

    def find(block: pa.Table, bits: pa.Table) -> pa.Table:
        bodies, ids = block["body"].to_pylist(), block["doc_id"].to_pylist()
        own = [regions(x) for x in bodies]
        keep = sketch.repeated(np.concatenate([np.zeros(0, np.uint64), *(r.anchor for r in own)]), stripes, bits)
        found: dict[tuple, list] = {}
        at = 0
        for doc_id, body, r in zip(ids, bodies, own):
            which = keep[at : at + len(r.anchor)]
            at += len(which)
            r = Regions(*(x[which] for x in r))
            for key, anchor, lead, a, b in zip(_keys(body, r), r.anchor.view(np.int64).tolist(), r.lead.tolist(), r.start.tolist(), r.last.tolist()):
                row = found.get((anchor, lead, key))
                if row is None:
                    found[anchor, lead, key] = [doc_id, a, 1, b + LENGTH - a]
                else:
                    row[2] += 1
                    if (doc_id, a) < (row[0], row[1]):
                        row[:2] = doc_id, a
        number = block["block"][0].as_py() if len(block) else 0
        columns = list(zip(*((number, *k, *v) for k, v in found.items()))) or [()] * 8
        kinds = (pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32())
        return pa.table({name: pa.array(x, kind) for name, kind, x in zip([*PLACE, "n", "length"], kinds, columns)})

    bits = sketch.repeated_cells(blocks, _anchors, stripes)
    return blocks.groupBy("block").cogroup(bits.groupBy("block")).applyInArrow(find, f"{PLACES}, n bigint, length int")


def _bits(flags: np.ndarray) -> bytes | None:
    return np.packbits(flags).tobytes() if flags.any() else None


def with_bodies(blocks: DataFrame, places: DataFrame) -> DataFrame:
    """``places`` with the bytes that stand there."""

    def read(block: pa.Table, wanted: pa.Table) -> pa.Table:
        known: dict[int, list[bytes]] = {}
        for doc_id, body in zip(block["doc_id"].to_pylist(), block["body"].to_pylist()):
            known.setdefault(doc_id, []).append(body)
        found = []
        for doc_id, start, length, region in zip(*(wanted[c].to_pylist() for c in ("doc_id", "start", "length", "region"))):
            parts = [x[start : start + length] for x in known[doc_id]]
            found.append(parts[0] if len(parts) == 1 else next(x for x in parts if region_hash(x) == region))
        return wanted.select(PLACE).append_column("body", pa.array(found, pa.binary()))

    return blocks.groupBy("block").cogroup(places.groupBy("block")).applyInArrow(read, f"{PLACES}, body binary")


def shared_in_shards(blocks: DataFrame, places: DataFrame) -> DataFrame:
    """``places`` of different regions with ``bits``: which strings of a region's first place occur earlier in other regions."""
    many = staged(places.groupBy("anchor").count().where(F.col("count") > ANCHOR_REGIONS).select("anchor"), "anchors")
    shards = (places.agg(F.sum("length")).first()[0] or 0) // SHARD_BYTES + 1

    def mark(shard: pa.Table) -> pa.Table:
        _, anchor, regions_of = np.unique(shard["anchor"].to_numpy(), return_inverse=True, return_counts=True)
        shard = shard.filter(pa.array(regions_of[anchor] > 1))
        found = seen_before(shard["body"].to_pylist(), shard["doc_id"].to_numpy(), shard["start"].to_numpy()) if len(shard) else []
        return shard.select(PLACE).append_column("bits", pa.array(map(_bits, found), pa.binary()))

    some = not many.isEmpty()
    few = places.join(many, "anchor", "left_anti") if some else places
    few = with_bodies(blocks, few).select(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"), *PLACE, "body")
    found = few.groupBy("shard").applyInArrow(mark, f"{PLACES}, bits binary")
    if some:
        found = found.unionByName(shared_by_hash(with_bodies(blocks, places.join(many, "anchor", "left_semi"))))
    return found.where("bits is not null")


def shared_by_hash(rows: DataFrame) -> DataFrame:
    """The same for anchors with very many differing regions: one row a string, grouped by 128 bits of hash."""
    at = F.explode(F.sequence(F.lit(0), F.octet_length("body") - LENGTH)).alias("at")
    one = rows.select(*PLACE, "body", at).select(
        *PLACE, "at", F.md5(F.substring("body", F.col("at") + 1, F.lit(LENGTH))).alias("string"),
        F.struct("doc_id", (F.col("start") + F.col("at")).alias("start")).alias("place"))
    first = one.groupBy("string").agg(F.min("place").alias("first"))
    later = one.join(first, "string").groupBy(*PLACE).agg(
        F.array_sort(F.collect_list(F.struct("at", (F.col("first") < F.col("place")).alias("later")))).alias("flags"))

    @F.pandas_udf("binary")
    def packed(flags: pd.Series) -> pd.Series:
        return flags.map(lambda x: _bits(np.array([f["later"] for f in x])))

    return later.select(*PLACE, packed("flags").alias("bits"))


def repeated_regions(blocks: DataFrame, stripes: int) -> DataFrame:
    """For each block its regions that occur earlier, wholly or in part.

    ``bits`` is null if a region repeats as a whole: then all its places in the
    block are repeats, but for the one at ``doc_id`` and ``start``, if these
    aren't null. Otherwise it tells which strings at that place are repeats.
    """
    same = W.partitionBy("anchor", "lead", "region")
    found = candidate_regions(blocks, stripes).withColumns({"first": F.min("doc_id").over(same), "n": F.sum("n").over(same)})
    is_first = F.col("doc_id") == F.col("first")
    found = staged(found.select(*PLACE, "length", "n", is_first.alias("is_first")), "regions")
    whole = found.where("n > 1").select(
        "block", "lead", "region", F.when(F.col("is_first"), F.col("doc_id")).alias("doc_id"),
        F.when(F.col("is_first"), F.col("start")).alias("start"), F.lit(None).cast("binary").alias("bits"))
    return whole.unionByName(shared_in_shards(blocks, found.where("is_first")).drop("anchor"))


class Repeats:
    """What ``repeated_regions`` says of one block."""

    def __init__(self, rows: pa.Table):
        self.whole, self.parts = {}, {}
        for region, lead, *place, bits in zip(*(rows[c].to_pylist() for c in ("region", "lead", "doc_id", "start", "bits"))):
            if bits is None:
                self.whole[region, lead] = place
            else:
                self.parts[region, lead, *place] = bits

    def covered(self, doc_id: int, body: bytes) -> np.ndarray:
        """Which bytes lie in a string that occurs earlier."""
        edge = np.zeros(len(body) + 1, np.int32)
        if self.whole or self.parts:
            r = regions(body)
            for key, lead, a, b in zip(_keys(body, r), r.lead.tolist(), r.start.tolist(), r.last.tolist()):
                if self.whole.get((key, lead), [doc_id, a]) != [doc_id, a]:
                    edge[a] += 1
                    edge[b + LENGTH] -= 1
                elif bits := self.parts.get((key, lead, doc_id, a)):
                    starts, ends = spans(np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a + 1).view(bool))
                    np.add.at(edge, a + starts, 1)
                    np.add.at(edge, a + ends - 1 + LENGTH, -1)
        return np.cumsum(edge[:-1]) > 0


def without_repeats(docs: DataFrame, carried: bool = False) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``body``, the bytes left.

    If ``carried``, ``text`` stands in place of ``body``, without the rests of characters that were cut, and the struct
    ``row`` has the document's other columns.

    A byte goes if a string of ``LENGTH`` bytes over it also starts earlier, in a
    document with a smaller ``doc_id`` or before in the same one. Shorter texts
    stay whole; null texts are empty.
    """
    blocks, size = sketch.in_blocks(docs, carried)
    stripes = sketch.stripes_for(size // 40)

    def remove(block: pa.Table, repeats: pa.Table) -> pa.Table:
        known, rows = Repeats(repeats), []
        for doc_id, body in zip(block["doc_id"].to_pylist(), block["body"].to_pylist()):
            gone = known.covered(doc_id, body)
            starts, _ = spans(gone)
            left = np.frombuffer(body, np.uint8)[~gone].tobytes() if len(starts) else body
            # Decoded here: another Python function in the same task would take a worker of its own.
            rows.append((doc_id, len(body), len(body) - len(left), len(starts), left.decode(errors="ignore") if carried else left))
        columns = zip(*rows) if rows else [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string() if carried else pa.binary())
        names = ("doc_id", "n_bytes", "n_removed", "n_spans", "text" if carried else "body")
        table = pa.table({name: pa.array(x, kind) for name, kind, x in zip(names, kinds, columns)})
        return table.append_column("row", block["row"]) if carried else table

    schema = StructType.fromDDL(f"doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, {'text string' if carried else 'body binary'}")
    schema = StructType([*schema, *(f for f in blocks.schema if f.name == "row")])
    left = blocks.groupBy("block").cogroup(repeated_regions(blocks, stripes).groupBy("block")).applyInArrow(remove, schema)
    return left.withColumn("doc_id", F.when(F.col("doc_id") > sketch.LEAST_ID, F.col("doc_id")))


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with all their columns, each text without what occurs earlier, ``n_chars`` as it is then."""
    left = without_repeats(docs, carried=True)
    columns = {c: F.col("row").getField(c) for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return left.select(*(columns[c].alias(c) for c in docs.columns))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document occurs earlier, and a digest of the rest."""
    left = without_repeats(documents(spark, root))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("body", 256).alias("kept_sha256"))
