"""Near-duplicate documents by SimHash fingerprints, found through Golay codewords.

Two fingerprints that differ in three bits at most, seen as six blocks, always
have two blocks without a difference beside two blocks with one difference at
most. The former are used as they are. The latter form a word of the perfect
[23, 12] Golay code and are replaced by the codewords near it, of which words
that differ in one bit share one. Fingerprints that share such a key are
compared, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from equilake.context import staged
from equilake.llm.components import components
from equilake.llm.corpus import documents, texts

SHINGLE = 3
MAX_BITS = 3
SEED = 42
#: First bit and width of the blocks of a fingerprint.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
#: Generator polynomial of the Golay code.
GENERATOR = 0b101011100011
#: Fingerprints of one key that are compared in one go; keys with more are split into pairs of parts.
PART = 1000


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of the text's word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    h = np.array([xxhash.xxh64_intdigest(x, SEED) for x in runs], "<u8")
    ones = np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(h), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed bigint, of every whole text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), shingle) for x in batch.column("body")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return texts(docs).mapInArrow(compute, "doc_id bigint, fp bigint")


def _remainder(x: int) -> int:
    for bit in range(22, 10, -1):
        if x >> bit & 1:
            x ^= GENERATOR << (bit - 11)
    return x


@lru_cache(maxsize=1)
def golay() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits of a word; by remainder, the differences to the nearest codewords.

    Words at distance 3 of a codeword have five more at distance 4. Elsewhere
    the one difference is repeated.
    """
    upper = np.array([_remainder(x << 11) for x in range(4096)])
    near: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            if weight < 4 or near[_remainder(error)][0].bit_count() == 3:
                near[_remainder(error)].append(error)
    return upper, np.array([x * 6 if len(x) == 1 else x for x in near])


def codewords(words: np.ndarray) -> np.ndarray:
    """Indices of the six codewords (repeated, if there is one) that stand for each 23-bit word."""
    upper, near = golay()
    return (words[:, None] ^ near[upper[words >> 11] ^ (words & 2047)]) >> 11


@lru_cache(maxsize=1)
def block_choices() -> list[tuple[tuple[int, int], tuple[int, int]]]:
    """Pairs of blocks for one difference at most and for none, chosen greedily until every case of three has a choice."""
    cases = {tuple(np.bincount(x, minlength=6)) for x in product(range(6), repeat=MAX_BITS)}
    choices = {(f, e): {c for c in cases if not c[e[0]] + c[e[1]] and c[f[0]] + c[f[1]] <= 1}
               for f in combinations(range(6), 2) for e in combinations(range(6), 2) if not {*f} & {*e}}
    found = []
    while cases:
        best = max(sorted(choices), key=lambda k: len(choices[k] & cases))
        found.append(best)
        cases -= choices[best]
    return found


def keys(fps: np.ndarray) -> list[np.ndarray]:
    """The distinct keys of each fingerprint."""
    fps = fps.view(np.uint64)
    block = [(fps >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in BLOCKS]
    found = []
    for i, ((f, g), (d, e)) in enumerate(block_choices()):
        exact = ((i << 11 | block[d]) << 11 | block[e]) << 12
        found.append(exact[:, None] | codewords(block[f] << 11 | block[g]))
    return [np.unique(x) for x in np.concatenate(found, axis=1)]


def spanning_links(fps: np.ndarray) -> list[tuple[int, int]]:
    """Links of at most ``MAX_BITS`` bits that connect all fingerprints which such links connect, one fewer than these."""
    links, rest = [], np.unique(fps)
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            x = reached.pop()
            near = np.bitwise_count((rest ^ x).view(np.uint64)) <= MAX_BITS
            if near.any():
                links += [(int(x), int(y)) for y in rest[near]]
                reached += list(rest[near])
                rest = rest[~near]
    return links


def linked(fps: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints ``fp`` whose components are those of all links."""

    @F.pandas_udf("array<bigint>")
    def keys_of(fp: pd.Series) -> pd.Series:
        return pd.Series(keys(fp.to_numpy(np.int64)))

    @F.pandas_udf("array<struct<a: bigint, b: bigint>>")
    def links_in(members: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in spanning_links(x)] for x in members])

    # Spark takes the keys for as few as the fingerprints: it would deal them to a few tasks, and send them whole to the
    # driver for a join. So the number of tasks is given, and keys are counted in place.
    tasks = int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = fps.repartition(tasks, "fp").select("fp", F.explode(keys_of("fp")).alias("key"))
    parts = F.ceil(F.col("n") / PART)
    own = F.pmod(F.xxhash64("fp"), parts)
    groups = (
        keyed.withColumn("n", F.count("*").over(W.partitionBy("key"))).where("n > 1")
        .select("key", "fp", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .groupBy("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .agg(F.collect_list("fp").alias("members"))
    )
    return groups.select(F.explode(links_in("members")).alias("link")).select("link.*").distinct()


def groups(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``, the least ``doc_id`` that links of fingerprints reach.

    Null and empty texts have fingerprint 0 and link like others. A null
    ``doc_id`` takes part, but names a component only if all its ids are null.
    Joins are sorted merges, as fingerprints and links grow with the documents
    and Spark would take them for small enough to pass through the driver.
    """
    prints = staged(fingerprints(docs, shingle), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    reached = components(linked(distinct.select("fp"))).withColumnRenamed("node", "fp")
    found = distinct.join(reached.hint("merge"), "fp", "left")
    found = found.withColumn("component", F.coalesce("component", "fp"))
    least = found.groupBy("component").agg(F.min("first").alias("component_id"))
    named = found.join(least.hint("merge"), "component").select("fp", "component_id")
    return prints.join(named.hint("merge"), "fp").select("doc_id", "fp", "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each group, with all columns: that with the least id, nulls last.

    Rows that share an id, repeated rows among them, are told apart by a number given to each row, so one alone stays.
    """
    numbered = staged(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")), "numbered")
    keys = groups(numbered.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text")))
    ids = numbered.select("number", F.col("row.doc_id").alias("id"))
    kept = keys.join(ids, keys["doc_id"] == ids["number"]).groupBy("component_id").agg(
        F.min_by("number", F.struct(F.col("id").isNull(), "id", "number")).alias("number"))
    return numbered.join(kept, "number", "left_semi").select("row.*")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = groups(documents(spark, root))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
