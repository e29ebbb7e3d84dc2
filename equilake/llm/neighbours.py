"""Nearest neighbours by multiprobe hashing with p-stable projections.

Each table cuts a few random projections into slots; a vector lies in the
bucket of its slots. A query visits its own bucket and then those around it, in
the order in which they are likely to hold near vectors. In each bucket the
queries meet the vectors in blocks, which hand on only the best of each query,
ranked by the exact inner product.

The largest inner product is the least distance once every vector has got one
more component that lifts all to the same length.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from equilake.context import read_table, staged

NEAREST = 20
TABLES = 2
#: Projections of a table. More make finer buckets: add one when the rows grow tenfold, and more probes with it.
PROJECTIONS = 2
#: Width of a slot, in lengths of the longest vector.
WIDTH = 0.8
#: Buckets that a query visits in each table.
PROBES = 22
#: Vectors, and queries, that one task compares at a time.
BLOCK = 4096
#: How far from its own slot a query looks.
REACH = 5


def usable(vector: Column) -> Column:
    """True for vectors that aren't null or zero and have only finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def places(vectors: np.ndarray, longest: float, queries: bool) -> np.ndarray:
    """Positions of the vectors on each table's projections, in slots."""
    norms = np.linalg.norm(vectors, axis=1)
    if queries:
        vectors, last = vectors * (longest / norms)[:, None], np.zeros(len(vectors))
    else:
        last = np.sqrt(np.maximum(longest**2 - norms**2, 0))
    rng = np.random.default_rng(vectors.shape[1])
    lines = rng.standard_normal((vectors.shape[1] + 1, TABLES * PROJECTIONS))
    return np.column_stack([vectors, last]) @ lines / (WIDTH * longest) + rng.random(TABLES * PROJECTIONS)


def names(slots: np.ndarray) -> np.ndarray:
    """One number for the bucket of each row of slots."""
    found = np.zeros(slots.shape[:-1], np.int64)
    for i in range(slots.shape[-1]):
        found = found * 4096 + slots[..., i].astype(np.int64) + 2048
    return found


def buckets(longest: dict[int, float], queries: bool):
    """Column function: for each table, the bucket of a vector or those that a query visits.

    ``longest`` has the greatest norm for each number of components.
    """
    steps = np.array(list(product(range(-REACH, REACH + 1), repeat=PROJECTIONS)))

    @F.pandas_udf("array<struct<table: int, bucket: bigint>>")
    def found(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        sizes, at = vectors.map(len).to_numpy(), np.empty((len(vectors), TABLES * PROJECTIONS))
        for n in np.unique(sizes):
            at[sizes == n] = places(np.stack(vectors[sizes == n].to_numpy()).astype(float), longest[n], queries)
        rows = [[] for _ in range(len(at))]
        for t in range(TABLES):
            own = at[:, t * PROJECTIONS : (t + 1) * PROJECTIONS]
            slot = np.floor(own)
            visited = slot[:, None]
            if queries:
                gap = np.maximum(np.maximum(steps - (own - slot)[:, None], (own - slot)[:, None] - steps - 1), 0)
                order = np.argsort((gap**2).sum(axis=-1), axis=1, kind="stable")[:, :PROBES]
                visited = slot[:, None] + steps[order]
            for row, names_of_row in zip(rows, names(visited).tolist()):
                row += [{"table": t, "bucket": b} for b in names_of_row]
        return pd.Series(rows)

    return found


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` vectors with the largest inner product for each query, without itself; ties go to smaller ids."""
    found = []
    for q, own, rough in zip(queries, query_ids, queries @ vectors.T):
        rough[ids == own] = -np.inf
        least = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
        near = np.flatnonzero((rough >= least - 1e-9 * abs(least) - 1e-12) & (ids != own)) if least > -np.inf else np.flatnonzero(ids != own)
        score = (vectors[near] * q).sum(axis=1)
        order = np.lexsort((ids[near], -score))[:k]
        found.append(pd.DataFrame({"query_id": own, "vec_id": ids[near][order], "score": score[order]}))
    return pd.concat(found)


def compared(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The best of each query in each block; both sides have ``n`` (components), ``table``, ``bucket``, ``vec_id`` and ``vector``.

    A bucket is cut into as many parts as its vectors and its queries need, so that no task gets more than a block of each.
    """
    key = ["n", "table", "bucket"]
    sizes = vectors.groupBy(key).agg(F.ceil(F.count("*") / BLOCK).alias("parts")).join(
        queries.groupBy(key).agg(F.ceil(F.count("*") / BLOCK).alias("query_parts")), key)
    part, query_part = (F.pmod(F.xxhash64("vec_id"), F.col(n)) for n in ("parts", "query_parts"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    left = vectors.join(sizes, key).select(*key, part.alias("i"), every("query_parts").alias("j"), "vec_id", "vector")
    right = queries.join(sizes, key).select(*(F.col(c).alias(c) for c in key), every("parts").alias("i"), query_part.alias("j"),
                                              F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))

    def compare(v: pd.DataFrame, q: pd.DataFrame) -> pd.DataFrame:
        if v.empty or q.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        x, ids = np.stack(v["vector"].to_numpy()).astype(float), v["vec_id"].to_numpy()
        return pd.concat([best(np.stack(part["query"].to_numpy()).astype(float), part["query_id"].to_numpy(), x, ids, k)
                          for _, part in q.groupby(np.arange(len(q)) // 256)])

    key = [*key, "i", "j"]
    return left.groupBy(key).cogroup(right.groupBy(key)).applyInPandas(compare, "query_id bigint, vec_id bigint, score double")


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(rows: DataFrame, is_query: Column, k: int = NEAREST) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest rows found for each query row.

    Takes ``vec_id`` and ``embedding``. Unusable vectors take no part. Vectors
    are compared with those of their own length only. Queries whose buckets hold
    fewer than ``k`` vectors are compared with all rows of that length.
    """
    good = staged(rows.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query")), "vectors")
    size = good.select(F.size("vector").alias("n"), F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).alias("norm"))
    longest = {r["n"]: r["norm"] for r in size.groupBy("n").agg(F.max("norm").alias("norm")).collect()}
    if not longest:
        return good.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    queries = good.where("is_query")

    def placed(df: DataFrame, as_queries: bool) -> DataFrame:
        at = buckets(longest, as_queries)("vector")
        return df.select("vec_id", "vector", F.explode(at).alias("at")).select(F.size("vector").alias("n"), "at.*", "vec_id", "vector")

    found = staged(ranked(compared(placed(good, False), placed(queries, True), k), k), "neighbours")
    served = found.where(F.col("rank") == k).select("vec_id", "query_id")
    short = queries.join(served.select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti")
    whole = lambda df: df.select(F.size("vector").alias("n"), F.lit(0).alias("table"), F.lit(0).cast("bigint").alias("bucket"), "vec_id", "vector")
    rest = ranked(compared(whole(good), whole(short), k), k)
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(rest).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The nearest rows of every twentieth vector."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
