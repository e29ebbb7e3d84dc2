"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.context import work_dir


def _to_least_neighbour(links: DataFrame, upwards: bool) -> DataFrame:
    """Link nodes to the least node beside them: a node's larger neighbours if ``upwards``, else its smaller ones and itself.

    Spark can't foresee how many links there are, so the join is kept from sending them whole to the driver.
    """
    pairs = links.select("a", "b")
    if upwards:
        pairs = pairs.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    met = pairs.join(least.hint("merge"), "a").withColumn("least", F.least("a", "least"))
    if upwards:
        found = met.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        found = met.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return found.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least connected node, for every node of the bigint links ``a``, ``b``.

    Alternates the two star operations until each node links straight to its
    component; every step is checkpointed to the shared folder.
    """
    work_dir(links.sparkSession)
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        now = _to_least_neighbour(_to_least_neighbour(now, True), False).checkpoint()
        before, state = state, now.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            break
    ends = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(ends)
