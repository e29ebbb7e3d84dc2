"""From raw documents to packed training sequences.

Poor and toxic documents go, one document of each group of near copies stays,
text that an earlier document holds is cut out, and the rest is packed. Each
stage is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equilake.context import read_table, staged
from equilake.llm import packing, quality, simhash, suffixes, toxicity
from equilake.llm.corpus import documents


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return quality.keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return toxicity.drop_toxic(docs, read_table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return simhash.keep_one_of_each_group(docs)


def drop_repeated_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return suffixes.drop_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", drop_toxic),
    ("near-duplicate documents", drop_near_duplicates),
    ("repeated text", drop_repeated_text),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of the documents that are left, after all stages over the table ``documents``."""
    docs = documents(spark, root)
    for i, (_, stage) in enumerate(STAGES):
        docs = staged(stage(spark, docs, root), f"stage-{i + 1}")
    return docs
