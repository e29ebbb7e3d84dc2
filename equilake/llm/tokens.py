"""Token ids of whole texts, and token tables in ORC files.

Ids come from a public tokenizer file, read through the tokenizers library.
Both supported kinds of tokenizer split a text at white space before anything
else, so a text's ids are those of its words in turn. Each Python worker keeps
the ids of the words that it has met, and encodes only new ones.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from equilake.context import new_location
from equilake.llm.corpus import documents, texts

#: Words whose ids a worker keeps, about 200 bytes each.
KEPT_WORDS = 1_000_000
#: New words encoded in one call.
TOGETHER = 500
#: Letters before ASCII punctuation; every supported tokenizer splits there, so "word," and "word." share "word".
LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
LETTERS = rf"{LETTER}++(?=[!-/:-@[-`{{-~])"


class Encoder:
    """``encode`` gives each text's ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.spaced = bool(self._direct(" "))
        # A tokenizer that keeps white space has the space before a word in the word's first piece.
        self.split = re.compile(rf" ?{LETTERS}| ?\S+|\s+(?!\S)|\s+" if self.spaced else rf"{LETTERS}|\S+").findall
        self.between = "\n" if self.spaced else " \x01 "
        self.mark = np.frombuffer(self._direct(self.between), "<u4")[-1]
        # Where a word's last piece shows that it is the last, words of letters need no mark between them.
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.plain = re.compile(f"{LETTER}+" if suffix and not self.spaced else r"(?!)").fullmatch
        pieces = self.tokenizer.get_vocab()
        self.is_last = np.zeros(max(pieces.values()) + 1, bool)
        self.is_last[[i for x, i in pieces.items() if suffix and x.endswith(suffix)]] = True
        # Texts with special tokens' names, the mark or separators on which libraries differ are encoded whole.
        names = (t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.odd = ["\x01", "\x1c", "\x1d", "\x1e", "\x1f", *names]

    def _direct(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str], plain: bool) -> None:
        for i in range(0, len(words), TOGETHER):
            part = words[i : i + TOGETHER]
            [found] = self.tokenizer.encode_batch_fast([(" " if plain else self.between).join(part)], add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            data = ids.tobytes()
            if plain:
                ends = (4 * np.flatnonzero(self.is_last[ids]) + 4).tolist()
                starts = [0, *ends[:-1]]
            else:
                marks = (4 * np.flatnonzero(ids == self.mark)).tolist()
                starts, ends = [0, *(x + 4 for x in marks)], [*marks, len(data)]
            for word, a, b in zip(part, starts, ends, strict=True):
                self.known[word] = data[a:b]

    def _learn_all(self, words: set[str]) -> None:
        spaces = {x for x in words if x.isspace()}
        self.known.update((x, self._direct(x)) for x in spaces)
        plain = {x for x in words if self.plain(x)}
        self._learn(list(plain), True)
        self._learn(list(words - spaces - plain), False)

    def encode(self, batch: list[str]) -> list[bytes]:
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        split = self.split if self.spaced else str.split
        words = [None if any(o in x for o in self.odd) else split(x) for x in batch]
        new = set().union(*filter(None, words)).difference(self.known)
        get = self.known.__getitem__
        if self.spaced:
            self._learn_all(new)
        else:  # split at white space alone, which is quicker; only new words are looked at more closely
            parts = {x: self.split(x) for x in new}
            self._learn_all(set().union(*parts.values()).difference(self.known))
            self.known.update((x, b"".join(map(get, p))) for x, p in parts.items() if len(p) > 1)
        return [self._direct(x) if w is None else b"".join(map(get, w)) for x, w in zip(batch, words)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def encoded(path: str, end: int, batch: pa.RecordBatch, rows: int = 200) -> Iterator[tuple[list, list[bytes]]]:
    """``doc_id`` and ids with ``end`` of a few documents at a time."""
    last = np.array([end], "<u4").tobytes()
    for i in range(0, batch.num_rows, rows):
        part = batch.slice(i, rows)
        bodies = [x.decode() for x in part.column("body").to_pylist()]
        yield part.column("doc_id").to_pylist(), [x + last for x in encoder(path).encode(bodies)]


def id_lists(data: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(x) // 4 for x in data)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(data), "<i4")))


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int = 0) -> None:
    """Write ``doc_id``, ``start``, ``n_tokens`` and ``tokens`` as ORC files in ascending ``doc_id`` order.

    Files are numbered in that order; ``start`` counts the ids before a
    document in its file. ORC stores the ids run-length encoded in stripes that
    tasks read in parallel. Row indexes and a Bloom filter on ``doc_id`` let a
    reader skip stripes and rows. Null texts count as empty and hold the end id
    alone; a null ``doc_id`` comes first, repeated ones stand side by side.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in batches:
            for ids, data in encoded(tokenizer, end, batch):
                n = np.array([len(x) // 4 for x in data], np.int64)
                starts = start + np.cumsum(n) - n
                start += int(n.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(starts), pa.array(n), id_lists(data)],
                    ["doc_id", "start", "n_tokens", "tokens"])

    (
        texts(docs).orderBy("doc_id", F.xxhash64("body"), F.octet_length("body"))  # Spark sends samples of these keys to the driver
        .mapInArrow(encode, "doc_id bigint, start bigint, n_tokens bigint, tokens array<int>")
        .write.option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
        .option("orc.create.index", "true").option("orc.row.index.stride", "10000")
        .option("orc.stripe.size", str(64 << 20)).option("compression", "zstd")
        .orc(path)
    )


def file_number(name: Column) -> Column:
    """The number that Spark gives a file by its task; names sort like it only up to five digits."""
    return F.regexp_extract(name, r"^part-(\d+)", 1).cast("bigint")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token table, with ``start`` counted from the table's first id.

    Only the files' totals, one row a file, are summed in order and sent to all tasks.
    """
    rows = spark.read.schema("doc_id bigint, start bigint, n_tokens bigint, tokens array<int>").orc(path)
    rows = rows.withColumn("file", file_number(F.col("_metadata.file_name")))
    totals = rows.groupBy("file").agg(F.max(F.col("start") + F.col("n_tokens")).alias("total"))
    before = totals.select("file", (F.sum("total").over(W.orderBy("file")) - F.col("total")).alias("before"))
    return rows.join(F.broadcast(before), "file").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "tokens")


@F.pandas_udf(LongType())
def ids_crc32(tokens: pd.Series) -> pd.Series:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return tokens.map(lambda x: zlib.crc32(np.asarray(x, "<u4").tobytes())).astype("int64")


def token_table(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's ids as a token table, read it back, and return where each document lies."""
    path = new_location(spark, "tokens")
    write_tokens(documents(spark, root), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("tokens").alias("ids_crc32"))
