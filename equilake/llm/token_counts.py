"""Token counts of whole texts, without moving words between tasks.

A tokenizer splits a text into words before it encodes, so a text has as many
tokens as its words together. Their lengths come from two tiers: a compact table
of frequent words, made from a sample and broadcast, and a cache in each Python
worker, which has the library encode what neither holds. Both tiers only save
work: the counts are the library's, whatever the sample holds.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from equilake.llm.corpus import documents, texts

#: Documents sampled for the table of frequent words, about.
SAMPLE_ROWS = 4000
#: Words in the table, each at most 40 characters long: a few megabytes at most.
FREQUENT = 50_000
#: Other words whose lengths a worker keeps, about 100 bytes each.
KEPT_WORDS = 1_000_000
#: Words encoded in one call.
ENCODED = 500
#: Texts of one step of a worker.
TOGETHER = 100
#: A text with more tokens is over the limit.
LIMIT = 1024

#: Byte-level tokenizers start anew at white space (the last space before a word is the word's) and
#: between a letter and ASCII punctuation. Longer runs stay whole, so no other rule of theirs matters here.
LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
WORDS = re.compile(rf" ?{LETTER}++(?=[!-/:-@[-`{{-~])| ?\S+|\s+(?!\S)|\s+")
#: Separators that not every library counts as white space; texts that hold one are encoded whole.
ODD = re.compile("[\x1c-\x1f]")


class Lengths(dict):
    """Tokens of each word: those of the broadcast table for good, others until they are too many."""

    def __init__(self, path: str, frequent: tuple[str, bytes] = ("", b"")):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join([ODD.pattern, *special])).search
        [self.line_end] = self.encode("\n")
        self.frequent = dict(zip(frequent[0].split("\0"), frequent[1]))
        super().__init__(self.frequent)

    def encode(self, text: str) -> np.ndarray:
        [found] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, np.int64)

    def learn(self, words: list[str]) -> None:
        """Encode many words at once, each on its own line; the line ends' tokens show where words end."""
        spaces = [w for w in words if w.isspace()]
        self.update((w, len(self.encode(w))) for w in spaces)
        words = [w for w in words if not w.isspace()]
        for at in range(0, len(words), ENCODED):
            part = words[at : at + ENCODED]
            ends = np.flatnonzero(self.encode("\n".join(part) + "\n") == self.line_end)
            self.update(zip(part, (np.diff(ends, prepend=-1) - 1).tolist(), strict=True))

    def counts(self, batch: list[str]) -> list[int]:
        if len(self) > len(self.frequent) + KEPT_WORDS:
            self.clear()
            self.update(self.frequent)
        words = [None if self.whole(x) else WORDS.findall(x) for x in batch]
        self.learn(list(set().union(*filter(None, words)).difference(self)))
        return [len(self.encode(x)) if w is None else sum(map(self.__getitem__, w)) for x, w in zip(batch, words)]


@lru_cache(maxsize=1)
def lengths(path: str, frequent: tuple[str, bytes]) -> Lengths:
    """The worker's own, kept from one task to the next."""
    return Lengths(path, frequent)


def frequent_lengths(docs: DataFrame, path: str) -> tuple[str, bytes]:
    """The most frequent words of a sample of ``docs``, joined by null characters, and the tokens of each as a byte."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for x in batch["body"]:
                found.update(WORDS.findall(x.as_py().decode()))
            found = {w: n for w, n in found.items() if len(w) <= 40 and "\0" not in w}
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    rows = max(1, docs.count())
    sample = texts(docs).sample(min(1.0, SAMPLE_ROWS / rows), seed=1)
    top = (sample.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
           .orderBy(F.desc("n"), "word").limit(FREQUENT))
    words = [r.word for r in top.select("word").collect()]
    known = Lengths(path)
    known.learn(words)
    return "\0".join(words), bytes(known[w] for w in words)


def counted(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text, without begin, end or padding tokens.

    Null and empty texts have none. Repeated rows and null ids stay as they are. A special token's name inside a text is
    that token, as the library has it by default.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs, tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lengths(tokenizer, shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(at, TOGETHER)
                bodies = part["body"].to_pylist()
                found = known.counts([x.decode() for x in bodies])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(x) for x in bodies], pa.int64()), pa.array(np.array(found, np.int64))],
                    ["doc_id", "n_bytes", "n_tokens"])

    return texts(docs).mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit of a training sequence."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return counted(documents(spark, root), path).withColumn("over_limit", F.col("n_tokens") > LIMIT)
