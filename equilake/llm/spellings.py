"""Spelling variants: words of a corpus that differ by one letter, and the form that each most likely stands for.

Words stand in a trie by how often they hold each letter group, one group a
level. Changing one letter adds one to at most one group and takes one from at
most one, so a depth-first search with a budget of one surplus and one deficit
meets every variant; the words at the leaves that it reaches are then compared.

The trie is cut at a depth where no node holds too many words. Each node is one
group of rows: its own words, and the words of other nodes that may have
variants there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.context import staged
from equilake.llm.corpus import texts

#: Runs of letters; the counting step lower-cases A to Z first.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Letters of each level of the trie, the most telling first; all others share one more level.
GROUPS = ("e", "n", "t", "a", "i", "o", "r", "h", "s", "u", "l", "d", "c", "g", "mw", "bp", "fv", "kqxyz")
#: Levels that the trie may be cut at, and the words that a node should hold at most.
CUTS, NODE_WORDS = 8, 10_000
#: A node of the search with so few words is a leaf.
LEAF = 32
#: Words with more letters are compared one by one.
WIDE = 40
#: Pairs compared at once.
PAIRS = 1 << 16
#: Different words that a task counts before it passes them on.
COUNTED = 300_000
MIN_LENGTH, MIN_COUNT = 5, 3

LEVEL = np.full(256, len(GROUPS), np.uint8)
for _level, _letters in enumerate(GROUPS):
    LEVEL[[ord(x) for x in _letters]] = _level


def letter_counts(words: list[str]) -> np.ndarray:
    """Letters of each group in each word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    rows = np.repeat(np.arange(len(words)), [len(w) for w in words])
    width = len(GROUPS) + 1
    cells = rows * width + LEVEL[np.minimum(codes, 255)]
    return np.bincount(cells, minlength=len(words) * width).reshape(-1, width).astype(np.int32)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all whole texts, for words long and frequent enough."""

    def rows(found: Counter) -> pa.RecordBatch:
        words = [w for w in found if len(w) >= MIN_LENGTH]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([found[w] for w in words], pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for x in batch["body"]:
                found.update(WORD.findall(x.as_py().lower().decode()))  # bytes: only A to Z
                if len(found) > COUNTED:
                    yield rows(found)
                    found = Counter()
        yield rows(found)

    return texts(docs).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(f"n >= {MIN_COUNT}")


def steps(depth: int) -> np.ndarray:
    """Differences in the first counts that the budget allows: none, one more, one less, or both."""
    one = np.eye(depth, dtype=np.int16)
    both = [a - b for a in one for b in one if (a != b).any()]
    return np.concatenate([np.zeros((1, depth), np.int16), one, -one, np.array(both, np.int16).reshape(-1, depth)])


def cut_depth(words: DataFrame) -> int:
    """The first depth at which no node holds over ``NODE_WORDS`` words; the last one if there is none."""
    levels = [F.substring("top", i + 1, 1).alias(f"level{i}") for i in range(CUTS)]
    nodes = words.select(*levels).rollup(*(f"level{i}" for i in range(CUTS))).agg(F.count("*").alias("n"), F.grouping_id().alias("rolled"))
    largest = {CUTS - r.rolled.bit_length(): r.n for r in nodes.groupBy("rolled").agg(F.max("n").alias("n")).collect()}
    return next((d for d in range(2, CUTS) if largest.get(d, 0) <= NODE_WORDS), CUTS)


def letter_codes(words: list[str], sizes: np.ndarray) -> np.ndarray:
    """Words of up to ``WIDE`` letters, one letter a cell, with an empty cell at the end that negative places lead to."""
    codes = np.zeros((len(words), WIDE + 1), np.uint32)
    short = np.where(sizes <= WIDE, sizes, 0)
    text = "".join(w for w in words if len(w) <= WIDE)
    codes[np.arange(WIDE + 1) < short[:, None]] = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return codes


def compare(words: list[str], codes: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of words differ by exactly one letter: their common start and end leave at most one."""
    found = np.zeros(len(a), bool)
    longest = np.maximum(sizes[a], sizes[b])
    for i in np.flatnonzero(longest > WIDE):
        x, y = words[a[i]], words[b[i]]
        start, end = len(commonprefix((x, y))), len(commonprefix((x[::-1], y[::-1])))
        found[i] = x != y and start + end >= longest[i] - 1
    for width in np.unique(longest[longest <= WIDE]):
        at = np.flatnonzero(longest == width)
        x, y = a[at], b[at]
        ends = np.arange(-width, 0)
        start = np.logical_and.accumulate(codes[x, :width] == codes[y, :width], axis=1).sum(1)
        tail = (codes[x[:, None], (sizes[x, None] + ends)] == codes[y[:, None], (sizes[y, None] + ends)])
        tail = np.logical_and.accumulate(tail[:, ::-1], axis=1).sum(1)
        found[at] = (start < width) & (start + tail >= width - 1)
    return found


def near_pairs(words: list[str], home: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places in ``words``: any word, and a word of this node (``home``) that differs from it by one letter."""
    counts, sizes = letter_counts(words), np.array([len(w) for w in words])
    own = np.flatnonzero(home)
    own = own[np.lexsort(counts[own].T[::-1])]
    tree = counts[own]
    codes = letter_codes(words, sizes)

    def leaf(start: int, end: int, level: int, alive: np.ndarray, up: np.ndarray, down: np.ndarray):
        for at in range(0, len(alive), PAIRS // LEAF):
            part = slice(at, at + PAIRS // LEAF)
            more = np.repeat(up[part, None], end - start, 1)
            less = np.repeat(down[part, None], end - start, 1)
            for i in range(level, tree.shape[1]):
                change = tree[start:end, i] - counts[alive[part], i, None]
                more += np.maximum(change, 0)
                less -= np.minimum(change, 0)
            a, b = np.nonzero((more <= 1) & (less <= 1))
            a, b = alive[part][a], own[start:end][b]
            same = compare(words, codes, sizes, a, b)
            yield a[same], b[same]

    def search(start: int, end: int, level: int, alive: np.ndarray, up: np.ndarray, down: np.ndarray):
        if end - start <= LEAF or level == tree.shape[1]:
            for at in range(start, end, LEAF):
                yield from leaf(at, min(end, at + LEAF), level, alive, up, down)
            return
        column = tree[start:end, level]
        edges = [0, *(np.flatnonzero(np.diff(column)) + 1), end - start]
        asked = counts[alive, level]
        for a, b in zip(edges, edges[1:]):
            change = column[a] - asked
            more, less = up + np.maximum(change, 0), down - np.minimum(change, 0)
            left = (more <= 1) & (less <= 1)
            if left.any():
                yield from search(start + a, start + b, level + 1, alive[left], more[left], less[left])

    none = np.zeros(len(words), np.int32)
    yield from search(0, len(own), 0, np.arange(len(words)), none, none)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (``less``, minus the occurrences, and ``form``) for words that have variants."""
    depth = cut_depth(words)
    moves = steps(depth)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word for its own node, and for those that the budget reaches."""
        for batch in batches:
            top = np.array([list(x[:depth]) for x in batch["top"].to_pylist()], np.int16).reshape(-1, depth)
            for i, move in enumerate(moves):
                to = top + move
                rows = np.flatnonzero((to >= 0).all(1) & (to <= 255).all(1))
                node = np.zeros((len(rows), 8), np.uint8)
                node[:, :depth] = to[rows]
                part = batch.select(["word", "n"]).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array(node.view("<i8")[:, 0]), *part.columns, pa.array(np.full(len(rows), i == 0))],
                                                 ["node", "word", "n", "home"])

    def search(table: pa.Table) -> pa.Table:
        words, n, home = table["word"].to_pylist(), table["n"].to_numpy(), table["home"].to_numpy()
        near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
        order = sorted(np.flatnonzero(home).tolist(), key=lambda i: (-n[i], words[i]))
        rank = np.zeros(len(words), np.int64)
        rank[order] = np.arange(len(order))
        if order:
            for a, b in near_pairs(words, home):
                near += np.bincount(a, minlength=len(words))
                np.minimum.at(best, a, rank[b])
        rows = np.flatnonzero(near)
        forms = [order[i] for i in best[rows]]
        return pa.table({"word": table["word"].take(pa.array(rows)), "n_near": near[rows],
                         "less": pa.array([-n[i] for i in forms], pa.int64()), "form": pa.array([words[i] for i in forms], pa.string())})

    found = words.mapInArrow(deal, "node bigint, word string, n bigint, home boolean").groupBy("node").applyInArrow(
        search, "word string, n_near bigint, less bigint, form string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "form")).alias("best"))


def with_roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of ``form``; every round doubles the steps taken.

    A form is at least twice as frequent as its word, so chains are short and have no circles.
    """
    now = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        on = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = staged(now.select("word", "root").join(on, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if now.where("moved").isEmpty():
            return now.select("word", "root")


def variants(docs: DataFrame) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every frequent word of ``docs``.

    Words are runs of letters, with A to Z lower-cased, of at least five letters and three occurrences. ``n_near`` is
    the number of words that differ by one letter added, left out or changed. The most frequent of them (ties: the
    first in code-point order) is the word's ``form`` if it has twice the word's occurrences, else that is null.
    ``root`` is where the chain of forms ends: the word itself if it has none. Null and empty texts have no words;
    repeated rows count each time.
    """

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.minimum(letter_counts(batch["word"].to_pylist())[:, :CUTS], 255).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([x.tobytes() for x in counts], pa.binary())], ["word", "n", "top"])

    words = staged(word_counts(docs).mapInArrow(tops, "word string, n bigint, top binary"), "words")
    near = words.select("word", "n").join(near_words(words), "word", "left")
    likely = F.col("best.less") <= -2 * F.col("n")
    found = staged(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(likely, F.col("best.form")).alias("form"),
                               F.when(likely, -F.col("best.less")).alias("form_n")), "variants")
    roots = with_roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
