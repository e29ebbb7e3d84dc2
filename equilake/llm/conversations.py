"""Repair of damaged conversations by weighted parsing of spans of rows.

A sound conversation is empty, or has an optional system row and then pairs of a
user's and an assistant's row. Edits keep, rerole or delete rows and insert empty
ones, each at a cost, and the cheapest edits are found by parsing. The grammar is
in Chomsky normal form: a nonterminal stands for a legal stretch of roles, named by
its first and last role, and each rule joins two stretches whose meeting ends may
stand side by side. A chart cell holds, for each nonterminal over a span of rows,
the least cost and its audit, the edits' initials.

Spans of one row are closed under insertion, then neighbouring spans are joined
bottom-up, shorter ones first. Any legal stretch can be cut between any two rows
into legal stretches, so one split of a span finds what all its splits would, and
a conversation of n rows takes n joins.
"""

from __future__ import annotations

import hashlib
import pickle
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Initials of roles that may follow each other.
LEGAL = {"su", "ua", "au"}
NAMES = {"s": "system", "u": "user", "a": "assistant"}
#: Nonterminals: first and last role of a stretch; the empty one has neither.
STRETCHES = ["", "ss", "su", "sa", "uu", "ua", "au", "aa"]
#: Which two stretches make which: all pairs whose ends may meet, or with an empty side.
RULES = [(x, y, x[:1] + y[1:] if x and y else x or y) for x in STRETCHES for y in STRETCHES
         if not x or not y or x[1] + y[0] in LEGAL]
#: What a whole conversation may be.
SOUND = ("", "sa", "ua")

#: Bytes of a conversation that a task holds in memory; the rest waits on its disk.
IN_MEMORY = 8 << 20
BLANK = re.compile(r"[\x20\x09-\x0D]*").fullmatch
ENDED = re.compile(r"[.!?][\x20\x09-\x0D]*\Z").search

Cells = dict[str, tuple[int, str]]


def join(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans as one. Equal costs take the least audit, in ASCII order."""
    found: Cells = {}
    for x, y, whole in RULES:
        if x in left and y in right:
            (a, b), (c, d) = left[x], right[y]
            way = a + c, b + d
            if whole not in found or way < found[whole]:
                found[whole] = way
    return found


def close(cells: Cells) -> Cells:
    """The same span with rows inserted before and after, as long as that makes any cell cheaper."""
    inserted = {"": (0, ""), "uu": (INSERT, "I"), "aa": (INSERT, "I")}
    while (more := join(join(inserted, cells), inserted)) != cells:
        cells = more
    return cells


@lru_cache(maxsize=None)
def row_cells(initial: str, useless: bool, truncated: bool) -> Cells:
    """Cells of one row; ``useless`` rows can only be deleted. Initials other than s, u and a are given as a space."""
    cells = {"": (DELETE, "D")}
    if not useless:
        extra = TRUNCATED * truncated
        cells |= {"uu": (REROLE + extra, "R"), "aa": (REROLE + extra, "R")}
        if initial in NAMES:
            cells[initial * 2] = (extra, "K")
    return close(cells)


class Chart:
    """Joins rows into spans of doubling length as they come, so few cells wait at any time."""

    def __init__(self):
        self.spans: list[tuple[int, Cells]] = []

    def add(self, cells: Cells) -> None:
        length = 1
        while self.spans and self.spans[-1][0] == length:
            cells = join(self.spans.pop()[1], cells)
            length *= 2
        self.spans.append((length, cells))

    def best(self) -> tuple[int, str]:
        """Least cost and audit of the whole conversation."""
        whole = close({"": (0, "")})
        for _, cells in reversed(self.spans):
            whole = join(cells, whole)
        return min(whole[x] for x in SOUND if x in whole)


def repaired(rows: Iterator[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """The conversation's ``rows`` (role, text) after the edits of ``audit``."""
    last = ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = NAMES["a" if last == "u" else "u"]
        last = role[0]
        yield role, text


def repair(rows: Iterator[tuple]) -> dict:
    """Faults, cheapest edits and digest of one conversation; ``rows`` are (turn, role, text, seen earlier) in order.

    Texts wait in memory or, beyond a bound, in a temporary file until the edits are known.
    """
    blank = duplicate = cut = illegal = 0
    turns, least, last, before, chart = 0, None, None, None, Chart()
    with SpooledTemporaryFile(IN_MEMORY) as kept:
        for turn, role, text, seen in rows:
            useless, truncated = False, False
            if BLANK(text):
                blank, useless = blank + 1, True
            elif seen:
                duplicate, useless = duplicate + 1, True
            elif not ENDED(text):
                cut, truncated = cut + 1, True
            if turn is not None and turn != last:
                least, last, turns = turn if least is None else least, turn, turns + 1
            initial = role[:1]
            illegal += before is not None and before + initial not in LEGAL
            before = initial
            chart.add(row_cells(initial if initial in NAMES else " ", useless, truncated))
            pickle.dump((role, text), kept)
        cost, audit = chart.best()
        kept.seek(0)
        digest = hashlib.sha256()
        stored = (pickle.load(kept) for _ in range(len(audit) - audit.count("I")))
        for i, (role, text) in enumerate(repaired(stored, audit)):
            digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
    return {"gaps": last - least + 1 - turns if turns else 0, "blank": blank, "duplicate": duplicate, "truncated": cut,
            "illegal": illegal, "cost": cost, "audit": audit, "repaired_sha256": digest.hexdigest()}


FOUND = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): faults, edits and their result.

    Rows stand in the order of ``turn``, nulls first; rows of the same turn in that of role and text. A null role or
    text is one space, so the text is blank. Rows without a ``conv_id`` make one conversation. ``gaps`` are turns missing between the
    first and the last. A row's first fault counts: ``blank``, ``duplicate`` (an earlier row has its role and text) or
    ``truncated`` (its last character ends no sentence). ``illegal`` counts neighbours whose roles may not follow each
    other. Blank and duplicate rows are deleted. ``repaired_sha256`` is of the repaired ``role:text`` lines.

    A conversation's rows are sorted by Spark and read once as a stream, so its length is not bounded by memory.
    """
    rows = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    same = W.partitionBy("conv_id", "role", F.xxhash64("text"), "text").orderBy("turn")
    rows = (rows.repartition("conv_id").withColumn("seen", F.row_number().over(same) > 1)
            .sortWithinPartitions("conv_id", "turn", "role", "text", "seen"))
    names = ["conv_id", *(x.split()[0] for x in FOUND.split(", "))]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "seen"))))
        found = []
        for conv_id, group in groupby(stream, key=itemgetter(0)):
            found.append({"conv_id": conv_id} | repair(row[1:] for row in group))
            if len(found) == 1000:
                yield pa.RecordBatch.from_pylist(found, schema)
                found = []
        yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema([(x, pa.string() if x in ("audit", "repaired_sha256") else pa.int64()) for x in names])
    return rows.mapInArrow(parse, f"conv_id bigint, {FOUND}")


def with_empty(found: DataFrame, ids: DataFrame) -> DataFrame:
    """``found`` with a row of zeros for each ``conv_id`` of ``ids`` that has no rows left to repair."""
    nothing = {x.split()[0]: 0 for x in FOUND.split(", ")} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    ids = ids.select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct().withColumnRenamed("conv_id", "id")
    joined = ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left")
    return joined.select(F.col("id").alias("conv_id"), *(F.coalesce(c, F.lit(x)).alias(c) for c, x in nothing.items()))
