"""Quality rules as a short-circuit cascade.

A document is kept if no rule rejects it, whatever the order of the rules;
the order only decides how much work a rejected document costs. Each task
measures on its first documents what each rule costs and how many it rejects,
orders the rules by rejections per second, and stops at the first rejection of
each later document.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.llm.corpus import documents

SYMBOLS = re.compile(r"[#*$%&|<>]")
#: Documents on which a task measures the rules.
SAMPLE = 200


class Text:
    """One text and its measures, each computed when a rule first asks for it."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(b"".join(self.words).decode())

    @cached_property
    def n_symbols(self) -> int:
        return len(SYMBOLS.findall(self.text))

    @cached_property
    def lines(self) -> list[bytes]:
        return [x for x in self.text.encode().split(b"\n") if x.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        w = self.words
        windows = list(zip(w, w[1:], w[2:]))
        often = {x for x, n in Counter(windows).items() if n > 1}
        total = end = 0
        if often:
            for i, x in enumerate(windows):
                if x in often:
                    total += i + 3 - max(i, end)
                    end = i + 3
        return total


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Text], bool]


BASE_RULES = (
    Rule("too_short", lambda t: t.n_words < 50),
    Rule("repetitive", lambda t: 100 * t.n_repeat_words > 50 * t.n_words),
)
#: Markup, tables and hashtag lists; boilerplate lines; text that isn't made of words.
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("repeated_lines", lambda t: 2 * t.n_dup_lines > len(t.lines)),
    Rule("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words),
)


def by_rejections_per_cost(rules: tuple[Rule, ...], sample: list[str | None]) -> tuple[Rule, ...]:
    """The rules with the most rejections per second first, each measured alone on fresh texts."""
    worth = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sum(rule.rejects(Text(x)) for x in sample)
        worth[rule.name] = rejected / max(time.perf_counter() - began, 1e-9)
    return tuple(sorted(rules, key=lambda r: -worth[r.name]))


def passes(text: Column, rules: tuple[Rule, ...] = RULES, sample: int = SAMPLE) -> Column:
    """True where no rule rejects the text. Null and empty texts are judged as texts without words."""

    @F.pandas_udf("boolean")
    def verdict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ordered = None
        for batch in batches:
            ordered = ordered or by_rejections_per_cost(rules, batch.iloc[:sample].tolist())
            yield pd.Series([not any(r.rejects(t) for r in ordered) for t in map(Text, batch)], dtype=bool)

    return verdict(text)


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measured(text: Column, rules: tuple[Rule, ...] = RULES, sample: int = SAMPLE) -> Column:
    """Struct of the measures, ``base_failed`` and ``kept``; only texts that pass the base rules enter the cascade."""
    rest = tuple(r for r in rules if r not in BASE_RULES)
    fields = ", ".join(f"{m} bigint" for m in MEASURES)

    @F.pandas_udf(f"{fields}, base_failed boolean, kept boolean")
    def measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ordered = None
        for batch in batches:
            ordered = ordered or by_rejections_per_cost(rest, batch.iloc[:sample].tolist())
            rows = []
            for t in map(Text, batch):
                failed = any(r.rejects(t) for r in BASE_RULES)
                kept = not failed and not any(r.rejects(t) for r in ordered)
                rows.append((*(getattr(t, m) for m in MEASURES), failed, kept))
            yield pd.DataFrame(rows, columns=[*MEASURES, "base_failed", "kept"])

    return measures(text)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that every rule accepts, with all their columns."""
    return docs.where(passes(F.col("text")))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = documents(spark, root).select("doc_id", measured(F.col("text")).alias("m"))
    return docs.select("doc_id", "m.*")
