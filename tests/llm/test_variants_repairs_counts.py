"""Spelling variants, conversation repair and token counts against brute force, on small made-up rows."""

import hashlib
import itertools
import os
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from equilake.llm import conversations, spellings, token_counts

DOCS = "doc_id bigint, text string, word string, n string, n_tokens boolean"
TURNS = "conv_id bigint, turn bigint, role string, text string, cost string, seen boolean"


def doc_rows():
    texts = ["Straße straße STRAßE, strasse straßen", "colour colour color colours Colour kolour", "colour " * 4000, None, "", " \n ",
             "kolour kolour color color\x1ccolor", "x" * 70000 + " " + "x" * 70001, "colourcolour <|endoftext|>\n\n<|endoftext|> don't  stop ",
             "Élan élan élan éland éland éland élane élane élane", "the then them theme theme theme thema thema thema 12²½"]
    return [(i, t, "clash", "clash", True) for i, t in enumerate(texts * 3)] + [(None, "colour theme", None, None, None), (1, "again theme", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(doc_rows(), DOCS).repartition(3)


def distance_one(a, b):
    letters = set(b)
    changed = {a[:i] + x + a[i + 1 :] for i in range(len(a)) for x in letters}
    added = {a[:i] + x + a[i:] for i in range(len(a) + 1) for x in letters}
    return a != b and (b in changed or b in added or b in {a[:i] + a[i + 1 :] for i in range(len(a))})


def expected_variants(rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(w for r in rows for w in re.findall("[A-Za-zÀ-ÿ]+", (r[1] or "").translate(lower)))
    n = {w: k for w, k in n.items() if len(w) >= 5 and k >= 3}
    near = {w: [x for x in n if abs(len(w) - len(x)) < 2 and len(w) < 100 and distance_one(w, x)] for w in n}
    for w in n:
        near[w] += [x for x in n if len(w) >= 100 and abs(len(w) - len(x)) == 1]  # the long words are made of one letter
    form = {w: min(x, key=lambda y: (-n[y], y)) for w, x in near.items() if x}
    form = {w: x for w, x in form.items() if n[x] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("node_words", [10_000, 2])
def test_variants(docs, spark, monkeypatch, node_words):
    monkeypatch.setattr(spellings, "NODE_WORDS", node_words)
    monkeypatch.setattr(spellings, "LEAF", 2)
    found = {r.word: tuple(r)[1:] for r in spellings.variants(docs).collect()}
    assert found == expected_variants(doc_rows())
    assert any(f[0] for f in found.values())
    assert spellings.variants(spark.createDataFrame([], DOCS)).count() == 0


def test_counts_are_the_librarys(docs, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    key = lambda r: (r[0] is None, r[0] or 0, r[1], r[2])
    expected = [(r[0], len((r[1] or "").encode()), len(library.encode(r[1] or "", add_special_tokens=False).ids)) for r in doc_rows()]
    assert sorted(map(tuple, token_counts.counted(docs, path).collect()), key=key) == sorted(expected, key=key)
    assert token_counts.counted(spark.createDataFrame([], DOCS), path).count() == 0


def legal(roles):
    return re.fullmatch("(s?(ua)+)?", roles)


def cheapest(rows):
    """Least cost, audit and rows over all ways to edit ``rows`` (role, text, useless, truncated) with up to two rows put in at a place."""
    insert = [("I", 3, "u"), ("I", 3, "a")]
    gaps = [list(x) for k in range(3) for x in itertools.product(insert, repeat=k)]
    ways = [[]]
    for row in [None, *rows]:
        if row:
            role, _, useless, truncated = row
            edits = [("D", 4, "")]
            if not useless:
                edits += [("K", 3 * truncated, role[0]), ("R", 3 + 3 * truncated, "u"), ("R", 3 + 3 * truncated, "a")]
            ways = [w + [e] for w in ways for e in edits]
        ways = [w + g for w in ways for g in gaps]
        ways = [w for w in ways if re.fullmatch("s?(ua)*u?", "".join(e[2] for e in w))]
    cost, audit, way = min((sum(e[1] for e in w), "".join(e[0] for e in w), w) for w in ways if legal("".join(e[2] for e in w)))
    left, lines = iter(rows), []
    for edit, _, role in way:
        old = None if edit == "I" else next(left)
        if edit != "D":
            name = old[0] if edit == "K" else {"u": "user", "a": "assistant"}[role]
            lines.append(f"{name}:{old[1] if old else ''}")
    return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


# Chat turns made up for the test.
CHATS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello!")],
    2: [(None, "user", "What?"), (0, "user", "What?"), (4, "assistant", "This")],
    3: [(0, "assistant", ""), (1, "assistant", None), (2, None, "Yes."), (2, "user", "No. \n")],
    4: [(None, None, None), (None, None, None)],
    5: [(7, "system", "One."), (7, "system", "Two."), (9, "narrator", "Three")],
    None: [(0, "user", "A."), (1, "assistant", "B.")],
    6: [(3, "user", "Same."), (5, "assistant", "Same."), (6, "user", "Same."), (8, "user", "é" * 50000)],
}


def test_repairs(spark):
    rows = [(c, *t, "clash", True) for c, turns in CHATS.items() for t in turns]
    found = {r.conv_id: r for r in conversations.repair_conversations(spark.createDataFrame(rows, TURNS).repartition(4)).collect()}
    assert found.keys() == CHATS.keys()
    for conv_id, turns in CHATS.items():
        seen, marked, faults = set(), [], Counter()
        turns = [(t, r or " ", x or (" " if x is None else "")) for t, r, x in turns]
        for _, role, text in sorted(turns, key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2])):
            fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else "truncated" if text.rstrip()[-1] not in ".!?" else ""
            seen.add((role, text))
            faults[fault] += 1
            marked.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
        numbers = {t for t, *_ in turns if t is not None}
        pairs = [a[0][0] + b[0][0] for a, b in zip(marked, marked[1:])]
        row = found[conv_id]
        assert (row.blank, row.duplicate, row.truncated) == (faults["blank"], faults["duplicate"], faults["truncated"])
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert row.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert (row.cost, row.audit, row.repaired_sha256) == cheapest(marked)


def test_conversations_without_rows(spark):
    none = spark.createDataFrame([], TURNS)
    assert conversations.repair_conversations(none).count() == 0
    ids = spark.createDataFrame([(5, 0, "user", "Hi.", "", True), (5, 1, "user", "Ho.", "", True), (None, 1, "user", "Ho.", "", True)], TURNS)
    found = conversations.with_empty(conversations.repair_conversations(none), ids).collect()
    assert sorted(str(r.conv_id) for r in found) == ["5", "None"]
    assert all(tuple(r)[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest()) for r in found)


def test_long_conversations_use_a_file(spark, monkeypatch):
    monkeypatch.setattr(conversations, "IN_MEMORY", 1000)
    rows = [(i, ("user", "assistant")[i % 2], f"Turn {i}.", False) for i in range(5000)]
    found = conversations.repair(iter(rows))
    assert (found["cost"], found["audit"]) == (0, "K" * 5000)
    assert found["repaired_sha256"] == hashlib.sha256("\n".join(f"{r[1]}:{r[2]}" for r in rows).encode()).hexdigest()
