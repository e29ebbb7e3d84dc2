"""Stages that drop documents, and token tables, on small made-up rows with repeated rows, repeated ids and null ids."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from equilake.llm import components, packing, quality, simhash, tokens

SCHEMA = "doc_id bigint, text string, number bigint, row string, component_id int"
LONG = " ".join(f"word{i}" for i in range(80))
OTHER = " ".join(f"other{i * i}" for i in range(80))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, 7, "clash", 1) for i, t in rows], SCHEMA).repartition(3)


def test_one_row_of_each_group_stays(spark):
    rows = [(3, LONG), (3, LONG), (5, LONG), (None, LONG), (5, OTHER), (6, OTHER), (None, OTHER), (None, None), (None, ""), (8, "third text here")]
    kept = simhash.keep_one_of_each_group(documents(spark, rows))
    assert kept.columns == SCHEMA.replace(",", "").split()[::2]
    found = sorted(((r.doc_id, r.text or "") for r in kept.collect()), key=str)
    assert found == sorted([(3, LONG), (5, OTHER), (None, ""), (8, "third text here")], key=str)
    assert simhash.keep_one_of_each_group(spark.createDataFrame([], SCHEMA)).count() == 0


def test_keys_of_fingerprints_stay_off_the_driver(spark):
    found = simhash.linked(spark.range(8).withColumnRenamed("id", "fp"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {x for link in found.collect() for x in link} == {*range(8)}


def test_links_and_fingerprints_stay_off_the_driver(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (5, 4)], "a bigint, b bigint")
    found = simhash.groups(documents(spark, [(3, LONG), (5, LONG), (6, OTHER)]))
    for rows in (components._to_least_neighbour(links, True), components._to_least_neighbour(links, False), found):
        assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()
    assert {r.node: r.component for r in components.components(links).collect()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4}
    assert {r.doc_id: r.component_id for r in found.collect()} == {3: 3, 5: 3, 6: 6}


def test_token_table_holds_the_librarys_ids(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = [(4, "Some words, and more."), (2, None), (9, ""), (1, LONG * 30), (7, "é <|endoftext|> 12\n\n x")]
    table = str(tmp_path / "tokens")
    tokens.write_tokens(documents(spark, rows), table, path)
    found = {r.doc_id: (r.start, r.n_tokens, r.tokens) for r in tokens.read_tokens(spark, table).collect()}
    start = 0
    for doc_id, text in sorted(rows):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert found[doc_id] == (start, len(ids), ids)
        start += len(ids)


def test_files_are_ordered_by_number(spark):
    names = [f"part-{n:05d}-1b.c000.zstd.orc" for n in (99_999, 100_000, 10_001, 7)]
    found = spark.createDataFrame([(n,) for n in names], "name string").orderBy(tokens.file_number(F.col("name"))).collect()
    assert [r.name for r in found] == [names[3], names[2], names[0], names[1]]


def fingerprint_by_hand(text):
    import xxhash

    words = text.split()
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [LONG, "a b", "a b c", "a b c d", "", "one\x0btwo\tthree four"])
def test_fingerprint_bits(text):
    assert simhash.fingerprint(text.encode()) == fingerprint_by_hand(text)


def test_pieces_have_the_librarys_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = [(1, LONG * 60), (2, None), (3, "Short text."), (4, "x " * 5000)]
    found = {}
    for r in packing.pack_documents(documents(spark, rows)).collect():
        found.setdefault(r.doc_id, []).append(r)
    for doc_id, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = sorted(found[doc_id], key=lambda r: r.piece)
        assert [p.start for p in pieces] == list(range(0, len(ids), 4096))
        assert [p.ids_crc32 for p in pieces] == [zlib.crc32(ids[p.start : p.start + 4096].tobytes()) for p in pieces]


def measured_by_hand(text):
    words = text.split()
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = text.split("\n")
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), sum(bool(x.split()) and x in lines[:i] for i, x in enumerate(lines)), len(again))


def test_quality_measures(spark):
    texts = ["a b c a b c", "#x é\né\né\n\n\n$ &", "", LONG, "same line\nsame line\nother <b>"]
    found = documents(spark, list(enumerate(texts))).select("doc_id", quality.measured(F.col("text")).alias("m")).select("doc_id", "m.*")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r.doc_id: tuple(r[n] for n in names) for r in found.collect()} == {i: measured_by_hand(t) for i, t in enumerate(texts)}
