"""Text operators against brute force, on small made-up rows with nulls, repeats, empty and long texts."""

import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from equilake.llm import components, fixity, neighbours, packing, passages, pieces, quality, simhash, suffixes, toxicity

SCHEMA = "doc_id bigint, text string, block int, score string, n_chars bigint"
WORDS = [f"w{i}é" for i in range(400)]


def passage(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def rows():
    shared = passage(1, 40)
    found = [(0, shared), (1, f"{passage(2, 60)} {shared} {passage(3, 5)}"), (2, shared), (3, None), (4, ""), (5, " \n\t "),
             (6, "one"), (7, f"{shared} {shared}"), (8, "for " * 3000), (9, passage(4, 5000)), (10, "x" * 5000), (None, passage(5, 30))]
    return [(i, t, 1, "clash", len(t or "")) for i, t in found]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def key(row):
    return -1 if row[0] is None else row[0]


def test_repeated_passages(docs, none):
    first, expected = {}, {}
    texts = [(key(r), (r[1] or "").encode().split()) for r in sorted(rows(), key=key)]
    for i, w in texts:
        for x in zip(*(w[k:] for k in range(13))):
            first.setdefault(x, i)
    for i, w in texts:
        gone = {a + k for a, x in enumerate(zip(*(w[k:] for k in range(13)))) if first[x] < i for k in range(13)}
        expected[i] = (len(w), len(gone), b" ".join(x for a, x in enumerate(w) if a not in gone).decode())
    assert {key(r): tuple(r)[1:] for r in passages.without_repeats(docs).collect()} == expected
    assert passages.without_repeats(none).count() == 0


@pytest.mark.parametrize("regions_in_a_shard", [5000, 0])
def test_repeated_strings(docs, none, monkeypatch, regions_in_a_shard):
    monkeypatch.setattr(suffixes, "ANCHOR_REGIONS", regions_in_a_shard)
    seen, expected = set(), {}
    for r in sorted(rows(), key=key):
        body = (r[1] or "").encode()
        gone = np.zeros(len(body), bool)
        for a in range(len(body) - 99):
            if body[a : a + 100] in seen:
                gone[a : a + 100] = True
            seen.add(body[a : a + 100])
        expected[key(r)] = (len(body), int(gone.sum()), bytes(b for b, x in zip(body, gone) if not x))
    found = {key(r): (r.n_bytes, r.n_removed, bytes(r.body)) for r in suffixes.without_repeats(docs).collect()}
    assert found == expected
    assert suffixes.drop_repeats(docs).columns == docs.columns
    assert suffixes.drop_repeats(none).count() == 0


def test_texts_without_repeats_take_one_python_worker_a_task(spark):
    first = "".join(chr(97 + i * i % 23) for i in range(120)) + "é"
    rows = spark.createDataFrame([(1, first), (2, "ê" + first[:-1] + "ê"), (3, first[20:] + "ë"), (4, None)], "doc_id bigint, text string")
    left = suffixes.drop_repeats(rows)
    assert "EvalPython" not in left._jdf.queryExecution().executedPlan().toString()
    # "é" and "ê" begin with the same byte, so the repeat cuts the last "ê" of the second text in half.
    assert {r.doc_id: r.text for r in left.collect()} == {1: first, 2: "ê", 3: "ë", 4: ""}


def test_suffix_array_is_sorted():
    text = np.frombuffer(b"banana bandana banana bandana" * 5, np.uint8)
    order, rank = suffixes.suffix_ranks(text, 20)
    beginnings = [text[i : i + 20].tobytes() for i in order]
    assert beginnings == sorted(beginnings)
    assert len(set(rank)) == len(set(beginnings))


def test_near_words_of_the_code_share_a_codeword():
    words = np.random.default_rng(0).integers(1 << 23, size=500)
    for bit in range(23):
        a, b = simhash.codewords(words), simhash.codewords(words ^ (1 << bit))
        assert all(set(x) & set(y) for x, y in zip(a, b))


def test_all_near_fingerprints_are_linked(spark, docs, none, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 3)
    rng = np.random.default_rng(1)
    base = rng.integers(-(1 << 62), 1 << 62, size=30)
    flips = [sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 4), replace=False)) for _ in range(300)]
    fps = np.unique([int(base[i % 30]) ^ f for i, f in enumerate(flips)])
    least = {int(x): int(x) for x in fps}
    for _ in range(12):
        for x in fps:
            near = fps[np.bitwise_count((fps ^ x).view(np.uint64)) <= 3]
            low = min(least[int(y)] for y in near)
            least.update({int(y): low for y in near})
    links = simhash.linked(spark.createDataFrame([(int(x),) for x in fps], "fp bigint"))
    found = {r.node: r.component for r in components.components(links).collect()}
    assert {x: found.get(x, x) for x in least} == least
    groups = {r.doc_id: r.component_id for r in simhash.groups(docs).collect()}
    assert groups[2] == 0 and groups[4] == groups[5] == 3 and groups[6] == 6
    assert simhash.keep_one_of_each_group(docs).columns == docs.columns
    assert simhash.groups(none).count() == 0


def test_quality_measures():
    t = quality.Text("a b c\na b c\n\nd #é | a b c")
    assert [getattr(t, m) for m in quality.MEASURES] == [12, 13, 2, 1, 9]
    rules = quality.by_rejections_per_cost(quality.RULES, ["a b"] * 20 + [None])
    assert {r.name for r in rules} == {r.name for r in quality.RULES}


def test_quality_keeps_columns(docs, none):
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == {1, 9}
    assert quality.keep_good(none).count() == 0


def test_packing(spark):
    sizes = np.random.default_rng(2).integers(1, 4097, 700)
    found = packing.plan({int(n): int(c) for n, c in zip(*np.unique(sizes, return_counts=True))})
    assert sorted(x for c, n in found for x in c * n) == sorted(sizes)
    assert max(sum(c) for c, _ in found) <= 4096
    assert sum(n for _, n in found) <= 1.05 * sizes.sum() / 4096 + 1
    assert packing.plan({}) == []


def test_toxicity_without_examples_uses_the_lexicon(spark, docs):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    model = toxicity.fit(docs, labels)
    assert list(model.scores(pd.Series(["you IDIOT", "good day", "", None])) > 0.5) == [True, False, False, False]


def test_nearest_vectors(spark):
    x = np.random.default_rng(3).standard_normal((300, 8))
    x[7], x[11] = x[3], 0
    data = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, None), (301, [None] * 8), (302, [float("nan")] * 8)]
    df = spark.createDataFrame(data, "vec_id bigint, embedding array<double>")
    hits = 0
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0, 5).collect():
        score = x @ x[r.query_id]
        score[[r.query_id, 11]] = -np.inf
        hits += r.vec_id in np.lexsort((np.arange(300), -score))[:5]
        assert r.score == pytest.approx(score[r.vec_id])
    assert hits >= 0.9 * 15 * 5
    assert neighbours.nearest(df.limit(0), F.lit(True)).count() == 0


def test_vectors_of_another_length_exclude_no_others(spark):
    x = np.random.default_rng(4).standard_normal((60, 8))
    data = [(i, v.tolist()) for i, v in enumerate(x)]
    others = [(100, [1.0] * 9), (120, [1.0] * 4), (121, [2.0] * 4), (122, [3.0] * 4)]
    near = lambda rows: {(r.query_id, r["rank"]): r.vec_id for r in neighbours.nearest(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 20 == 0, 5).collect()}
    alone = near(data)
    assert len(alone) == 3 * 5
    assert near(data + others) == alone | {(120, 1): 122, (120, 2): 121}


def test_audit_finds_damaged_records(spark, tmp_path):
    import gzip
    from pathlib import Path

    # Pages and their damage are made up for the test.
    pages = [(i, f"http://a/{i}", f"<p>{i}</p>" * 9) for i in range(100)] + [(None, None, None)] * 2
    pages = spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1)
    archive = fixity.write_archive(fixity.warc_records(pages))
    tree = fixity.merkle_tree(spark, archive)
    (stored,) = Path(archive.removeprefix("file:")).glob("file=*/part-*")
    content = stored.read_bytes()
    assert gzip.decompress(content).count(b"WARC/1.1\r\n") == 102
    places = {name: (start, end) for start, end, name in fixity.stored_records(content)}
    records = [content[a:b] for a, b, _ in fixity.stored_records(content)]
    assert b"".join(records) == content and places.keys() == {"", *map(str, range(100))}

    def found(name, records):
        copy = tmp_path / name / stored.parent.name / stored.name
        copy.parent.mkdir(parents=True)
        copy.write_bytes(b"".join(records))
        rows = fixity.damaged(tree, fixity.merkle_tree(spark, str(tmp_path / name))).collect()
        assert all(r.offset is None or r.page_id in ("", None) or (r.offset, r.offset + r.length) == places[r.page_id] for r in rows)
        return sorted((r.page_id or "", r.digest is not None, r.replica_digest is not None) for r in rows)

    flipped = records[70][:-6] + bytes([records[70][-6] ^ 1]) + records[70][-5:]
    added = fixity.warc_record(500, "http://a/500", "")
    assert found("same", records) == []
    assert found("flipped", [*records[:70], flipped, *records[71:]]) == [("70", True, True)]
    assert found("lost", records[:5] + records[6:]) == [("5", True, False)]
    assert found("added", [*records[:5], added, *records[5:]]) == [("500", False, True)]
    assert found("header", [*records[:8], b"?" + records[8][1:], *records[9:]]) == [("", False, True), ("8", True, False)]
    assert found("swapped", [*records[:20], records[80], *records[21:80], records[20], *records[81:]]) == [("20", True, True), ("80", True, True)]
    assert found("moved and lost", [*records[:5], *records[6:90], *records[91:], records[90]]) == [("5", True, False), ("90", True, True)]
    assert found("one of two equal", records[:-1]) == [("", True, False)]
    assert found("cut off", [*records[:98], records[98][:-9]]) == [("", True, False)] * 2 + [("98", True, True), ("99", True, False)]


def test_segmentations_decode(spark, docs):
    import os

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = {r[0]: r[1] or "" for r in rows()}
    s = pieces.Segmenter(model)
    found = pieces.segmented(docs, model).collect()
    assert all(s.decode(bytes(r.ids)) == texts[r.doc_id] for r in found)
    assert {r.doc_id for r in found if r["rank"] == 1} == set(texts)
    assert zlib.crc32(s.text("")[0][1]) == 0


@pytest.mark.parametrize("text", ["    return", "a  b", "x   ", "  ", " a    b  cd", "if a:\n        b"])
def test_best_segmentations_with_runs_of_spaces(text):
    import os

    s = pieces.Segmenter(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    marked = text.replace(" ", pieces.SPACE)

    def every(at):
        if at == len(marked):
            yield 0.0, b""
        for end in range(at + 1, len(marked) + 1):
            if marked[at:end] in s.pieces or marked[at:end] == "\n":
                i, score = s.pieces.get(marked[at:end], (s.bytes[10], pieces.BYTE_SCORE))
                yield from ((score + x, i + ids) for x, ids in every(end))

    expected = dict((ids, score) for score, ids in every(0))
    found = [(ids, score) for score, ids in s.text(text)]
    assert [x for _, x in found] == pytest.approx(sorted(expected.values(), reverse=True)[: pieces.BEST])
    assert len({ids for ids, _ in found}) == len(found)
    assert all(expected[ids] == pytest.approx(score) for ids, score in found)


def test_long_runs_of_spaces():
    import os

    s = pieces.Segmenter(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = " " * 5000 + "x"
    found = s.text(text)
    assert len(found) == pieces.BEST and all(s.decode(ids) == text for _, ids in found)


def test_few_words_are_searched_for_other_segmentations():
    import os

    s = pieces.Segmenter(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    words = [f" {a}{b}{c}" for a in ("stra", "compu", "é", "x\n", "") for b in ("nger", "tation", "ò%%%", "--") for c in ("s", "ally,", "日", "")]
    search, searched = s.word, []
    s.word = lambda word: searched.append(word) or search(word)
    found = s.text("".join(words))
    assert len(found) == pieces.BEST and len(searched) < len(words) / 2
    best = [search(w)[0] for w in words]
    assert found[0] == (pytest.approx(sum(x for x, _ in best)), b"".join(ids for _, ids in best))
