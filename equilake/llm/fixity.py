"""Fixity audit of WARC files with Merkle trees.

Pages are stored as WARC files in which each record is a gzip member of its
own. An audit reads the stored bytes of each replica and hashes every record,
then groups of records, groups of groups, and so on up to one root a file.
Replicas with equal roots hold the same records. Where roots differ, only the
branches that differ are followed down to the damaged records.

A record's group comes from its id, not from its place: a lost or added record
changes its own branch only, though all records after it have moved. A second
tree hashes ranges of a file in the order in which they are stored. It shows
whether records have changed places, and from which range on.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from equilake.context import new_location, staged

#: Bytes after which a file is full; branches of a node; levels above the records.
FILE_BYTES = 32 << 20
BRANCHES = 32
LEVELS = 3
#: Levels of the tree of stored order: its root, and ranges of so many records.
ORDER, RANGES, RANGE = LEVELS + 1, LEVELS + 2, 64
#: How each record's gzip member begins. Text in UTF-8 can't contain it.
MEMBER = b"\x1f\x8b\x08" + bytes(5)
RECORD_ID = re.compile(rb"WARC/1\.1\r\nWARC-Record-ID: <urn:page:([^>\r\n]*)>\r\n")
RECORDS = "file string, record binary"
TREE = "file string, level int, node int, page_id string, offset bigint, length bigint, digest string"


def warc_record(page_id: int | None, url: str | None, html: str | None) -> bytes:
    """A page as a compressed WARC resource record. Null addresses and pages are empty; the pages have no capture time."""
    body = (html or "").encode()
    address = re.sub(r"[\x00-\x20\x7f]", lambda x: f"%{ord(x[0]):02X}", url or "")
    head = (f"WARC/1.1\r\nWARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>\r\nWARC-Type: resource\r\nWARC-Date: 1970-01-01T00:00:00Z\r\n"
            f"WARC-Target-URI: {address}\r\nContent-Type: text/html\r\nContent-Length: {len(body)}\r\n\r\n")
    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + body + b"\r\n\r\n") + pack.flush()


def warc_records(pages: DataFrame) -> DataFrame:
    """``file`` and ``record`` of each page; every input partition fills files of its own, so no page moves."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, size = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                found = [warc_record(*x) for x in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns))]
                name = f"pages-{part:05d}-{size // FILE_BYTES:05d}"
                size += sum(map(len, found))
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(found)), pa.array(found, pa.binary())], ["file", "record"])

    return pages.select("page_id", "url", "html").mapInArrow(pack, RECORDS)


def write_archive(records: DataFrame) -> str:
    """Store ``file`` and ``record`` in a new folder of the shared work folder, one WARC file in each folder below it.

    The text writer ends each row with a separator. The last byte of a gzip
    member serves as such: it is null, as the top byte of a size below 16 MB.
    Larger records get an empty member after them, which ends in a null too.
    """
    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
    record, empty = F.col("record"), F.lit(pack.compress(b"") + pack.flush())
    record = F.when(F.substring(record, -1, 1) == F.lit(b"\0"), record).otherwise(F.concat(record, empty))
    path = new_location(records.sparkSession, "warc")
    rows = records.select("file", record.alias("record"))
    rows = rows.select("file", F.expr("substring(record, 1, octet_length(record) - 1)").cast("string").alias("value"))
    rows.write.partitionBy("file").option("lineSep", "\0").option("maxRecordsPerFile", 0).text(path)
    return path


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``file`` and ``content``, the stored bytes, of each WARC file."""
    return spark.read.format("binaryFile").load(path).select(F.regexp_extract("path", "file=([^/]+)/[^/]*$", 1).alias("file"), "content")


def stored_records(content: bytes) -> Iterator[tuple[int, int, str | None]]:
    """Start, end and page id of each record in a file; the id is None where damage has made it unreadable."""
    starts = [x.start() for x in re.finditer(re.escape(MEMBER), content)]
    if content and starts[:1] != [0]:
        starts.insert(0, 0)
    for start, end in zip(starts, [*starts[1:], len(content)]):
        member, rest, name = zlib.decompressobj(31), b"", None
        try:
            head = member.decompress(content[start:end], 200)
            name = (found := RECORD_ID.match(head)) and found[1].decode(errors="replace")
            member.decompress(member.unconsumed_tail)
            rest = member.unused_data
        except zlib.error:
            pass
        yield start, end - len(rest), name
        if rest:  # the beginning of the next record is damaged
            yield end - len(rest), end, None


def merkle_tree(spark: SparkSession, path: str) -> DataFrame:
    """All nodes of the files' trees, from the bytes stored at ``path``; level 0 are the records, with their places."""

    def digests(file: str, content: bytes) -> Iterator[tuple]:
        below, stored = defaultdict(list), []
        for start, end, name in stored_records(content):
            node = zlib.crc32((name or "").encode()) % BRANCHES ** (LEVELS - 1)
            digest = sha256(memoryview(content)[start:end]).hexdigest()
            below[node].append(digest)
            stored.append((start, end, digest))
            yield file, 0, node, name, start, end - start, digest
        ranges = []
        for at in range(0, len(stored), RANGE):
            part = stored[at : at + RANGE]
            ranges.append(sha256("".join(x[2] for x in part).encode()).hexdigest())
            yield file, RANGES, at // RANGE, None, part[0][0], part[-1][1] - part[0][0], ranges[-1]
        yield file, ORDER, 0, None, 0, len(content), sha256("".join(ranges).encode()).hexdigest()
        for level in range(1, LEVELS + 1):
            above = defaultdict(list)
            for node, found in sorted(below.items()):
                digest = sha256("".join(sorted(found) if level == 1 else found).encode()).hexdigest()
                above[node // BRANCHES].append(f"{node}:{digest}")
                yield file, level, node, None, None, None, digest
            below = above

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.string(), pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.string())
        for batch in batches:
            for file, content in zip(batch["file"], batch["content"]):
                columns = list(zip(*digests(file.as_py(), content.as_py()))) or [()] * len(kinds)
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds)], [x.split()[0] for x in TREE.split(", ")])

    return staged(read_archive(spark, path).mapInArrow(build, TREE), "merkle")


def out_of_order(places: list[int]) -> list[int]:
    """Indexes of all ``places`` but a longest choice of them that rises."""
    ends, at, before = [], [], []
    for i, place in enumerate(places):
        k = bisect_left(ends, place)
        ends[k : k + 1], at[k : k + 1] = [place], [i]
        before.append(at[k - 1] if k else -1)
    kept, i = set(), at[-1] if at else -1
    while i >= 0:
        kept.add(i)
        i = before[i]
    return [i for i in range(len(places)) if i not in kept]


def moved(tree: DataFrame, replica: DataFrame) -> DataFrame:
    """Undamaged records that stand in another order on the other side, as few as explain it; columns as in ``damaged``.

    Only files whose stored order differs are looked at, from their first range that differs on. A task compares the
    places of one file's records, and a file's size is bounded.
    """
    def differing(level: int) -> DataFrame:
        left, right = (x.where(F.col("level") == level) for x in (tree, replica))
        return left.join(right.select("file", "node", F.col("digest").alias("other")), ["file", "node"]).where("digest != other")

    starts = differing(RANGES).join(differing(ORDER).select("file"), "file", "left_semi").groupBy("file").agg(F.min("offset").alias("from"))
    same = ["file", "page_id", "digest"]
    left, right = (
        x.where("level = 0").join(starts, "file").where(F.col("offset") >= F.col("from"))
        .withColumn("copy", F.row_number().over(W.partitionBy(*same).orderBy("offset"))).select(*same, "copy", "offset", "length")
        for x in (tree, replica))
    both = left.join(right.withColumnsRenamed({"offset": "replica_offset", "length": "replica_length"}), [*same, "copy"]).select(
        "file", "page_id", "offset", "length", "digest", "replica_offset", "replica_length", F.col("digest").alias("replica_digest"))

    def find(records: pa.Table) -> pa.Table:
        records = records.sort_by("replica_offset")
        return records.take(pa.array(out_of_order(records["offset"].to_pylist()), pa.int64()))

    return both.groupBy("file").applyInArrow(find, both.schema)


def damaged(tree: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two trees: ``file``, ``page_id``, and place and digest on both sides.

    A record that only one side has is null on the other. One whose id can't be
    read any more is lost, and what stands there instead has no ``page_id``.
    One that has only changed places has the same digest on both sides.
    """
    found = None
    for i in range(LEVELS, -1, -1):
        left, right = (x.where(F.col("level") == i) for x in (tree, replica))
        if found is not None:
            parent = F.col("node") if i == 0 else F.floor(F.col("node") / BRANCHES)
            left, right = (x.withColumn("above", parent.cast("int")).join(found.withColumnRenamed("node", "above"), ["file", "above"], "left_semi") for x in (left, right))
        if i:
            left, right = left.select("file", "node", "digest"), right.select("file", "node", F.col("digest").alias("other"))
            found = staged(left.join(right, ["file", "node"], "full").where(~F.col("digest").eqNullSafe(F.col("other"))).select("file", "node"), "damaged")
    # Ids may repeat: equal records cancel each other one by one, and what is left of an id is paired in order.
    both = left.withColumn("side", F.lit(0)).unionByName(right.withColumn("side", F.lit(1)))
    same = ["file", "page_id", "digest"]
    both = both.withColumn("copy", F.row_number().over(W.partitionBy(*same, "side").orderBy("offset")))
    both = both.withColumn("sides", F.count("*").over(W.partitionBy(*same, "copy"))).where("sides = 1")
    both = both.withColumn("pair", F.row_number().over(W.partitionBy("file", "page_id", "side").orderBy("offset")))
    first, second = (lambda c, side=side: F.max(F.when(F.col("side") == side, F.col(c))) for side in (0, 1))
    changed = both.groupBy("file", "page_id", "pair").agg(
        *(first(c).alias(c) for c in ("offset", "length", "digest")), *(second(c).alias(f"replica_{c}") for c in ("offset", "length", "digest"))).drop("pair")
    return changed.unionByName(moved(tree, replica))
