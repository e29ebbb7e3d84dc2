"""N-best segmentations of text into the pieces of a SentencePiece model.

A word's pieces form a lattice. The best score from the word's start to each
position (forward Viterbi) is the exact remaining cost of a search that starts
at the end, so A* finds the best segmentations in order and opens no path in
vain. Pieces have spaces only at their start, so a text's segmentations are made
of those of its words, each with all the spaces before it.

In a text's best segmentations nearly all words keep their own best one. So this
and the distance to the second best are computed for many words side by side,
and the search is left for the words that cost least to change.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush, nsmallest
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from equilake.llm.corpus import documents, texts

SPACE = "▁"
#: Segmentations of each text.
BEST = 3
#: Words whose best segmentation a worker keeps, about 200 bytes each.
KEPT_WORDS = 500_000
#: Words of which it keeps all segmentations that were searched for, up to 1000 bytes each.
KEPT_WAYS = 100_000
#: Longest words that are segmented side by side.
LONGEST = 40
#: Score of a byte that stands for part of a character without a piece.
BYTE_SCORE = -20.0
#: More than what rounding adds to the distance of two scores.
ROUNDING = 1e-6
WORDS = re.compile(" *[^ ]+| +").findall


class Segmenter:
    """Spaces become the model's space mark; characters without a piece, and that mark itself, become bytes."""

    def __init__(self, path: str, best: int = BEST):
        model = SentencePieceProcessor(model_file=path)
        self.best, self.known, self.ways = best, {}, {}
        scores = {i: model.get_score(i) for i in range(model.get_piece_size()) if not (
            model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        if all(s == int(s) for s in scores.values()):  # merge ranks of a BPE model: frequencies fall as one over the rank
            scores = {i: -math.log(2 - s) for i, s in scores.items()}
        self.pieces = {model.id_to_piece(i): (i.to_bytes(4, "little"), s) for i, s in scores.items()}
        # Beginnings of pieces that are no pieces themselves; where neither is found, no longer piece starts.
        self.begun = {p[:n]: None for p in self.pieces for n in range(1, len(p))} | self.pieces
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>").to_bytes(4, "little") for b in range(256)]
        texts = {i: p.replace(SPACE, " ").encode() for p, (i, _) in self.pieces.items()} | {i: bytes([b]) for b, i in enumerate(self.bytes)}
        self.texts = np.full(model.get_piece_size(), b"", object)
        for i, x in texts.items():
            self.texts[int.from_bytes(i, "little")] = x
        self._grow_tree()

    def _grow_tree(self) -> None:
        """Beginnings of pieces in Latin-1 as a tree: next node by node and character, 0 if none; score, id and length by node."""
        used = {c for p in self.pieces for c in p}
        nodes = {p.replace(SPACE, " "): self.begun[p] for p in self.begun if all(c == SPACE or c < "\x80" or "\xa0" <= c <= "\xff" for c in p)}
        nodes |= {c: (self.bytes[ord(c)], BYTE_SCORE) for c in map(chr, range(1, 128)) if c not in used and c != " "}
        place = {p: i for i, p in enumerate(["", *nodes])}
        self.tree = np.zeros((len(place), 256), np.min_scalar_type(len(place)))
        for p in nodes:
            self.tree[place[p[:-1]], ord(p[-1])] = place[p]
        self.scores = np.array([-math.inf, *(x[1] if x else -math.inf for x in nodes.values())])
        self.ids = np.array([0, *(int.from_bytes(x[0], "little") if x else 0 for x in nodes.values())], "<u4")
        self.lengths = np.array([0, *map(len, nodes)])
        # Characters that are pieces themselves, so that every word of them has a segmentation.
        alone = "".join(c for c, x in nodes.items() if len(c) == 1 and x)
        self.regular = re.compile(f"[{re.escape(alone)}]{{1,{LONGEST}}}").fullmatch

    def side_by_side(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with the score of its best segmentation, how far the second best falls behind (both 64 bits), and the best's ids.

        Goes from the words' ends to their starts, with the two best scores of what follows each position.
        """
        sizes = np.array(list(map(len, words)))
        text = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        order = np.argsort(-sizes, kind="stable")
        ends, sizes = np.cumsum(sizes)[order], sizes[order]
        n, longest = len(words), int(sizes[0])
        chars = [text[ends[: np.searchsorted(-sizes, -left, side="right")] - left] for left in range(longest + 1) if left]
        first, second = np.full((2, longest + 1, n), -math.inf)
        first[0] = 0
        piece = np.zeros((longest + 1, n), self.tree.dtype)
        for left in range(1, longest + 1):
            at = np.arange(len(chars[left - 1]))
            node = np.zeros(len(at), self.tree.dtype)
            for rest in range(left - 1, -1, -1):
                node = self.tree[node, chars[rest][at]]
                on = np.flatnonzero(node)
                if not len(on):
                    break
                at, node = at[on], node[on]
                score, best = self.scores[node], first[left][at]
                total = score + first[rest][at]
                second[left][at] = np.maximum(np.maximum(np.minimum(total, best), score + second[rest][at]), second[left][at])
                better = np.flatnonzero(total > best)
                first[left][at[better]] = total[better]
                piece[left][at[better]] = node[better]
        ids, count, at, left = np.zeros((n, longest), "<u4"), np.zeros(n, int), np.arange(n), sizes.copy()
        while len(at):
            node = piece[left[at], at]
            ids[at, count[at]] = self.ids[node]
            count[at] += 1
            left[at] -= self.lengths[node]
            at = at[left[at] > 0]
        top, next_ = first[sizes, np.arange(n)], second[sizes, np.arange(n)]
        data = np.concatenate([np.stack([top, top - next_], axis=1).view("<u4"), ids], axis=1).tobytes()
        starts = np.arange(n) * 4 * (longest + 4)
        for i, a, b in zip(order.tolist(), starts.tolist(), (starts + 4 * count + 16).tolist()):
            yield words[i], data[a:b]

    def word(self, word: str) -> list[tuple[float, bytes]]:
        """Score and ids (unsigned 32 bits) of the best segmentations of a word, best first."""
        text = word.replace(SPACE, "\0" + SPACE).replace(" ", SPACE)  # a mark after a null is the text's own
        n, begun, marked = len(text), self.begun, "\0" in text
        forward, arcs = [0.0] + [-math.inf] * n, [[] for _ in range(n + 1)]
        for i in range(n):
            here = forward[i]
            for j in range(i + 1, n + 1):
                part = text[i:j]
                if part not in begun:
                    break
                found = begun[part]
                if found and not (marked and "\0" in text[max(i - 1, 0) : j]):
                    ids, score = found
                    total = here + score
                    arcs[j].append((-total, i, ids, score))
                    if total > forward[j]:
                        forward[j] = total
            if forward[i + 1] == -math.inf or text[i] == "\0":
                raw = text[i].encode()
                if text[i] == "\0" and text[i + 1 : i + 2] == SPACE:
                    raw = b""  # only a sign for the mark that follows
                cost = BYTE_SCORE * len(raw)
                arcs[i + 1].append((-here - cost, i, b"".join(self.bytes[b] for b in raw), cost))
                forward[i + 1] = max(forward[i + 1], here + cost)
        best = self.best
        heap, done, count, opened = [(-forward[n], 0, n, 0.0, b"")], [], 0, [0] * (n + 1)
        while heap and len(done) < best:
            total, _, at, after, ids = heappop(heap)
            if not at:
                done.append((-total, ids))
                continue
            opened[at] += 1
            if opened[at] == 1 and len(arcs[at]) > best:  # each of the others has as many better ways beside it
                arcs[at] = sorted(arcs[at], key=itemgetter(0))[:best]
            if opened[at] > best:  # as many better ways lead on from here; long runs of spaces have very many equal ones
                continue
            for cost, i, piece, score in arcs[at]:
                count += 1
                heappush(heap, (cost - after, count, i, after + score, piece + ids))
        return done

    def searched(self, word: str) -> list[tuple[float, bytes]]:
        """``word``, kept for the next time."""
        if word not in self.ways:
            if len(self.ways) > KEPT_WAYS:
                self.ways.clear()
            self.ways[word] = self.word(word)
        return self.ways[word]

    def learn(self, words: set[str]) -> None:
        regular = [w for w in words if self.regular(w)]
        if regular:
            self.known.update(self.side_by_side(regular))
        for w in words.difference(regular):
            found = self.searched(w)
            loss = found[0][0] - found[1][0] if len(found) > 1 else math.inf
            self.known[w] = np.array([found[0][0], loss], "<f8").tobytes() + found[0][1]

    def in_words(self, words: list[str]) -> list[tuple[float, bytes]]:
        """The best segmentations of a text of known words: the words' best, and then the changes that cost least."""
        if not words:
            return [(0.0, b"")]
        known = list(map(self.known.__getitem__, words))
        data, sizes = np.frombuffer(b"".join(known), "<u4"), np.fromiter(map(len, known), int, len(known)) // 4
        heads = (np.cumsum(sizes) - sizes)[:, None] + np.arange(4)
        scores, losses = data[heads].view("<f8").T
        ids = np.delete(data, heads.ravel()).tobytes()
        few = min(max(1, self.best - 1), len(words)) - 1
        limit = min(np.partition(losses, few)[few] + ROUNDING, 1e300)
        found = {i: self.searched(words[i]) for i in np.flatnonzero(losses <= limit).tolist()}
        changes = ((x[0][0] - x[1][0], i) for i, x in found.items() if len(x) > 1)
        ways = [(0.0, {})]
        for _, i in nsmallest(self.best - 1, changes):
            ways = nsmallest(self.best, ((loss + found[i][0][0] - s, used | {i: k} if k else used)
                                         for loss, used in ways for k, (s, _) in enumerate(found[i])), key=lambda x: x[0])
        top, rows = sum(scores.tolist()), []
        places = [(i, 4 * int(heads[i, 0] - 4 * i), 4 * int(heads[i, 0] - 4 * i + sizes[i] - 4)) for i in found]
        for loss, used in ways:
            parts, at = [], 0
            for i, start, end in places:
                parts += ids[at:start], found[i][used.get(i, 0)][1]
                at = end
            rows.append((top - loss, b"".join(parts) + ids[at:]))
        return rows

    def many(self, texts: list[str]) -> list[list[tuple[float, bytes]]]:
        """Score and ids of each text's best segmentations, best first."""
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        words = [WORDS(x) for x in texts]
        self.learn(set().union(*words).difference(self.known))
        return [self.in_words(x) for x in words]

    def text(self, text: str) -> list[tuple[float, bytes]]:
        return self.many([text])[0]

    def decode(self, ids: bytes) -> str:
        return b"".join(self.texts[np.frombuffer(ids, "<u4")].tolist()).decode()


@lru_cache(maxsize=1)
def segmenter(path: str) -> Segmenter:
    return Segmenter(path)


ROWS = "doc_id bigint, rank int, score double, ids binary"
DIGESTS = "doc_id bigint, rank int, score double, n_pieces bigint, ids_crc32 bigint, text_crc32 bigint"


def segments(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[list[tuple]]:
    """Rows of ``doc_id``, ``rank``, ``score`` and ``ids``, for a few texts at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            found = segmenter(model).many([x.decode() for x in part["body"].to_pylist()])
            yield [(i, k + 1, score, ids) for i, x in zip(part["doc_id"].to_pylist(), found) for k, (score, ids) in enumerate(x)]


def record_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary()}
    names, types = zip(*(c.split() for c in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(x, kinds[t]) for x, t in zip(zip(*rows), types)], names)


def segmented(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``rank`` from 1, ``score`` and ``ids`` of each text's best segmentations; fewer if there are no more.

    Null and empty texts have one, without ids. Decoding gives the text back exactly.
    """
    return texts(docs).mapInArrow(lambda batches: (record_batch(rows, ROWS) for rows in segments(batches, model)), ROWS)


def segmentations(spark: SparkSession, root: str) -> DataFrame:
    """Score, size and digest of every document's best segmentations, and of the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in segments(batches, model):
            yield record_batch([(i, rank, score, len(ids) // 4, zlib.crc32(ids), zlib.crc32(segmenter(model).decode(ids).encode()))
                                for i, rank, score, ids in rows], DIGESTS)

    return texts(documents(spark, root)).mapInArrow(digest, DIGESTS)
