"""Windows that repeat across documents, brought together for comparison.

A window of ``width`` symbols is known by the smallest hash among the short runs of
symbols inside it, so equal windows have equal keys wherever they stand, and neighbours
mostly share one.  A document falls into segments of windows with one key.  Only
segments whose key occurs in several documents are compared, all those of one key
together.  Where a key has too many different segments for that, they are dealt out again
by their whole windows.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.texts import map_rows, settled

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LAST = (1 << 63) - 1
#: Different segments of one key that are compared in one task at most.
_CROWD = 10_000


def _runs(symbols: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` symbols, from hashes of shorter runs."""
    out, have = (symbols.astype(np.uint64) + np.uint64(1)) * _FACTOR, 1
    done = None
    at = 0
    while True:
        if length >> (have.bit_length() - 1) & 1:
            if done is None:
                done, at = out, have
            else:
                size = len(symbols) - at - have + 1
                done = (done[:size] ^ (done[:size] >> np.uint64(31))) * _FACTOR + out[at:at + size]
                at += have
        if have * 2 > length:
            break
        size = len(out) - have
        out = (out[:size] ^ (out[:size] >> np.uint64(29))) * _FACTOR + out[have:have + size]
        have *= 2
    return (done ^ (done >> np.uint64(32))) * _FACTOR


def window_keys(symbols: np.ndarray, width: int, run: int) -> np.ndarray:
    """The key of every window of ``width`` symbols."""
    if len(symbols) < width:
        return np.zeros(0, np.int64)
    low, span, inside = _runs(symbols, run), 1, width - run + 1
    while span * 2 <= inside:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = inside - span
    low = np.minimum(low[:-rest], low[rest:]) if rest else low
    return (low >> np.uint64(16)).view(np.int64)  # 48 bits: shorter rows, and keys only gather


def _edges(keys: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """First window of each segment and of the next; a segment has ``most`` windows at most."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    changes = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    inside = np.arange(len(keys)) - np.repeat(changes, np.diff(np.append(changes, len(keys))))
    starts = np.flatnonzero(inside % most == 0)
    return starts, np.append(starts[1:], len(keys))


def _compared(rows: Iterator[tuple], windows: Callable[[bytes], int],
              compare: Callable[[Iterator[tuple]], Iterable[tuple]], most: int) -> Iterator[tuple]:
    """What ``compare`` finds, a batch of keys at a time, and the segments of crowded keys.

    The latter come with their ``part``, still to be compared.  Copies of one segment are
    marked as they pass, so memory holds ``most`` different segments of a key.
    """
    batch = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        owners, own, crowded = {}, [], False
        for row in group:
            _, doc, text_key, starts, part = row
            if owners.get(part, doc) != doc:
                yield doc, text_key, starts, 0, windows(part), None
            elif crowded:
                yield doc, text_key, starts, 0, 0, part
            else:
                owners[part] = doc
                own.append(row)
                if len(own) > most:
                    crowded = True
                    yield from ((*one[1:4], 0, 0, one[4]) for one in own)
                    own = []
        if len(own) > 1:
            batch += own
        if len(batch) >= most:
            yield from ((*mark, None) for mark in compare(iter(batch)))
            batch = []
    yield from ((*mark, None) for mark in compare(iter(batch)))


def _by_window(crowded: DataFrame, symbols: Callable[[bytes], tuple[np.ndarray, Callable]], width: int) -> DataFrame:
    """The windows of segments, each compared with its equals alone, that smaller ids have."""
    def cut(rows):
        for doc, text_key, starts, part in rows:
            values, piece = symbols(part)
            for at in range(len(values) - width + 1):
                yield hashlib.md5(piece(at, at + width)).digest(), doc, text_key, starts, at, at + 1

    windows = settled(map_rows(
        crowded.repartition("doc", "starts"), ["doc", "text_key", "starts", "part"], cut,
        {"window": "binary", "doc": "long", "text_key": "int", "starts": "binary", "first": "int", "last": "int"}))
    owners = windows.groupBy("window").agg(F.min("doc").alias("owner"))
    return windows.join(owners, "window").where("owner < doc").drop("window", "owner")


def repeated_windows(docs: DataFrame, count: Callable[[bytes], int],
                     symbols: Callable[[bytes], tuple[np.ndarray, Callable]],
                     width: int, run: int,
                     compare: Callable[[Iterator[tuple]], Iterable[tuple]],
                     finish: Callable[[bytes, np.ndarray], tuple], fields: dict[str, str]) -> DataFrame:
    """Mark the windows that a document with a smaller id has too, and finish each document.

    ``count`` gives the number of a text's symbols; ``symbols`` gives the symbols as integers and a function that cuts the bytes of
    symbols a to b.  ``compare`` gets the rows ``key, doc, text_key, starts, part`` of whole
    keys in the order of key and doc, where ``part`` holds the bytes of a segment and
    ``starts`` all its places in the document.  It gives ``doc, text_key, starts, first,
    last``: the windows of the segment to mark.  ``finish`` gets a text and a mask of its symbols that lie in marked windows, and
    gives the values of ``fields`` after ``doc_id``.

    Copies of a whole earlier text are marked throughout without any comparison of parts.

    Null ids come after all others and do not mark each other; neither do rows with one id.
    """
    # The id is recovered from ``doc``, so the joins below read one shuffle of the texts.
    texts = docs.select(F.coalesce("doc_id", F.lit(_LAST)).alias("doc"),
                        F.shiftright(F.crc32(F.coalesce("text", F.lit("")).cast("binary")), 1).cast("int")
                        .alias("text_key"), "text")

    def own_keys(rows):
        for doc, text in rows:
            keys = np.unique(window_keys(symbols(text or b"")[0], width, run))
            if len(keys):
                yield doc, keys

    def segments(rows):
        for doc, text_key, text, shared in rows:
            values, cut = symbols(text or b"")
            keys = window_keys(values, width, run)
            starts, ends = _edges(keys, width)
            found = np.flatnonzero(np.isin(keys[starts], np.array(shared, np.int64)))
            places = defaultdict(list)
            for first, last in zip(starts[found].tolist(), ends[found].tolist(), strict=True):
                places[cut(first, last + width - 1)].append(first)
            for part, at in places.items():
                yield int(keys[at[0]]), doc, text_key, np.array(at, np.int32).tobytes(), part

    def finished(rows):
        for doc, text_key, text, marks in rows:
            text = text or b""
            marked = np.zeros(count(text) + 1, np.int64)
            for mark in marks or ():
                if mark["text_key"] == text_key and mark["starts"] is None:
                    marked[0] += len(marked) > width
                elif mark["text_key"] == text_key:
                    at = np.frombuffer(mark["starts"], np.int32)
                    marked[at + mark["first"]] += 1
                    np.subtract.at(marked, at + mark["last"] + width - 1, 1)
            yield None if doc == _LAST else doc, *finish(text, np.cumsum(marked[:-1]) > 0)

    whole = texts.select("doc", "text_key", F.md5("text").alias("hash"))
    firsts = whole.groupBy("hash").agg(F.min("doc").alias("first"))
    copies = whole.join(firsts, "hash").where("first < doc").select("doc", "text_key")
    copied = copies.groupBy(F.col("doc").alias("of")).agg(F.collect_set("text_key").alias("copies"))
    # Copies say nothing that the first such text does not; left in, they would make all of it look shared.
    fresh = (texts.join(copied, F.col("doc") == F.col("of"), "left")
             .where(~F.coalesce(F.array_contains("copies", F.col("text_key")), F.lit(False))))
    by_key = Window.partitionBy("key")
    shared = (map_rows(fresh, ["doc", "text"], own_keys, {"doc": "long", "keys": "array<long>"}, 500)
              .select("doc", F.explode("keys").alias("key"))
              .select("doc", "key", (F.min("doc").over(by_key) < F.max("doc").over(by_key)).alias("several"))
              .where("several").groupBy(F.col("doc").alias("of")).agg(F.collect_list("key").alias("keys")))
    parts = map_rows(texts.join(shared, F.col("doc") == F.col("of")),
                     ["doc", "text_key", "text", "keys"], segments,
                     {"key": "long", "doc": "long", "text_key": "int", "starts": "binary", "part": "binary"})
    most = _CROWD
    found = settled(map_rows(parts.repartition("key").sortWithinPartitions("key", "doc"),
                             ["key", "doc", "text_key", "starts", "part"],
                             lambda rows: _compared(rows, lambda part: count(part) - width + 1, compare, most),
                             {"doc": "long", "text_key": "int", "starts": "binary", "first": "int", "last": "int",
                              "part": "binary"}))
    marks, crowded = found.where("part is null").drop("part"), found.where("part is not null")
    if crowded.head(1):
        marks = marks.unionByName(_by_window(crowded, symbols, width))
    marks = (marks.unionByName(copies, allowMissingColumns=True)
             .groupBy(F.col("doc").alias("of"))
             .agg(F.collect_list(F.struct("text_key", "starts", "first", "last")).alias("marks")))
    return map_rows(texts.join(marks, F.col("doc") == F.col("of"), "left"),
                    ["doc", "text_key", "text", "marks"], finished, {"doc_id": "long", **fields})
