"""Benchmark decontamination: find benchmark passages in training documents.

The benchmark's word windows become a hash set that is broadcast to the workers.
Each document's words are scanned once; a window whose hash is in the set is
verified word by word before it counts.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.texts import map_rows, settled

#: Lower-cases A-Z; every byte that is no letter, digit or part of a non-ASCII
#: character becomes a space.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128
               else 32 for b in range(256))

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _window_hashes(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` word numbers at each start."""
    out = np.zeros(len(starts), np.uint64)
    for k in range(length):
        out = (out ^ ids[starts + k].astype(np.uint64)) * _FACTOR
        out ^= out >> np.uint64(29)
    return out


class BenchmarkWindows:
    """The benchmark's windows, by length, with the items that hold each one."""

    def __init__(self, items: list[tuple[object, str | None]], ngram: int):
        self.numbers: dict[bytes, int] = {}
        windows: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item_id, text in items:
            words = (text or "").encode().translate(_WORDS).split()
            if not words:
                continue
            ids = np.array([self.numbers.setdefault(w, len(self.numbers)) for w in words],
                           np.int32)
            length = min(ngram, len(ids))
            for start in range(len(ids) - length + 1):
                windows[length][ids[start:start + length].tobytes()].add(str(item_id))
        self.windows = {n: dict(found) for n, found in windows.items()}
        self.hashes = {}
        for n, found in self.windows.items():
            ids = np.frombuffer(b"".join(found), np.int32)
            self.hashes[n] = np.unique(_window_hashes(ids, np.arange(0, len(ids), n), n))

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in an occurrence of a window, and the items found."""
        hit, items = np.zeros(len(words), bool), set()
        number = self.numbers.get
        ids = np.fromiter((number(w, -1) for w in words), np.int32, len(words))
        unknown = np.concatenate([[0], np.cumsum(ids < 0)])
        for n, hashes in self.hashes.items():
            if len(ids) < n:
                continue
            starts = np.flatnonzero(unknown[n:] == unknown[:-n])
            if not len(starts):
                continue
            found = _window_hashes(ids, starts, n)
            at = np.searchsorted(hashes, found)
            for start in starts[hashes[np.minimum(at, len(hashes) - 1)] == found].tolist():
                holders = self.windows[n].get(ids[start:start + n].tobytes())
                if holders:
                    hit[start:start + n] = True
                    items |= holders
        return hit, items


def _without(text: bytes, hit: np.ndarray) -> bytes:
    """``text`` without the hit words and what lies between two hit neighbours."""
    spans = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_WORDS))]
    out, at = [], 0
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    for first, last in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        out.append(text[at:spans[first][0]])
        at = spans[last - 1][1]
    return b"".join([*out, text[at:]])


def _result(doc_id, text: bytes, n_words: int, hit: np.ndarray, found, with_clean_text: bool) -> tuple:
    n_hit = int(hit.sum())
    row = (doc_id, n_words, n_hit, len(found),
           hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), n_hit > 0)
    return row + (_without(text, hit).decode(),) if with_clean_text else row


def find_contamination(docs: DataFrame, benchmark: DataFrame, ngram: int = 10,
                       with_clean_text: bool = False,
                       slice_chars: int = 50_000_000) -> DataFrame:
    """One row per document with the benchmark windows found in its whole text.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  Words are runs of letters, digits and
    non-ASCII characters, with A-Z in lower case.  A window is ``ngram``
    consecutive words of an item; a shorter item with any words is one window.

    Returns ``doc_id, n_words, n_hit`` (words inside any occurrence), ``n_items,
    items_sha256`` (of the sorted item ids, comma-joined), ``contaminated`` and,
    if asked for, ``clean_text`` without the hit spans.  Null and empty texts
    have no words and are clean; repeated rows each get their row; a null item id
    is listed as ``None``; an empty benchmark leaves every document clean.

    The windows are broadcast.  A benchmark of over ``slice_chars`` characters is
    broadcast and scanned in slices of about that size, one after another.
    """
    chars = benchmark.selectExpr("coalesce(sum(length(text)), 0)").first()[0]
    fields = {"doc_id": "long", "n_words": "long", "n_hit": "long", "n_items": "long",
              "items_sha256": "string", "contaminated": "boolean"}
    if with_clean_text:
        fields["clean_text"] = "string"
    if chars > slice_chars:
        return _find_in_slices(docs, benchmark, ngram, with_clean_text, -(-chars // slice_chars), fields)
    windows = _broadcast(benchmark, ngram)

    def scan(rows):
        known = windows.value
        for doc_id, text in rows:
            text = text or b""
            words = text.translate(_WORDS).split()
            yield _result(doc_id, text, len(words), *known.scan(words), with_clean_text)

    return map_rows(docs, ["doc_id", "text"], scan, fields)


def _broadcast(benchmark: DataFrame, ngram: int):
    items = [tuple(row) for row in benchmark.select("item_id", "text").collect()]
    return benchmark.sparkSession.sparkContext.broadcast(BenchmarkWindows(items, ngram))


def _find_in_slices(docs: DataFrame, benchmark: DataFrame, ngram: int, with_clean_text: bool,
                    slices: int, fields: dict[str, str]) -> DataFrame:
    """The same rows, with one scan per slice of the benchmark and the hit words put together."""
    rows = settled(docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()))
    slice_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(slices))
    hits = []
    for number in range(slices):
        windows = _broadcast(benchmark.where(slice_of == number), ngram)

        def scan(part, windows=windows):
            known = windows.value
            for row, text in part:
                hit, found = known.scan((text or b"").translate(_WORDS).split())
                if found:
                    yield row, np.flatnonzero(hit).tolist(), list(found)

        hits.append(settled(map_rows(rows, ["row", "text"], scan,
                                     {"row": "long", "hit": "array<long>", "found": "array<string>"})))
        windows.destroy()
    every = hits[0]
    for part in hits[1:]:
        every = every.unionByName(part)
    together = every.groupBy("row").agg(*[F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("hit", "found")])

    def join(part):
        for doc_id, text, places, found in part:
            text = text or b""
            n_words = len(text.translate(_WORDS).split())
            hit = np.zeros(n_words, dtype=bool)
            hit[places or []] = True
            yield _result(doc_id, text, n_words, hit, found or [], with_clean_text)

    return map_rows(rows.join(together, "row", "left"), ["doc_id", "text", "hit", "found"], join, fields)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, ngram: int = 10) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns.

    Ids that are null or repeated are judged together with the rows that share
    the id: if one of them is contaminated, all go.
    """
    found = find_contamination(docs, benchmark, ngram).where("contaminated")
    marked = found.select("doc_id").distinct().withColumnRenamed("doc_id", "marked_id")
    return docs.join(marked, docs["doc_id"].eqNullSafe(marked["marked_id"]), "left_anti")
