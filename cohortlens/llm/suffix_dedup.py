"""Suffix-array deduplication of byte strings, built column by column.

The suffixes of many short texts are put in order together: each round puts one more
byte in front of every text's latest suffix, and the Burrows-Wheeler transform built so
far says where the longer suffix belongs.  Equal strings then stand next to each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame

from cohortlens.llm.repeats import repeated_windows


def _longer(before: np.ndarray, count: int) -> np.ndarray:
    """Where each suffix stands once the byte before it is put in front; ``count`` are empty."""
    ranks = np.empty(len(before), np.int32)
    ranks[np.argsort(before, kind="stable")] = np.arange(
        count - np.count_nonzero(before == 0), count + np.count_nonzero(before), dtype=np.int32)
    return ranks


def suffix_order(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where each suffix of the texts ``data[starts:ends]`` begins, in suffix order.

    Equal suffixes stand in the order of their texts; empty suffixes are left out.
    """
    count, sizes = len(starts), ends - starts
    symbols = data.astype(np.uint8 if data.max(initial=0) < 255 else np.uint16) + 1
    before = np.zeros(count, symbols.dtype)  # the transform: the byte before each suffix, plus one
    place = np.arange(count)  # of each text's latest suffix
    rounds = range(1, int(sizes.max(initial=0)) + 1)
    for back in rounds:
        active = np.flatnonzero(sizes >= back)
        before[place[active]] = symbols[ends[active] - back]
        new = _longer(before, count)[place[active]]
        old = np.ones(len(before) + len(active), bool)
        old[new] = False
        grown = np.zeros(len(old), symbols.dtype)
        grown[old] = before
        before, place[active] = grown, new
    # The finished transform leads from each text's empty suffix through all longer ones.
    longer, place, begins = _longer(before, count), np.arange(count), np.empty(len(before), np.int32)
    for back in rounds:
        active = np.flatnonzero(sizes >= back)
        place[active] = longer[place[active]]
        begins[place[active]] = ends[active] - back
    return begins[count:]


def _first_owner(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owners: np.ndarray,
                 width: int) -> np.ndarray:
    """For each place of ``data``, the smallest owner of the ``width`` bytes that begin there."""
    order = suffix_order(data, starts, ends)
    text = np.repeat(np.arange(len(starts)), ends - starts)
    whole = ends[text] - np.arange(len(data)) >= width
    pairs = np.flatnonzero(whole[order[1:]] & whole[order[:-1]])
    for k in range(width):  # neighbours whose common prefix is long enough
        pairs = pairs[data[order[pairs] + k] == data[order[pairs + 1] + k]]
    fresh = np.ones(len(order), bool)
    fresh[pairs + 1] = False
    least = np.minimum.reduceat(owners[text[order]], np.flatnonzero(fresh))
    first = np.empty(len(data), np.int64)
    first[order] = least[np.cumsum(fresh) - 1]
    return first


def _first_seen(parts: list[tuple], width: int) -> Iterator[tuple]:
    """Windows of the parts, each with its document first, that smaller ids' parts have."""
    data = np.frombuffer(b"".join(row[-1] for row in parts), np.uint8)
    ends = np.cumsum([len(row[-1]) for row in parts])
    starts = np.concatenate([[0], ends[:-1]])
    owners = np.array([row[0] for row in parts], np.int64)
    sizes = ends - starts
    inside = np.arange(len(data)) - np.repeat(starts, sizes) <= np.repeat(sizes - width, sizes)
    earlier = inside & (_first_owner(data, starts, ends, owners, width) < np.repeat(owners, sizes))
    edges = np.flatnonzero(np.diff(np.concatenate([[0], earlier.astype(np.int8), [0]])))
    text = np.searchsorted(ends, edges[::2], side="right")
    for number, first, last in zip(text.tolist(), (edges[::2] - starts[text]).tolist(),
                                   (edges[1::2] - starts[text]).tolist(), strict=True):
        yield *parts[number][:3], first, last


def _seen_before(rows: Iterator[tuple], width: int, most: int = 60_000) -> Iterator[tuple]:
    """Windows of each segment that the segments of smaller ids have.

    A copy of a whole earlier segment needs no order; the different segments of a key do,
    and those of several keys are put in order together.
    """
    shard, size = [], 0
    for _, group in groupby(rows, key=lambda row: row[0]):
        owners, different = {}, []
        for _, doc, text_key, starts, part in group:
            if owners.setdefault(part, doc) != doc:
                yield doc, text_key, starts, 0, len(part) - width + 1
            else:
                different.append((doc, text_key, starts, part))
        if len(owners) > 1:
            shard += different
            size += sum(len(row[-1]) for row in different)
        if size >= most:
            yield from _first_seen(shard, width)
            shard, size = [], 0
    if shard:
        yield from _first_seen(shard, width)


def _bytes(text: bytes):
    return np.frombuffer(text, np.uint8), lambda first, last: text[first:last]


def _kept(text: bytes, marked: np.ndarray) -> tuple[int, int, int, str]:
    kept = np.frombuffer(text, np.uint8)[~marked].tobytes()
    spans = np.count_nonzero(marked[1:] & ~marked[:-1]) + int(marked[:1].any())
    return len(text), len(text) - len(kept), int(spans), hashlib.sha256(kept).hexdigest()


def remove_repeated_bytes(docs: DataFrame, width: int = 50, as_bytes: bool = False) -> DataFrame:
    """Remove every byte of a ``width``-byte string that a document with a smaller id has too.

    Texts are UTF-8 bytes; strings never cross documents, and overlapping ones count.
    Parts that may repeat are brought together by key and their suffixes put in order.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (maximal removed runs) and
    ``kept_sha256``, or ``doc_id, kept`` with the bytes that stay.  Null texts are empty.
    Rows with one id, and rows without an id, do not remove each other's bytes.
    """
    if as_bytes:
        return repeated_windows(docs, len, _bytes, width, (width + 2) // 3, lambda rows: _seen_before(rows, width),
                                lambda text, marked: (np.frombuffer(text, np.uint8)[~marked].tobytes(),),
                                {"kept": "binary"})
    return repeated_windows(docs, len, _bytes, width, (width + 2) // 3, lambda rows: _seen_before(rows, width), _kept,
                            {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept_sha256": "string"})
