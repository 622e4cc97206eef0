"""Substring deduplication with suffix automata over words."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from cohortlens.llm.repeats import repeated_windows


class SuffixAutomaton:
    """Every run of words of the texts added so far."""

    def __init__(self):
        self.next, self.link, self.length = [{}], [-1], [0]

    def add(self, words: list[bytes]) -> None:
        """Add a text; a run never crosses from one text to the next."""
        last = 0
        for word in words:
            known = self.next[last].get(word)
            if known is not None and self.length[known] == self.length[last] + 1:
                last = known
                continue
            state = self._state({}, self.length[last] + 1) if known is None else None
            at = last
            while at >= 0 and word not in self.next[at]:
                self.next[at][word] = state
                at = self.link[at]
            if at < 0:
                self.link[state] = 0
            else:
                target = self.next[at][word]
                if self.length[target] != self.length[at] + 1:
                    target = self._split(at, word, target)
                if state is not None:
                    self.link[state] = target
                else:
                    state = target
            last = state

    def _state(self, following: dict, length: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(0)
        return len(self.link) - 1

    def _split(self, at: int, word: bytes, target: int) -> int:
        copy = self._state(dict(self.next[target]), self.length[at] + 1)
        self.link[copy], self.link[target] = self.link[target], copy
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def matches(self, words: list[bytes]) -> Iterator[int]:
        """For each word, the longest run ending there that some added text has."""
        at = size = 0
        for word in words:
            while at and word not in self.next[at]:
                at = self.link[at]
                size = self.length[at]
            if word in self.next[at]:
                at = self.next[at][word]
                size += 1
            yield size


def _seen_before(rows: Iterator[tuple], width: int) -> Iterator[tuple]:
    """Windows of each segment that the segments of smaller ids have.

    A copy of a whole earlier segment needs no automaton; others stream through that of
    all different segments before them.
    """
    for _, group in groupby(rows, key=lambda row: row[0]):
        automaton, owners, waiting = SuffixAutomaton(), {}, []
        for doc, own in groupby(group, key=lambda row: row[1]):
            new = []
            for _, _, text_key, starts, part in own:
                if owners.get(part, doc) != doc:
                    yield doc, text_key, starts, 0, part.count(b" ") + 2 - width
                    continue
                words = part.split(b" ")
                while waiting:
                    automaton.add(waiting.pop())
                found = np.fromiter(automaton.matches(words), np.int64, len(words))[width - 1:] >= width
                edges = np.flatnonzero(np.diff(np.concatenate([[0], found.astype(np.int8), [0]])))
                for first, last in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
                    yield doc, text_key, starts, first, last
                if part not in owners:
                    owners[part] = doc
                    if not found.all():
                        new.append(words)
            waiting += new


def _words(text: bytes):
    words = text.split()
    digest = xxhash.xxh64_intdigest
    return (np.fromiter((digest(w) for w in words), np.uint64, len(words)),
            lambda first, last: b" ".join(words[first:last]))


def _kept(text: bytes, marked: np.ndarray) -> tuple[int, int, str]:
    words = text.split()
    kept = b" ".join(word for word, gone in zip(words, marked.tolist(), strict=True) if not gone)
    return len(words), int(marked.sum()), hashlib.sha256(kept).hexdigest()


def _kept_text(text: bytes, marked: np.ndarray) -> tuple[bytes]:
    return (b" ".join(word for word, gone in zip(text.split(), marked.tolist(), strict=True) if not gone),)


def remove_repeated_passages(docs: DataFrame, width: int = 13, as_text: bool = False) -> DataFrame:
    """Remove the words of every window that a document with a smaller id has too.

    A window is ``width`` consecutive words, runs without ASCII white space, of one
    document.  Segments that may repeat are brought together by key; those of smaller ids
    form a suffix automaton, through which each further segment streams for its matching
    statistics.  Overlapping windows make maximal spans.

    Returns ``doc_id, n_words, n_removed, kept_sha256`` (of the kept words joined by one
    space), or ``doc_id, kept_text``.  Null texts have no words.  Rows with one id, and rows
    without an id, do not remove each other's words.
    """
    fields = {"kept_text": "string"} if as_text else {
        "n_words": "long", "n_removed": "long", "kept_sha256": "string"}
    return repeated_windows(docs, lambda text: len(text.split()), _words, width, (width + 1) // 2, lambda rows: _seen_before(rows, width),
                            _kept_text if as_text else _kept, fields)
