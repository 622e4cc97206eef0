"""Compression classifier for text quality.

Two zstandard dictionaries are built, one from good and one from bad labelled
text.  A document is compressed with each; the difference of the two sizes over
the document's length says which kind it resembles, and a logistic curve fitted
on labelled documents outside the dictionaries turns it into a score.
"""

from __future__ import annotations

import math

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.texts import map_rows, settled

#: Texts are compressed in pieces of so many bytes, so that the dictionary and not
#: the document's own earlier text decides the size.
PIECE = 1024


def _pieces(text: bytes) -> list[bytes]:
    return [text[at:at + PIECE] for at in range(0, len(text), PIECE)]


def _dictionary(texts: list[bytes], size: int) -> bytes:
    pieces = [piece for text in texts for piece in _pieces(text)]
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself serves
        return b"".join(pieces)[-size:] or b" " * 8


class CompressionClassifier:
    """Scores a text by how much better the good dictionary compresses it."""

    def __init__(self, samples: list[tuple[int, bytes]], size: int = 65536):
        kinds = [[text for label, text in samples if label == kind and text] for kind in (0, 1)]
        self.dictionaries = [_dictionary(texts[::2], size) for texts in kinds]
        self.slope, self.offset = 0.0, 0.0
        if all(kinds):
            held = [(label, text) for label, texts in enumerate(kinds) for text in texts[1::2] or texts]
            self._calibrate(np.array([self.difference(text) for _, text in held]),
                            np.array([label for label, _ in held], float))

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    def difference(self, text: bytes) -> float:
        """Compressed size with the bad dictionary less that with the good one, per byte."""
        if "compressors" not in self.__dict__:
            self.compressors = [zstandard.ZstdCompressor(
                level=3, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False)
                for d in self.dictionaries]
        bad, good = (sum(len(c.compress(piece)) for piece in _pieces(text))
                     for c in self.compressors)
        return (bad - good) / max(len(text), 1)

    def _calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """Logistic regression by Newton steps, with a small ridge on the slope."""
        scale = float(np.abs(x).max()) or 1.0
        design = np.column_stack([x / scale, np.ones_like(x)])
        ridge, weights = np.diag([1e-2, 1e-4]), np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
            slope = design.T @ (y - p) - ridge @ weights
            step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge, slope)
            weights += np.clip(step, -5, 5)
            if np.abs(step).max() < 1e-8:
                break
        self.slope, self.offset = float(weights[0] / scale), float(weights[1])

    def score(self, text: bytes) -> float:
        """0 to 1; higher: the text is more likely good."""
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * self.difference(text)
                                                 + self.offset))))


def held_out(doc_id):
    """Documents that training never sees: those whose id has checksum 1 modulo 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _sample_ids(docs: DataFrame, labels: DataFrame, max_documents: int) -> DataFrame:
    """``labelled_id, quality, turn``: the first ``max_documents`` ids of each label by hash.

    Ids are counted in bins of their hash, and only the bins that hold the sample are put
    in order.
    """
    known = (labels.where("quality in (0, 1)").where(~held_out(F.col("doc_id")))
             .groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max("quality").alias("quality"))
             .withColumn("turn", F.shiftrightunsigned(F.xxhash64("labelled_id"), 1)))
    known = settled(known.join(docs.select("doc_id"), F.col("labelled_id") == F.col("doc_id"), "left_semi")
                    .withColumn("bin", F.shiftright("turn", 51)))
    sample = None
    counts = known.groupBy("quality", "bin").count().orderBy("bin").collect()
    for label in (0, 1):
        last, total = -1, 0
        for row in counts:
            if row["quality"] == label and total < max_documents:
                last, total = row["bin"], total + row["count"]
        part = (known.where((F.col("quality") == label) & (F.col("bin") <= last))
                .orderBy("turn", "labelled_id").limit(max_documents).drop("bin"))
        sample = part if sample is None else sample.unionByName(part)
    return sample


def fit_quality(docs: DataFrame, labels: DataFrame, max_documents: int = 4000,
                max_chars: int = 20_000) -> CompressionClassifier:
    """Fit on a bounded sample of the labelled documents that are not held out.

    At most ``max_documents`` of each label, of up to ``max_chars`` characters, are
    taken in the order of a hash of their ids.  Null labels and labels without a
    document are ignored; of rows that share an id, one text counts.  With documents of
    one label only, every score is 0.5.
    """
    fitting = docs.where(F.length("text").between(1, max_chars)).select("doc_id", "text")
    sample = F.broadcast(_sample_ids(fitting, labels, max_documents))  # bounded by max_documents
    rows = (fitting.join(sample, F.col("doc_id") == F.col("labelled_id"))
            .groupBy("quality", "turn", "doc_id").agg(F.min("text").alias("text")).collect())
    return CompressionClassifier([(row["quality"], row["text"].encode()) for row in sorted(rows)])


def score_quality(docs: DataFrame, model: CompressionClassifier) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document's whole text.

    Null and empty texts get the score of a text that neither dictionary favours;
    repeated rows each get their row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(rows):
        known = shared.value
        for doc_id, text in rows:
            value = known.score(text or b"")
            yield doc_id, value, int(value >= 0.5)

    return (map_rows(docs, ["doc_id", "text"], score,
                     {"doc_id": "long", "score": "double", "predicted": "int"})
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"))


def drop_low_quality(docs: DataFrame, model: CompressionClassifier) -> DataFrame:
    """The documents whose text scores at least 0.5, with all their columns.

    Rows that share an id stay or go together: all go if one of them is bad.
    """
    bad = (score_quality(docs, model).where("predicted = 0")
           .select(F.col("doc_id").alias("bad_id")).distinct())
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["bad_id"]), "left_anti")
