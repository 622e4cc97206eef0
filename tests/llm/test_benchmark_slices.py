"""A benchmark scanned in slices gives what a scan in one piece gives; texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from cohortlens.llm.decontamination import find_contamination


@pytest.mark.parametrize("slice_chars", [1500, 400])
def test_slices_change_nothing(spark, slice_chars):
    draw = random.Random(9)
    words = ["".join(draw.choices("abcdefé", k=3)) for _ in range(200)]
    items = [(i, " ".join(draw.choices(words, k=draw.choice([4, 12, 25])))) for i in range(30)] + [(30, None), (None, "abc")]
    texts = [" ".join([*draw.choices(words, k=20), draw.choice(items[:30])[1], draw.choice(items[:30])[1],
                       *draw.choices(words, k=5)]) for _ in range(40)]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0]), (None, texts[1]), (50, None), (51, "")],
                                 "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = Counter(map(tuple, find_contamination(docs, benchmark, with_clean_text=True).collect()))
    sliced = find_contamination(docs, benchmark, with_clean_text=True, slice_chars=slice_chars)
    assert Counter(map(tuple, sliced.collect())) == whole
    assert sum(row[5] * n for row, n in whole.items()) >= 40
