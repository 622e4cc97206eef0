"""The corpus pipeline over made-up texts, each spoiled in one known way."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    draw = random.Random(2)
    words = ["".join(draw.choice("aeioulmnrst") for _ in range(draw.randint(3, 8))) for _ in range(3000)]
    texts = {i: " ".join(draw.choice(words) for _ in range(100)) for i in range(300)}
    for i in range(1, 300, 2):
        texts[i] = " ".join(word.upper() + "!!" for word in texts[i].split())
    long = [draw.choice(words) for _ in range(900)]
    texts |= {1000: texts[0], 1001: texts[0].replace(" ", "\n"), 2000: " ".join(long), 2001: " ".join([*long[:-1], "other"])}
    passage = " ".join(draw.choice(words) for _ in range(12))
    texts[3000] = f"{texts[2]} {passage} {texts[4]}"
    base = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in texts.items()], SCHEMA).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(300)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def test_each_stage_takes_effect(spark, corpus):
    """With one source, the mix takes every document that is left once."""
    mix = corpus_pipeline.run(spark, corpus)
    assert mix.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    times = Counter(row["doc_id"] for row in mix.select("doc_id").collect())
    good, bad = set(range(0, 300, 2)), set(range(1, 300, 2))
    assert len(bad & times.keys()) <= 3 and len(good - times.keys()) <= 5
    assert len({0, 1000, 1001} & times.keys()) == 1
    assert len({2000, 2001} & times.keys()) == 1
    assert 3000 not in times
    assert set(times.values()) == {1}


def test_empty_tables(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
