"""Article parts named like other parts of a page, and sources that are hard to fill; all made up."""

from __future__ import annotations

from collections import Counter

import pytest

from cohortlens.llm.html_extraction import best_path, text_on_path
from cohortlens.llm.mixing import mix_sources, take_mix

PROSE = "A sentence of the article. " * 9


@pytest.mark.parametrize("part,stays", [
    ('<section class="related-work"><h2>Related work</h2><p>{}</p></section>', True),
    ('<header><h1>Headline</h1><p>By a reporter</p></header>', True),
    ('<div class="related"><a href="/1">Another long article of ours that you may like</a> <a href="/2">And one more of these</a></div>', False),
    ('<header><a href="/">Home</a> <a href="/news">News</a></header>', False),
    ('<div class="comments"><p>{}</p></div>', False), ('<div class="share">Share this</div>', False),
    ('<nav class="related"><p>{}</p></nav>', False), ('<div class="newsletter related"><p>{}</p></div>', False)])
def test_parts_inside_an_article(part, stays):
    part = part.format("Others have written of this before. " * 6)
    page = (f'<body><header class="site"><p>The daily page</p></header><nav><a href="/">Home</a></nav><article><p>{PROSE}</p>{part}'
            f'<p>{PROSE}</p></article><div class="comments"><p>{"I think so too. " * 20}</p></div></body>')
    text = text_on_path(page, best_path(page))
    assert text.count(PROSE.strip()) == 2 and "think" not in text and "daily" not in text
    assert (len(text) > 2 * len(PROSE)) == stays


def test_sources_of_few_documents_come_near_their_targets(spark):
    sizes = {"a": [900, 700, 411, 390, 60], "b": [5000, 1], "c": [300, 299, 298, 5], None: [40] * 30}
    rows = [(i, "w " * size, source) for source, mine in sizes.items() for i, size in enumerate(mine)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in (1, 2):
        taken, target = Counter(), {}
        for row in mix_sources(docs, seed=seed).collect():
            assert row["copies"] <= 3
            taken[row["source"]] += row["taken"]
            target[row["source"]] = row["target"]
        # A choice near the target exists for all but the source with one long document.
        assert all(abs(taken[s] - target[s]) <= 0.05 * target[s] for s in sizes if s != "b"), (taken, target)


def test_sources_that_share_ids_are_mixed_apart(spark):
    rows = [(i, "w " * 100, source, f"{source}{i}") for source in "abc" for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _copy string")
    plan = {(r["source"], r["doc_id"]): r["copies"] for r in mix_sources(docs).collect()}
    mixed = Counter((r["source"], r["doc_id"]) for r in take_mix(docs).collect())
    assert mixed == Counter({key: n for key, n in plan.items() if n})
    assert take_mix(docs).columns == docs.columns
