"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words.  A document's expected number of copies
is its source's target over its source's size: the whole part is taken for certain,
and the rest is an inclusion probability.  Documents are ranked by their random odds
over their inclusion odds, and taken in that order until the source's size is met;
one that is larger than what is missing is passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.texts import WORD, map_rows, settled

#: No document is taken more often than this.
MAX_COPIES = 3
#: Documents of a source that are put in order together, about.
_BIN_DOCS = 10_000


def with_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size``: the words of the whole text, runs without white space."""
    return docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``source, source_size, target``: the words each source should give.

    Sources in code-point order, null last, weigh ``weights`` in turn and share the
    size of all documents.  A target stops at three times its source's size; what is
    over is shared among the others by weight until none is above.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(
                   cycle, ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
               .withColumn("most", MAX_COPIES * F.col("source_size").cast("double")))
    # Sources fill up in the order of most / weight; the level is that of the first
    # source that does not.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    everyone = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (sources.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("most") / F.col("weight"),
                                              F.col("level"))).over(everyone))
            .select("source", "source_size",
                    F.least("most", F.col("weight") * F.col("level")).alias("target")))


def _fitting(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Of each source's documents in order, those that fit what is still missing."""
    for _, group in groupby(rows, key=lambda row: row[0]):
        left = None
        for source, doc_id, words, missing in group:
            left = missing if left is None else left
            if words <= left:
                left -= words
                yield None if source is None else source.decode(), doc_id, words


def _taken_in_order(ranked: DataFrame) -> DataFrame:
    """``from_source, doc_id, words`` of the documents that fit, in rank order, into ``rest``.

    Each round takes whole bins up to the one where what is missing runs out, goes through
    that bin document by document, and leaves what is still missing to the bins after it.
    """
    taken = []
    state = settled(ranked.select("from_source", F.col("rest").alias("missing"), F.lit(-1).cast("long").alias("done"))
                    .distinct().where("missing >= 1"))
    while state.head(1):
        now = state.withColumnRenamed("from_source", "of")
        fitting = (ranked.join(F.broadcast(now), ranked["from_source"].eqNullSafe(now["of"]))
                   .where("bin > done and words <= missing").drop("of"))
        up_to = Window.partitionBy("from_source").orderBy("bin")
        cuts = settled(fitting.groupBy("from_source", "bin", "missing").agg(F.sum("words").alias("words"))
                       .withColumn("before", F.sum("words").over(up_to) - F.col("words"))
                       .where("before + words > missing")
                       .groupBy("from_source").agg(F.min(F.struct("bin", (F.col("missing") - F.col("before")).alias("left")))
                                                   .alias("cut"))
                       .select(F.col("from_source").alias("of"), F.col("cut.bin").alias("cut_bin"), F.col("cut.left").alias("left")))
        placed = fitting.join(F.broadcast(cuts), fitting["from_source"].eqNullSafe(cuts["of"]), "left")
        inside = settled(map_rows(
            placed.where("bin = cut_bin").repartition("from_source").sortWithinPartitions("from_source", "rank", "doc_id"),
            ["from_source", "doc_id", "words", "left"], _fitting,
            {"from_source": "string", "doc_id": "long", "words": "long"}))
        taken += [placed.where("cut_bin is null or bin < cut_bin").select("from_source", "doc_id", "words"), inside]
        filled = inside.groupBy(F.col("from_source").alias("filled_source")).agg(F.sum("words").alias("filled"))
        state = settled(cuts.join(filled, cuts["of"].eqNullSafe(filled["filled_source"]), "left")
                        .select(F.col("of").alias("from_source"),
                                (F.col("left") - F.coalesce("filled", F.lit(0))).alias("missing"),
                                F.col("cut_bin").alias("done"))
                        .where("missing >= 1"))
    out = ranked.select("from_source", "doc_id", "words").limit(0)
    for part in taken:
        out = out.unionByName(part)
    return settled(out)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 7) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, taken`` of every document.

    ``taken`` is the words that the mix takes of the document, repeats counted.  The
    draw depends on the id and the seed alone, so reruns agree; rows of a source that
    share an id are taken together.  Documents are taken in rank order, without those that
    are larger than what is missing; then single ones are added, or taken again, while
    that brings a source closer to its target.  Null texts have size 0; documents of size 0 take no words.

    Sources are summed in bins of the rank, and only bins where a source's target may be
    met are put in order, so a source with most of the rows needs no large sort.
    """
    sizes = settled(with_sizes(docs))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = settled(source_targets(sizes, weights)
                   .withColumn("whole", F.floor(ratio + 1e-12).cast("int"))
                   .withColumn("rest", F.greatest(
                       F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
                   .withColumn("chance", F.col("rest") / F.greatest("source_size", F.lit(1)))
                   .withColumnRenamed("source", "from_source"))
    # Random odds over inclusion odds.  A source's documents have one chance, so bins of
    # the draw are bins of the rank, and evenly filled.
    draw = ((F.shiftrightunsigned(F.xxhash64(F.coalesce("doc_id", F.lit(0)), F.lit(seed)), 11)
             + F.lit(0.5)) / float(2 ** 53))
    odds = draw / (1 - draw) * (1 - F.col("chance")) / F.greatest("chance", F.lit(1e-12))
    units = sizes.where("size > 0").groupBy("source", "doc_id").agg(F.sum("size").alias("words"))
    bins = sizes.groupBy(F.col("source").alias("bin_source")).agg(F.ceil(F.count("*") / _BIN_DOCS).alias("bins"))
    bins = plan.join(bins, plan["from_source"].eqNullSafe(bins["bin_source"])).drop("bin_source")
    ranked = settled(units.join(F.broadcast(bins), units["source"].eqNullSafe(bins["from_source"]))
                     .select("from_source", "doc_id", "words", "rest", "target", "whole", odds.alias("rank"),
                             F.floor(draw * F.col("bins")).alias("bin")))

    chosen = _taken_in_order(ranked).select(
        F.col("from_source").alias("in_source"), F.col("doc_id").alias("in_id"), F.col("words").alias("in_words"))
    more = (_filled_up(ranked, chosen).groupBy("in_source", "in_id").agg(F.count("*").cast("int").alias("more")))
    copies = F.col("whole") + F.when(F.col("size") > 0, F.coalesce("more", F.lit(0))).otherwise(0)
    return (sizes.join(more, sizes["source"].eqNullSafe(more["in_source"])
                       & sizes["doc_id"].eqNullSafe(more["in_id"]), "left")
            .join(plan, sizes["source"].eqNullSafe(plan["from_source"]))
            .select("doc_id", "source", "size", plan["source_size"], "target", copies.alias("copies"),
                    (copies * F.col("size")).alias("taken")))


def _filled_up(ranked: DataFrame, chosen: DataFrame) -> DataFrame:
    """``chosen`` with further documents, one per source and round, as long as one brings
    a source closer to its target and it is more than a hundredth away.

    What is missing by now is less than any document not taken yet, so those taken may
    come again, up to the limit of copies.
    """
    while True:
        sums = chosen.groupBy(F.col("in_source").alias("sum_source")).agg(F.sum("in_words").alias("filled"))
        times = chosen.groupBy(F.col("in_source").alias("of_source"), F.col("in_id").alias("of_id")).agg(F.count("*").alias("times"))
        missing = F.col("rest") - F.coalesce("filled", F.lit(0))
        off = F.abs(F.col("words") - missing)
        best = settled(ranked.join(sums, ranked["from_source"].eqNullSafe(sums["sum_source"]), "left")
                       .where((missing > F.col("target") / 100) & (off < missing))
                       .join(times, F.col("from_source").eqNullSafe(times["of_source"])
                             & F.col("doc_id").eqNullSafe(times["of_id"]), "left")
                       .where(F.col("whole") + F.coalesce("times", F.lit(0)) < MAX_COPIES)
                       .groupBy("from_source").agg(F.min(F.struct(off.alias("off"), "rank", "doc_id", "words")).alias("best"))
                       .select(F.col("from_source").alias("in_source"), F.col("best.doc_id").alias("in_id"),
                               F.col("best.words").alias("in_words")))
        if not best.head(1):
            return chosen
        chosen = chosen.unionByName(best)


def take_mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 7) -> DataFrame:
    """The mix itself: each document as often as it was taken, with all its columns.

    Rows that share source and id are taken alike.
    """
    taken = (mix_sources(docs, weights, seed).where("copies > 0")
             .groupBy(F.col("source").alias("taken_source"), F.col("doc_id").alias("taken_id"))
             .agg(F.max("copies").alias("times")))
    columns = [docs[name] for name in docs.columns]
    number = "_" * (1 + max(map(len, docs.columns)))  # a name that no column has
    return (docs.join(taken, docs["source"].eqNullSafe(taken["taken_source"])
                      & docs["doc_id"].eqNullSafe(taken["taken_id"]))
            .select(*columns, F.explode(F.sequence(F.lit(1), taken["times"])).alias(number))
            .drop(number))
