"""Connected components of a large graph, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.texts import settled


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as ``node, root``.

    ``links`` has columns ``a`` and ``b`` of one sortable type.  Alternates two steps
    until nothing changes: every node ties its larger neighbours to its smallest
    one, then its smaller neighbours and itself.  The number of links never grows
    and the rounds grow with the logarithm of the longest path.  Each round is kept
    in the checkpoint folder, so a lost executor costs one round at most.  The joins are
    merge joins, which send no part of the graph through the driver.
    """
    links = settled(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                 F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = (both.where("b > a").join(least.hint("merge"), "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        links = settled(links.join(least.hint("merge"), "a")
                        .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                  F.struct(F.col("b").alias("a"),
                                                           F.col("low").alias("b")))).alias("link"))
                        .select("link.a", "link.b").where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now
