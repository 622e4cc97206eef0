"""SimHash near-duplicates, found at the code words of a covering code.

Fingerprints have 64 bits and link when at most three differ.  Then one of the two
halves differs in at most one bit.  Each half is covered by a Hamming code: its 31
low bits lie within one bit of exactly one code word, and the last bit stands as it
is.  A fingerprint lives at the code word nearest to it and visits every code word
within the covering radius plus one; linked fingerprints meet there, and all 64 bits
are compared.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.texts import LOWER, map_rows, settled

MAX_BITS = 3


def _fingerprint(text: bytes, shingle: int) -> int:
    words = text.translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - width + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in
                       zip(starts.tolist(), ends[width - 1:].tolist(), strict=True)], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[part:part + 65536].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    packed = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(packed.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and the 64-bit SimHash of the whole text, as a long.

    Words are runs without ASCII white space, A-Z in lower case.  Each run of
    ``shingle`` words counts with its XXH64 (seed 42), repeats included; fewer words
    count as one run.  A bit is set if it is set in over half the hashes.  Null and
    empty texts have fingerprint zero.
    """
    return map_rows(docs, ["doc_id", "text"],
                    lambda rows: ((doc_id, _fingerprint(text or b"", shingle)) for doc_id, text in rows),
                    {"doc_id": "long", "fingerprint": "long"})


def _code_word(half: Column) -> Column:
    """The Hamming code word within one bit of the 31 low bits; bit 31 stays."""
    syndrome = F.lit(0)
    for k in range(5):
        mask = sum(1 << (position - 1) for position in range(1, 32) if position >> k & 1)
        syndrome = syndrome + (F.bit_count(half.bitwiseAND(F.lit(mask))) % 2) * (1 << k)
    flip = F.when(syndrome == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftleft", F.lit(1).cast("long"), (syndrome - 1).cast("int")))
    return half.bitwiseXOR(flip)


def near_pairs(prints: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in at most three bits."""
    low = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fingerprint", 32)
    halves = prints.select("fingerprint", F.posexplode(F.array(low, high)).alias("side", "half"))
    homes = halves.select("side", _code_word(F.col("half")).alias("anchor"),
                          F.col("fingerprint").alias("a"))
    near = F.array(F.lit(0).cast("long"), *[F.lit(1 << k).cast("long") for k in range(32)])
    visits = halves.select(
        "side", F.explode(F.array_distinct(F.transform(
            near, lambda bit: _code_word(F.col("half").bitwiseXOR(bit))))).alias("anchor"),
        F.col("fingerprint").alias("b"))
    # The planner takes the visits for as small as the fingerprints they are made from, and would
    # broadcast all of them; the merge join keeps them on the workers.
    return (homes.join(visits.hint("merge"), ["side", "anchor"])
            .where("a < b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
            .select("a", "b").distinct())


def near_duplicate_groups(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (16 hex digits) and ``component_id`` of each document.

    The component id is the smallest id reachable over links of at most three
    differing bits, the document's own included.  Equal fingerprints collapse before
    any comparison, so groups of copies cost no pairs.  Null ids take part but name a
    component only if all its ids are null; repeated rows each get their row.
    """
    # Every table here has a row per fingerprint or document.  The merge joins keep them on
    # the workers; broadcast ones would all pass through the driver, several at a time.
    prints = settled(fingerprints(docs, shingle))
    firsts = settled(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_pairs(firsts.select("fingerprint")))
    named = (firsts.join(roots.hint("merge"), firsts["fingerprint"] == roots["node"], "left")
             .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    ids = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = named.join(ids.hint("merge"), "root").select("fingerprint", "component_id")
    return (prints.join(classes.hint("merge"), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, all columns."""
    stay = (near_duplicate_groups(docs, shingle)
            .where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.col("doc_id").alias("stay_id")).distinct())
    return docs.join(stay.hint("merge"), docs["doc_id"].eqNullSafe(stay["stay_id"]), "left_semi")
