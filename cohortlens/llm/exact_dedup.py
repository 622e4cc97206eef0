"""Exact deduplication by content hash, with the texts' bytes compared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What normalisation deletes: ASCII white space.
_BLANKS = r"[\x20\x09-\x0D]+"


def _hashed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = F.regexp_replace(text, _BLANKS, "")
    return docs.select(
        "doc_id", F.length(text).alias("n_points"), plain.alias("plain"),
        F.unhex(F.md5(plain)).alias("content_hash"), F.sha2(plain, 256).alias("text_sha256"))


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row per document with the group of equal texts that it belongs to.

    Texts are equal when they are the same without ASCII white space; null counts
    as empty.  Rows are grouped by a 128-bit content hash together with the text
    itself, so two texts that only share the hash stay apart.  Copies collapse
    before the shuffle, so one large group is no burden.  Of each group the row
    with the longest original text stays, then the one with the smallest id; a
    null id comes last.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Repeated rows with
    one id and text count in ``group_size`` and share the value of ``kept``.
    """
    rows = _hashed(docs)
    groups = (rows.groupBy("content_hash", "plain")
              .agg(F.min(F.struct((-F.col("n_points")).alias("shorter"),
                                  F.col("doc_id").isNull().alias("no_id"), "doc_id")).alias("best"),
                   F.count("*").alias("group_size"), F.first("text_sha256").alias("text_sha256"))
              .select("content_hash", "text_sha256", "group_size",
                      F.col("best.doc_id").alias("keep_id")))
    return (rows.select("doc_id", "content_hash", "text_sha256")
            .join(groups, ["content_hash", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with all its columns.

    Keeps the documents that ``exact_groups`` marks; of repeated rows with one id
    and text, one stays.
    """
    keepers = (exact_groups(docs).where("kept")
               .select(F.col("doc_id").alias("keeper_id"), F.col("text_sha256").alias("keeper_sha"))
               .distinct())
    sha = F.sha2(F.regexp_replace(F.coalesce(docs["text"], F.lit("")), _BLANKS, ""), 256)
    columns = [F.col(f"row.{name}") for name in docs.columns]
    return (docs.select(F.struct(*[docs[name] for name in docs.columns]).alias("row"), sha.alias("sha"))
            .join(keepers, F.col("row.doc_id").eqNullSafe(F.col("keeper_id"))
                  & (F.col("sha") == F.col("keeper_sha")), "left_semi")
            .groupBy(F.col("row.doc_id").alias("id"), "sha").agg(F.first("row").alias("row"))
            .select(*columns))
