"""The text operators applied to a folder of Parquet tables.

Each job takes ``(spark, base_dir)`` and reads whole tables: ``documents`` (doc_id,
text, lang, source), ``labels`` (doc_id, quality), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.centroid_clustering import cluster_vectors
from cohortlens.llm.credentials import KINDS, STRONG, find_secrets
from cohortlens.llm.decontamination import find_contamination
from cohortlens.llm.exact_dedup import exact_groups
from cohortlens.llm.html_extraction import extract_text
from cohortlens.llm.language_model import fit_trie, score_language
from cohortlens.llm.mixing import mix_sources
from cohortlens.llm.personal_data import PATTERNS, find_personal_data
from cohortlens.llm.quality import fit_quality, score_quality
from cohortlens.llm.simhash import near_duplicate_groups
from cohortlens.llm.substring_dedup import remove_repeated_passages
from cohortlens.llm.suffix_dedup import remove_repeated_bytes
from cohortlens.llm.texts import read_table
from cohortlens.llm.whitening import whiten_vectors


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    return score_quality(docs, fit_quality(docs, read_table(spark, base_dir, "labels")))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, base_dir, "pages"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages of ten words found in each document."""
    return find_contamination(read_table(spark, base_dir, "documents"),
                              read_table(spark, base_dir, "benchmark"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of equal texts of every document, and which one stays."""
    return exact_groups(read_table(spark, base_dir, "documents"))


def language_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of every document under a PPM model and a model of single words."""
    docs = read_table(spark, base_dir, "documents")
    return score_language(docs, fit_trie(docs))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words that came before."""
    return remove_repeated_passages(read_table(spark, base_dir, "documents"))


def repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that came before."""
    return remove_repeated_bytes(read_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return (mix_sources(read_table(spark, base_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in PATTERNS]
    terms = F.transform("terms", lambda t: F.struct(F.lit("term").alias("kind"), t["start"].alias("start"),
                                                    t["end"].alias("end")))
    base = _listed(F.col("found"))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"),
                        F.concat_ws(",", F.nullif(base, F.lit("")), F.nullif(_listed(terms), F.lit(""))).alias("spans"))


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every embedding of 64 entries, and its distance from the centroid."""
    return cluster_vectors(read_table(spark, base_dir, "embeddings"))


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = find_secrets(read_table(spark, base_dir, "documents"))

    def listed(spans: Column) -> Column:
        kinds = F.array(*[F.lit(kind) for kind in KINDS])
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(
            ":", kinds[span["rank"]], span["start"].cast("string"), span["end"].cast("string"))), ",")

    ranks = F.transform("found", lambda span: span["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, rank))).cast("long").alias(f"n_{kind}")
              for rank, kind in enumerate(STRONG)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("found")), 256).alias("base_sha256"),
                        listed(F.sort_array(F.concat("found", "linked"))).alias("spans"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the first 16 principal components, scaled to unit variance."""
    rows = whiten_vectors(read_table(spark, base_dir, "embeddings"))
    return rows.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
