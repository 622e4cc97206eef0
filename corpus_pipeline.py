"""Corpus preparation: the documents table cleaned, deduplicated and mixed.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, base_dir)`` and
returns the documents it keeps; ``run`` applies them to the documents table and writes
each step's result as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.decontamination import drop_contaminated
from cohortlens.llm.exact_dedup import drop_exact_copies
from cohortlens.llm.mixing import take_mix
from cohortlens.llm.quality import drop_low_quality, fit_quality
from cohortlens.llm.simhash import drop_near_duplicates
from cohortlens.llm.texts import read_table, settled


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(docs, fit_quality(docs, read_table(spark, base_dir, "labels")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle=3)


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take documents, some several times, so that sources meet their target weights."""
    return take_mix(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", keep_one_copy),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", keep_clean_of_benchmark),
    ("mixing sources to target weights", mix_to_weights),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training mix made from the documents table in ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = settled(stage(spark, docs, base_dir))
    return docs
