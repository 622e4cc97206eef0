"""Validation job for the raw order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import validation as V
from cohortlens.session import path_join, scratch_path
from cohortlens.sources import tables as src


def order_data_validation(spark: SparkSession, base_dir: str,
                          output_path: str | None = None) -> DataFrame:
    """Check every raw row of the seven marketplace tables, write the clean
    rows to ``<output>/clean/<table>`` and the offending rows to
    ``<output>/quarantine/source=<table>``, and return (table_name, rule, n_rows).
    A rerun to the same output replaces both.

    Flagged rows are written once per table and read back, so counts, clean
    and quarantine outputs all come from the same flags.
    """
    out = output_path or scratch_path(spark, "order_validation")
    tables = src.read_tables(spark, base_dir, src.MARKETPLACE_TABLES)
    counts = None
    for name, df in tables.items():
        flagged_path = path_join(out, "_flagged", name)
        V.flag_rows(name, df, tables).write.mode("overwrite").parquet(flagged_path)
        flagged = spark.read.parquet(flagged_path)
        V.clean_rows(flagged).write.mode("overwrite").parquet(path_join(out, "clean", name))
        V.quarantined_rows(name, flagged).write.mode("overwrite").parquet(
            path_join(out, "quarantine", f"source={name}"))
        one = V.rule_counts(name, flagged)
        counts = one if counts is None else counts.unionByName(one)
    return counts
