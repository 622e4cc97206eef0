"""Order jobs against their reference SQL, plus laws that tie them together."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import orders as O
from cohortlens.plans import orders as P
from tests.oracle import assert_frames_match, duckdb_result

CASES = {
    "order_reconciliation": (P.order_reconciliation, ["order_id"]),
    "order_payment_pivot": (P.order_payment_pivot, ["order_id"]),
    "order_category_pivot": (P.order_category_pivot, ["order_id"]),
    "order_time_features": (P.order_time_features, ["order_id"]),
    "category_groups": (P.category_groups, ["product_id"]),
    "order_summary_build": (P.order_summary_build, ["order_id"]),
    "order_summary_compact": (P.order_summary_compact, ["order_id"]),
    "customer_lookup": (P.customer_lookup, ["order_id"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, keys = CASES[name]
    assert_frames_match(job(spark, sf001).toPandas(), duckdb_result(sf001, name), keys)


@pytest.mark.parametrize("name", ["order_summary_build", "order_reconciliation"])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job, keys = CASES[name]
    assert_frames_match(job(spark, odd_dir).toPandas(), duckdb_result(odd_dir, name), keys)


def test_categories_plus_freight_equal_cost(spark, sf001):
    s = P.order_summary(spark, sf001)
    total = sum((F.col(c) for c in O.CATEGORY_COLUMNS), F.col("freight_value"))
    assert s.where(total != F.col("order_cost")).count() == 0
    pays = sum((F.col(c) for c in O.PAYMENT_COLUMNS), F.lit(0))
    assert s.where(F.col("order_cost") - pays != F.col("order_cost_minus_payment")).count() == 0


def test_one_row_per_order(spark, odd_dir):
    s = P.order_summary(spark, odd_dir)
    assert s.count() == s.select("order_id").distinct().count()


def test_wide_lines_row_count_law(spark, sf001):
    t = P.load(spark, sf001)
    wide = O.order_lines_wide(t)
    per = lambda df, name: df.dropDuplicates().groupBy("order_id").agg(F.count("*").alias(name))
    orders = t["purchases"].select("order_id").distinct()
    counts = (orders.join(per(t["purchase_items"], "ni"), "order_id", "left")
              .join(per(t["purchase_payments"], "np"), "order_id", "left")
              .join(per(t["purchase_reviews"], "nr"), "order_id", "left"))
    expected = counts.select(F.sum(F.greatest(F.coalesce("ni", F.lit(1)), F.lit(1))
                                   * F.greatest(F.coalesce("np", F.lit(1)), F.lit(1))
                                   * F.greatest(F.coalesce("nr", F.lit(1)), F.lit(1)))).first()[0]
    assert wide.count() == expected


def test_status_filter_keeps_repeats(spark, odd_dir):
    from cohortlens.sources.tables import read_table
    df = P.orders_with_status_in(spark, odd_dir)
    raw = read_table(spark, odd_dir, "purchases")
    assert df.count() == raw.where(F.col("order_status").isin("canceled", "unavailable")).count()
    assert P.orders_with_status_in(spark, odd_dir, values=()).count() == 0
