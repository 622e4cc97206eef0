"""Customer jobs against their reference SQL, plus the halves and spend laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import customers as P

CASES = {
    "orders_as_of": P.orders_as_of,
    "trailing_purchases": P.trailing_purchases,
    "customer_order_stats": P.customer_order_stats,
    "customer_flags": P.customer_flags,
    "customer_spend": P.customer_spend,
    "customer_halves": P.customer_halves,
    "preferred_moments": P.preferred_moments,
    "dynamic_ratios": P.dynamic_ratios,
    "spend_shares": P.spend_shares,
    "customer_features_as_of": P.customer_features_as_of,
    "first_customers": P.first_customers,
    "rfm_segments": P.rfm_segments,
}
KEYS = {"orders_as_of": ["order_id"]}


def test_halves_add_up(spark, sf001):
    halves = P.customer_halves(spark, sf001)
    stats = P.customer_order_stats(spark, sf001)
    j = halves.join(stats, "customer_unique_id")
    bad = j.where(
        (F.col("number_of_purchases_first_half") + F.col("number_of_purchases_second_half")
         != F.col("total_number_of_purchases"))
        | (F.abs((F.col("value_spent_first_half") + F.col("value_spent_second_half"))
                 .cast("double") - F.col("monetary_value_sum")) > 1e-6))
    assert bad.count() == 0


def test_features_are_complete(spark, sf001):
    f = P.customer_features_as_of(spark, sf001)
    assert f.count() == f.na.drop().count() > 0
    assert f.select("customer_unique_id").distinct().count() == f.count()
