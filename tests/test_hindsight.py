"""Snapshots as known at a date equal those of tables that end at that date."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.customers import customer_features_series
from cohortlens.operators.hindsight import features_as_known
from cohortlens.plans.customers import customer_features_as_of
from cohortlens.plans.orders import order_summary
from cohortlens.plans.snapshots import snapshot_hindsight
from cohortlens.sources.tables import ORDER_TABLES, read_table, table_path


def test_known_snapshots(spark, sf0001, tmp_path):
    first, last = dt.datetime(2017, 12, 1), dt.datetime(2030, 1, 1)
    # The tables as they stood at the first date: no later delivery, no later review.
    base = str(tmp_path / "then")
    for name in ORDER_TABLES:
        rows = read_table(spark, sf0001, name)
        if name == "purchases":
            arrived = F.col("order_delivered_customer_date")
            rows = rows.withColumn("order_delivered_customer_date", F.when(arrived <= F.lit(first), arrived))
        if name == "purchase_reviews":
            rows = rows.where(F.col("review_answer_timestamp") <= F.lit(first))
        rows.write.parquet(table_path(base, name))
    then = customer_features_as_of(spark, base, first).toPandas().set_index("customer_unique_id")
    now = customer_features_as_of(spark, sf0001, first).toPandas().set_index("customer_unique_id")
    got = {r["as_of"]: r for r in snapshot_hindsight(
        spark, sf0001, str(tmp_path / "out"), first, 2, (last - first).days).collect()}
    row = got[first]
    both = now.loc[then.index]
    late = ["days_delivery_mean", "review_score_mean"]
    assert (row["n_hindsight"], row["n_known"]) == (len(now), len(then))
    assert row["n_changed"] == ((both[late] - then[late]).abs() > 1e-9).any(axis=1).sum()
    for column, name in zip(late, ["days_delivery", "review_score"], strict=True):
        assert row[f"{name}_known"] == pytest.approx(then[column].mean())
        assert row[f"{name}_hindsight"] == pytest.approx(both[column].mean())
    assert row["n_known"] < row["n_hindsight"]
    # Long after everything arrived, hindsight adds nothing.
    assert got[last]["n_known"] == got[last]["n_hindsight"] > 0
    assert got[last]["n_changed"] == 0


def test_dates_before_any_order(spark, sf0001, tmp_path):
    rows = snapshot_hindsight(spark, sf0001, str(tmp_path), "2010-01-01", 2).collect()
    assert [r["n_known"] for r in rows] == [0, 0]
    assert all(r["review_score_known"] is None for r in rows)


def test_orders_are_not_shuffled_once_per_date(spark, sf0001):
    """All that happens after an order met its dates stays where its customer is."""
    dates = spark.createDataFrame([(dt.datetime(2018, 1, day),) for day in (1, 2, 3)], "as_of timestamp_ntz")
    summary = order_summary(spark, sf0001)
    reviews = read_table(spark, sf0001, "purchase_reviews")
    for rows in (customer_features_series(summary, dates), features_as_known(summary, reviews, dates)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        after_dates = plan[:plan.index("BroadcastNestedLoopJoin")]
        assert "Exchange" not in after_dates
