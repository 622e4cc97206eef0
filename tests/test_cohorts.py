"""Cohort retention of a few made-up orders, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cohortlens.operators.cohorts import cohort_retention
from cohortlens.plans import customers, orders

SCHEMA = "customer_unique_id string, purchase_time timestamp_ntz, order_cost decimal(18,2)"


def test_months_without_orders_are_rows_too(spark):
    day = dt.datetime
    rows = [("ann", day(2019, 12, 31, 23, 59), Decimal("1.10")), ("ann", day(2020, 1, 1), Decimal("2.20")),
            ("ann", day(2020, 3, 5), None), ("bob", day(2019, 12, 1), Decimal("5.00")), ("bob", day(2019, 12, 2), Decimal("5.00")),
            ("cid", day(2020, 2, 29), Decimal("0.00")), (None, day(2021, 1, 1), Decimal("9.00")), ("dee", None, Decimal("9.00"))]
    found = cohort_retention(spark.createDataFrame(rows, SCHEMA)).orderBy("cohort_month", "months_since").collect()
    december, february = dt.date(2019, 12, 1), dt.date(2020, 2, 1)
    assert [tuple(row) for row in found] == [
        (december, 0, 2, 2, 3, Decimal("11.10"), 1.0), (december, 1, 2, 1, 1, Decimal("2.20"), 0.5),
        (december, 2, 2, 0, 0, Decimal("0.00"), 0.0), (december, 3, 2, 1, 1, Decimal("0.00"), 0.5),
        (february, 0, 1, 1, 1, Decimal("0.00"), 1.0), (february, 1, 1, 0, 0, Decimal("0.00"), 0.0)]
    assert cohort_retention(spark.createDataFrame([], SCHEMA)).collect() == []


def test_totals_are_those_of_the_orders(spark, odd_dir):
    known = orders.order_summary(spark, odd_dir).where("customer_unique_id is not null")
    cells = customers.cohort_retention(spark, odd_dir).cache()
    assert cells.agg(F.sum("n_orders"), F.sum("spend")).first() == known.agg(F.count("*"), F.sum("order_cost")).first()
    assert cells.where("months_since = 0").agg(F.sum("cohort_size")).first()[0] == \
        customers.customer_lifetime_summary(spark, odd_dir).count()
    assert cells.where("months_since = 0 and retention <> 1").count() == 0
