"""Customer jobs at an as-of date: summary parts, clustering features, RFM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import expressions as X
from cohortlens.operators import customers as C
from cohortlens.operators.cohorts import cohort_retention as retention
from cohortlens.operators.orders import CATEGORY_COLUMNS, PAYMENT_COLUMNS
from cohortlens.operators.relational import preview
from cohortlens.plans.orders import order_summary

DEFAULT_AS_OF = C.DEFAULT_AS_OF


def visible_summary(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The order summary of the orders visible at ``as_of``."""
    return order_summary(spark, base_dir, visible_until=C.visibility_cutoff(as_of))


def customer_summary(spark: SparkSession, base_dir: str,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """All 73 customer columns at ``as_of``."""
    return C.customer_summary(C.orders_as_of(visible_summary(spark, base_dir, as_of), as_of))


def orders_as_of(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Order summary rows visible at ``as_of`` with the dated columns."""
    return C.orders_as_of(visible_summary(spark, base_dir, as_of), as_of).select(
        "order_id", "customer_unique_id", "purchase_time", "order_cost", "date",
        "elapsed_days", "day_moment", "week_moment", "delay_purchase_delivery")


def trailing_purchases(spark: SparkSession, base_dir: str,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Orders in the trailing 365, 90 and 30 days and days since the latest."""
    return C.trailing_purchases(order_summary(spark, base_dir), as_of)


def customer_order_stats(spark: SparkSession, base_dir: str,
                         as_of=DEFAULT_AS_OF) -> DataFrame:
    """Spend, order count, items, review and delivery statistics per customer."""
    return customer_summary(spark, base_dir, as_of).select(
        C.KEY, "monetary_value_sum", "monetary_value_mean_per_order",
        "total_number_of_purchases", "max_number_of_items_ordered",
        "min_number_of_items_ordered", "mean_number_of_items_per_order",
        "review_score_mean", "review_score_min", "review_score_max",
        "days_delivery_min", "days_delivery_max", "days_delivery_mean")


def customer_lifetime_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last purchase, orders, spend and mean review of each customer
    over all their orders, whatever the date or status."""
    return (order_summary(spark, base_dir).where(F.col(C.KEY).isNotNull()).groupBy(C.KEY)
            .agg(F.min("purchase_time").alias("first_purchase_time"),
                 F.max("purchase_time").alias("last_purchase_time"),
                 F.count(F.lit(1)).alias("total_number_of_purchases"),
                 F.coalesce(X.sum_money(F.col("order_cost")).cast("double"), F.lit(0.0))
                 .alias("monetary_value_sum"),
                 F.avg("review_score").alias("review_score_mean")))


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers won in each month, how many come back in later months and
    what they spend."""
    return retention(order_summary(spark, base_dir))


def customer_flags(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ever underpaid, ever undelivered, ever paid in installments."""
    return customer_summary(spark, base_dir, as_of).select(
        C.KEY, "paid_less_than_due", "has_had_a_non_delivered_order",
        "has_contracted_payment_installments")


def customer_spend(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Spend per category, freight and payment type per customer."""
    return customer_summary(spark, base_dir, as_of).select(
        C.KEY, *CATEGORY_COLUMNS, "freight_value", *PAYMENT_COLUMNS)


def customer_halves(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency, first purchase age, and orders and spend per history half."""
    return customer_summary(spark, base_dir, as_of).select(
        C.KEY, "days_last_purchase", "days_first_purchase", "days_middle",
        "number_of_purchases_first_half", "number_of_purchases_second_half",
        "value_spent_first_half", "value_spent_second_half")


def preferred_moments(spark: SparkSession, base_dir: str,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Most frequent week and day moment of purchase (null on ties)."""
    return customer_summary(spark, base_dir, as_of).select(
        C.KEY, "preferred_week_moment_to_purchase", "preferred_day_moment_to_purchase")


def dynamic_ratios(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                   threshold: int = 90) -> DataFrame:
    """Second-half over first-half spend and order count."""
    summary = C.customer_summary(C.orders_as_of(visible_summary(spark, base_dir, as_of), as_of),
                                 threshold_old_clients=threshold)
    return summary.select(C.KEY, "value_ratio_p2_p1", "n_purchases_ratio_p2_p1")


def spend_shares(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Capped spend shares per category, freight and payment type."""
    return customer_summary(spark, base_dir, as_of).select(
        C.KEY, *C.RATIO_COLUMNS, "new_ratio_value_other")


def customer_features_as_of(spark: SparkSession, base_dir: str,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 13 clustering features per customer at ``as_of``, complete rows only."""
    return C.customer_features_as_of(visible_summary(spark, base_dir, as_of), as_of)


def first_customers(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                    n: int = 5) -> DataFrame:
    """The first ``n`` customers of the feature table in key order."""
    return preview(customer_features_as_of(spark, base_dir, as_of), C.KEY, n)


def rfm_segments(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Quintile recency, frequency and monetary scores and segment names."""
    return C.rfm_segments(customer_summary(spark, base_dir, as_of))
