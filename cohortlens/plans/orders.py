"""Order jobs: reconciliation, pivots, time features and the order summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import expressions as X
from cohortlens.operators import orders as O
from cohortlens.session import scratch_path
from cohortlens.sources import tables as src
from cohortlens.sources.order_summary import (SavedSummary, load_saved_summary, read_order_summary,
                                              write_order_summary)


def load(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The six raw tables an order summary needs, with declared schemas."""
    return src.read_tables(spark, base_dir, src.ORDER_TABLES)


def order_summary(spark: SparkSession, base_dir: str, visible_until=None) -> DataFrame:
    """The order summary, computed lazily from the raw tables in ``base_dir``
    or read from the ``SavedSummary`` that is passed instead.

    ``visible_until`` keeps the orders purchased until then; raw purchases are
    cut at their scan, so later orders are never summarised."""
    if isinstance(base_dir, SavedSummary):
        saved = load_saved_summary(spark, base_dir)
        return saved if visible_until is None else saved.where(
            F.col("purchase_time") <= X.as_timestamp(visible_until))
    return O.order_summary(load(spark, base_dir), visible_until=visible_until)


def order_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's item price plus freight against its payments."""
    t = src.read_tables(spark, base_dir, ("purchases", "purchase_items",
                                          "purchase_payments"))
    return O.order_reconciliation(t["purchases"], t["purchase_items"],
                                  t["purchase_payments"])


def order_payment_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount paid per order by each payment type, zero-filled."""
    t = src.read_tables(spark, base_dir, ("purchases", "purchase_payments"))
    return O.order_payment_pivot(t["purchases"], t["purchase_payments"])


def order_category_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item price per order by large category, plus total freight."""
    t = src.read_tables(spark, base_dir, ("purchases", "purchase_items", "products"))
    return O.order_category_pivot(t["purchases"], t["purchase_items"], t["products"])


def order_time_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour, weekday, moments, delivery days and delivered flag per order."""
    return O.order_time_features(src.read_table(spark, base_dir, "purchases"))


def category_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's raw category mapped to its large and main category."""
    return O.category_groups(src.read_table(spark, base_dir, "products"))


def order_summary_build(spark: SparkSession, base_dir: str,
                        output_path: str | None = None) -> DataFrame:
    """Build the order summary, write it as Parquet and return the stored table.

    The write is checked: the job fails if the stored table repeats an
    order_id.  Without ``output_path`` the table goes to a new folder under the
    session's checkpoint folder.
    """
    path = output_path or scratch_path(spark, "order_summary")
    write_order_summary(O.order_summary(load(spark, base_dir)), path)
    return read_order_summary(spark, path)


def order_summary_compact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Short per-order summary with review minimum, mean and maximum."""
    return O.order_summary_compact(load(spark, base_dir))


def order_lines_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order x item x payment x review lines with cost and payment gap."""
    return O.order_lines_wide(load(spark, base_dir))


def customer_lookup(spark: SparkSession, base_dir: str,
                    customer_id: str | None = None) -> DataFrame:
    """All order summary rows of one customer; by default the customer with
    the most distinct orders (ties to the smallest id)."""
    from cohortlens.operators.relational import customer_lookup as lookup
    from cohortlens.operators.relational import most_frequent_key
    summary = order_summary(spark, base_dir)
    if customer_id is None:
        customer_id = most_frequent_key(summary, "customer_unique_id", "order_id")
    return lookup(summary, customer_id).select(
        "order_id", "customer_unique_id", "order_status", "purchase_time", "order_cost")


def orders_with_status_in(spark: SparkSession, base_dir: str,
                          values=("canceled", "unavailable")) -> DataFrame:
    """Order header rows whose status is any of ``values``."""
    from cohortlens.operators.relational import filter_any_of
    return filter_any_of(src.read_table(spark, base_dir, "purchases"),
                         "order_status", list(values))


