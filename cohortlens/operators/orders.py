"""Order-level operators: reconciliation, pivots and the order summary.

Every child table (items, payments, reviews) is aggregated to one row per order
*before* it is joined to the order headers, so no join fans out and no
aggregate has to undo a fan-out.  Each child table is hash-partitioned on
``order_id`` once; its two aggregation levels ((order, item) then order) and the
final joins all reuse that partitioning, so each table is shuffled a single
time.

Repeated rows: an item or payment key counts once at its smallest value, so
exact copies and corrected copies need no separate de-duplication pass.
Reviews are de-duplicated on the whole row (two different reviews of one
order both count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import expressions as X
from cohortlens.functions import taxonomy

MONEY = "decimal(18,2)"

CATEGORY_COLUMNS = [f"value_{c}" for c in taxonomy.LARGE_CATEGORIES]
PAYMENT_COLUMNS = [f"payment_value_{t}" for t in taxonomy.PAYMENT_TYPES]
SPEND_COLUMNS = CATEGORY_COLUMNS + ["freight_value"] + PAYMENT_COLUMNS

ORDER_SUMMARY_COLUMNS = [
    "order_id", "customer_unique_id", "order_status", "binary_order_status",
    "purchase_time", "delivery_time", "n_items", "order_cost",
    "order_cost_minus_payment", "review_score", "payment_installments",
    "days_between_purchase_and_delivery", "hour_of_purchase",
    "weekday_of_purchase", *SPEND_COLUMNS,
]


def distinct_orders(purchases: DataFrame) -> DataFrame:
    """One header row per order_id (rows sharing an order_id are copies)."""
    return purchases.dropDuplicates(["order_id"])


def _by_order(df: DataFrame) -> DataFrame:
    """Hash-partition a child table on order_id once for all later steps."""
    return df.repartition(F.col("order_id"))


def _item_order_agg(keyed_with_cat: DataFrame) -> DataFrame:
    cat = F.col("category")
    aggs = [F.max("order_item_id").alias("n_items"),
            (F.sum("price") + F.sum("freight_value")).cast(MONEY).alias("total_price")]
    for c in taxonomy.LARGE_CATEGORIES:
        aggs.append(X.sum_money(F.when(cat == c, F.col("price"))).alias(f"value_{c}"))
    aggs.append(X.sum_money(F.col("freight_value")).alias("freight_value"))
    return keyed_with_cat.groupBy("order_id").agg(*aggs)


def order_items_summary(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order with items: n_items, total_price, value_<category> x 17 and
    freight_value.

    The product lookup runs on the raw item rows (Spark broadcasts the product
    side when its measured size is under the broadcast threshold, otherwise it
    shuffles both sides and AQE splits the hot product's partition); the result
    is then partitioned on order_id once for both aggregation levels.
    """
    cats = products.select("product_id", "product_category_name")
    joined = (items.select("order_id", "order_item_id", "product_id", "price",
                           "freight_value")
              .join(cats, "product_id", "left"))
    keyed = (_by_order(joined)
             .groupBy("order_id", "order_item_id")
             .agg(F.min("price").alias("price"),
                  F.coalesce(F.min("freight_value"), F.lit(0)).cast(MONEY)
                  .alias("freight_value"),
                  F.min_by("product_category_name", "product_id")
                  .alias("product_category_name"))
             .withColumn("category",
                         X.summary_category(F.col("product_category_name"))))
    return _item_order_agg(keyed)


def order_payments_summary(payments: DataFrame) -> DataFrame:
    """Per order with payments: total_payment, largest installments and the
    paid amount per payment type (5 columns).  A payment key
    (order_id, payment_sequential) counts once with its smallest value and its
    smallest non-null type; null or unlisted types count as not_defined."""
    keyed = (_by_order(payments)
             .groupBy("order_id", "payment_sequential")
             .agg(F.min("payment_value").alias("payment_value"),
                  F.min("payment_type").alias("payment_type"),
                  F.max("payment_installments").alias("payment_installments"))
             .withColumn("ptype", X.summary_payment_type(F.col("payment_type"))))
    aggs = [X.sum_money(F.col("payment_value")).alias("total_payment"),
            F.max("payment_installments").alias("payment_installments")]
    for t in taxonomy.PAYMENT_TYPES:
        aggs.append(X.sum_money(F.when(F.col("ptype") == t, F.col("payment_value")))
                    .alias(f"payment_value_{t}"))
    return keyed.groupBy("order_id").agg(*aggs)


def order_reviews_summary(reviews: DataFrame) -> DataFrame:
    """Per order with reviews: min, mean and max of the non-null scores over
    the order's distinct review rows."""
    distinct = _by_order(reviews).dropDuplicates()
    return (distinct.groupBy("order_id")
            .agg(F.min("review_score").alias("review_score_min"),
                 F.avg("review_score").alias("review_score_mean"),
                 F.max("review_score").alias("review_score_max")))


def order_reconciliation(purchases: DataFrame, items: DataFrame,
                         payments: DataFrame, tolerance: str = "0.05") -> DataFrame:
    """Per order: item price plus freight against what was paid.

    payment_matches: |total_price - total_payment| <= tolerance, on exact
    decimals (a gap of exactly five cents matches).  payment_mismatch: the
    order has a non-zero price and does not match.  Items and payments of
    unknown orders are ignored.
    """
    orders = distinct_orders(purchases).select("order_id")
    item = _item_totals_only(items)
    pay = (_by_order(payments)
           .groupBy("order_id", "payment_sequential")
           .agg(F.min("payment_value").alias("payment_value"))
           .groupBy("order_id")
           .agg(X.sum_money(F.col("payment_value")).alias("total_payment")))
    out = (orders.join(item, "order_id", "left").join(pay, "order_id", "left")
           .select("order_id",
                   F.coalesce("total_price", F.lit(0)).cast(MONEY).alias("total_price"),
                   F.coalesce("total_payment", F.lit(0)).cast(MONEY).alias("total_payment")))
    return with_match_flags(out, "total_price", "total_payment", tolerance)


def _item_totals_only(items: DataFrame) -> DataFrame:
    keyed = (_by_order(items.select("order_id", "order_item_id", "price",
                                    "freight_value"))
             .groupBy("order_id", "order_item_id")
             .agg(F.min("price").alias("price"),
                  F.coalesce(F.min("freight_value"), F.lit(0)).cast(MONEY)
                  .alias("freight_value")))
    return (keyed.groupBy("order_id")
            .agg((F.sum("price") + F.sum("freight_value")).cast(MONEY)
                 .alias("total_price")))


def with_match_flags(df: DataFrame, price: str, payment: str,
                     tolerance: str = "0.05") -> DataFrame:
    """Add payment_matches and payment_mismatch from two decimal columns."""
    gap = F.abs(F.col(price) - F.col(payment))
    matches = gap <= F.lit(tolerance).cast(MONEY)
    return (df.withColumn("payment_matches", matches)
            .withColumn("payment_mismatch", (F.col(price) != 0) & ~matches))


def order_payment_pivot(purchases: DataFrame, payments: DataFrame) -> DataFrame:
    """Amount paid per order by each of the five payment types, zero-filled,
    one row per distinct order."""
    orders = distinct_orders(purchases).select("order_id")
    pay = order_payments_summary(payments)
    return orders.join(pay, "order_id", "left").select(
        "order_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast(MONEY).alias(c) for c in PAYMENT_COLUMNS])


def order_category_pivot(purchases: DataFrame, items: DataFrame,
                         products: DataFrame) -> DataFrame:
    """Item price per order in each of the 17 large categories plus total
    freight, zero-filled, one row per distinct order."""
    orders = distinct_orders(purchases).select("order_id")
    item = order_items_summary(items, products)
    return orders.join(item, "order_id", "left").select(
        "order_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast(MONEY).alias(c)
          for c in CATEGORY_COLUMNS + ["freight_value"]])


def time_features(purchase_time: Column, delivery_time: Column) -> dict[str, Column]:
    """hour_of_purchase, weekday_of_purchase (Monday = 0) and floored delivery days."""
    return {
        "hour_of_purchase": F.hour(purchase_time).cast("int"),
        "weekday_of_purchase": F.weekday(purchase_time).cast("int"),
        "days_between_purchase_and_delivery": X.whole_days(purchase_time, delivery_time),
    }


def order_time_features(purchases: DataFrame) -> DataFrame:
    """Calendar and delivery features of each distinct order."""
    tf = time_features(F.col("order_purchase_timestamp"),
                       F.col("order_delivered_customer_date"))
    return (distinct_orders(purchases)
            .select("order_id", tf["hour_of_purchase"].alias("hour_of_purchase"),
                    tf["weekday_of_purchase"].alias("weekday_of_purchase"),
                    X.day_moment(F.hour("order_purchase_timestamp")).alias("day_moment"),
                    X.week_moment(F.weekday("order_purchase_timestamp")).alias("week_moment"),
                    tf["days_between_purchase_and_delivery"]
                    .alias("days_between_purchase_and_delivery"),
                    X.binary_status(F.col("order_status")).alias("binary_order_status")))


def order_headers(purchases: DataFrame, buyers: DataFrame,
                  visible_until=None) -> DataFrame:
    """Distinct order headers with the buyer's customer_unique_id.

    ``visible_until`` (optional timestamp) keeps orders purchased at or before
    it; the predicate is applied to the raw scan so Parquet can skip data.
    """
    if visible_until is not None:
        purchases = purchases.where(
            F.col("order_purchase_timestamp") <= X.as_timestamp(visible_until))
    heads = purchases.select("order_id", "customer_id", "order_status",
                             "order_purchase_timestamp",
                             "order_delivered_customer_date")
    people = buyers.select("customer_id", "customer_unique_id")
    return distinct_orders(heads.join(people, "customer_id", "left"))


def order_summary(tables: dict[str, DataFrame], visible_until=None) -> DataFrame:
    """One row per distinct order: customer, status, times, item count, cost,
    payment gap, mean review, installments, calendar features and spend by
    category and payment type (37 columns, see ``ORDER_SUMMARY_COLUMNS``).

    Orders without items or payments keep zeros in the spend columns; money
    is exact to the cent.
    """
    heads = order_headers(tables["purchases"], tables["buyers"], visible_until)
    item = order_items_summary(tables["purchase_items"], tables["products"])
    pay = order_payments_summary(tables["purchase_payments"])
    rev = order_reviews_summary(tables["purchase_reviews"]).select(
        "order_id", F.col("review_score_mean").alias("review_score"))
    joined = (heads.join(item, "order_id", "left")
              .join(pay, "order_id", "left")
              .join(rev, "order_id", "left"))
    pt = F.col("order_purchase_timestamp")
    dt = F.col("order_delivered_customer_date")
    tf = time_features(pt, dt)
    price = F.coalesce(F.col("total_price"), F.lit(0)).cast(MONEY)
    paid = F.coalesce(F.col("total_payment"), F.lit(0)).cast(MONEY)
    return joined.select(
        "order_id", "customer_unique_id", "order_status",
        X.binary_status(F.col("order_status")).alias("binary_order_status"),
        pt.alias("purchase_time"), dt.alias("delivery_time"),
        F.col("n_items").cast("int").alias("n_items"),
        price.alias("order_cost"),
        (price - paid).cast(MONEY).alias("order_cost_minus_payment"),
        F.col("review_score").cast("double").alias("review_score"),
        F.col("payment_installments").cast("int").alias("payment_installments"),
        tf["days_between_purchase_and_delivery"].alias("days_between_purchase_and_delivery"),
        tf["hour_of_purchase"].alias("hour_of_purchase"),
        tf["weekday_of_purchase"].alias("weekday_of_purchase"),
        *[F.coalesce(F.col(c), F.lit(0)).cast(MONEY).alias(c) for c in SPEND_COLUMNS],
    )


def order_summary_compact(tables: dict[str, DataFrame]) -> DataFrame:
    """Short per-order summary with review minimum, mean and maximum."""
    summary = order_summary(tables).select(
        "order_id", "customer_unique_id", "order_status", "purchase_time",
        "order_cost", "order_cost_minus_payment", "n_items",
        "payment_installments")
    rev = order_reviews_summary(tables["purchase_reviews"])
    return summary.join(rev, "order_id", "left").select(
        "order_id", "customer_unique_id", "order_status", "purchase_time",
        "order_cost", "order_cost_minus_payment", "n_items",
        F.col("review_score_min").cast("int").alias("review_score_min"),
        F.col("review_score_mean").cast("double").alias("review_score_mean"),
        F.col("review_score_max").cast("int").alias("review_score_max"),
        "payment_installments")


def order_lines_wide(tables: dict[str, DataFrame]) -> DataFrame:
    """Wide order-line table: order x item row x payment row x review row.

    Exact repeated rows of any input count once.  An order lacking items,
    payments or reviews keeps one row with nulls there.  Each order's cost and
    payment gap (from ``order_reconciliation``) repeat on all of its rows.
    The fan-out stays inside one order, so it is bounded by that order's rows.
    """
    purchases = tables["purchases"].dropDuplicates()
    heads = order_headers(purchases, tables["buyers"].dropDuplicates())
    items = (tables["purchase_items"].dropDuplicates()
             .join(tables["products"].select("product_id", "product_category_name"),
                   "product_id", "left")
             .select("order_id", "order_item_id",
                     F.col("product_category_name").alias("product_category"),
                     F.coalesce(X.large_category(F.col("product_category_name")),
                                F.lit(taxonomy.UNKNOWN_CATEGORY))
                     .alias("large_product_category"),
                     "price", "freight_value"))
    pays = tables["purchase_payments"].dropDuplicates().select(
        "order_id", "payment_sequential", "payment_type", "payment_installments",
        "payment_value")
    revs = tables["purchase_reviews"].dropDuplicates().select("order_id", "review_score")
    recon = order_reconciliation(purchases, tables["purchase_items"],
                                 tables["purchase_payments"]).select(
        "order_id", F.col("total_price").alias("total_order_cost"),
        (F.col("total_price") - F.col("total_payment")).cast(MONEY)
        .alias("cost_minus_payment"))
    wide = (heads.join(recon, "order_id", "left")
            .join(items, "order_id", "left")
            .join(pays, "order_id", "left")
            .join(revs, "order_id", "left"))
    return wide.select(
        "order_id", "customer_unique_id", "order_status",
        X.binary_status(F.col("order_status")).alias("binary_order_status"),
        "order_purchase_timestamp", "order_delivered_customer_date",
        "order_item_id", "product_category", "large_product_category", "price",
        "freight_value", "payment_sequential", "payment_type",
        "payment_installments", "payment_value", "review_score",
        "total_order_cost", "cost_minus_payment")


def category_groups(products: DataFrame) -> DataFrame:
    """Each product's raw category with its large and main category."""
    raw = F.col("product_category_name")
    return products.dropDuplicates(["product_id"]).select(
        "product_id", "product_category_name",
        X.large_category(raw).alias("large_category"),
        X.main_category(raw).alias("main_category"))
