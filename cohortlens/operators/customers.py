"""Customer-level operators: point-in-time summary, clustering features, RFM.

Visibility: an order is visible at as-of date D when it was purchased at least
one whole day before D (``purchase_time <= D - 24h``).  Only the purchase time
decides; deliveries and reviews recorded after D still count, as in the study
these features come from (this leaks later information into past snapshots,
and is kept so features match).

Aggregation runs in two stages so that one customer holding a large share of
all orders does not land whole in one task:

1. group by (customer, elapsed_days): partial aggregation on the map side
   collapses a hot customer to at most one row per elapsed day per task;
2. a window over the customer (max elapsed day, for the history midpoint) and
   the final per-customer aggregate, which share one exchange and see at most
   one row per distinct purchase day per customer.

Extra grouping keys (such as ``as_of`` for a snapshot series) are carried
through both stages, so one implementation serves one date and many.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import expressions as X
from cohortlens.functions import taxonomy
from cohortlens.operators.orders import MONEY, SPEND_COLUMNS

KEY = "customer_unique_id"
DEFAULT_AS_OF = "2017-06-01 00:00:00"

# The 13 clustering features, in vector order.
FEATURES = [
    "monetary_value_sum", "days_delivery_mean", "total_number_of_purchases",
    "value_ratio_p2_p1", "days_last_purchase", "review_score_mean",
    "ratio_value_home", "ratio_value_electronics_and_multimedia",
    "ratio_value_health_and_beauty", "new_ratio_value_other",
    "ratio_freight_value", "ratio_payment_value_credit_card",
    "ratio_payment_value_boleto",
]

RATIO_COLUMNS = [f"ratio_{c}" for c in SPEND_COLUMNS]
# Shares that are not capped at 1.
UNCAPPED_RATIOS = ["ratio_value_home"]
# Category shares summed into new_ratio_value_other.
MINOR_CATEGORY_RATIOS = [
    f"ratio_value_{c}" for c in taxonomy.LARGE_CATEGORIES
    if c not in ("home", "electronics_and_multimedia", "health_and_beauty")]

SUMMARY_COLUMNS = [
    "monetary_value_sum", "monetary_value_mean_per_order",
    "total_number_of_purchases", "max_number_of_items_ordered",
    "min_number_of_items_ordered", "mean_number_of_items_per_order",
    "review_score_mean", "review_score_min", "review_score_max",
    "paid_less_than_due", "has_had_a_non_delivered_order",
    "has_contracted_payment_installments", "days_delivery_min",
    "days_delivery_max", "days_delivery_mean",
    "preferred_week_moment_to_purchase", "preferred_day_moment_to_purchase",
    *SPEND_COLUMNS,
    "days_last_purchase", "days_first_purchase", "days_middle",
    "number_of_purchases_first_half", "number_of_purchases_second_half",
    "value_spent_first_half", "value_spent_second_half",
    "value_ratio_p2_p1", "n_purchases_ratio_p2_p1",
    *RATIO_COLUMNS, "new_ratio_value_other",
]


def visibility_cutoff(as_of) -> _dt.datetime:
    """Latest purchase time visible at ``as_of``: one whole day before it."""
    return X.to_datetime(as_of) - _dt.timedelta(days=1)


def add_dated_columns(orders: DataFrame, date: Column) -> DataFrame:
    """Columns relative to an as-of date: date, elapsed_days, day_moment,
    week_moment and delay_purchase_delivery."""
    pt = F.col("purchase_time")
    return orders.withColumns({
        "date": date,
        "elapsed_days": X.whole_days(pt, date),
        "day_moment": X.day_moment(F.hour(pt)),
        "week_moment": X.week_moment(F.weekday(pt)),
        "delay_purchase_delivery": X.whole_days(pt, F.col("delivery_time")),
    })


def orders_as_of(summary: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Order summary rows visible at ``as_of`` with the dated columns added.

    The visibility predicate compares the bare purchase_time column with a
    literal, so it reaches the Parquet scan of a stored summary."""
    cutoff = visibility_cutoff(as_of)
    visible = summary.where(F.col("purchase_time") <= X.as_timestamp(cutoff))
    return add_dated_columns(visible, X.as_timestamp(as_of))


def date_series(spark, start=DEFAULT_AS_OF, periods: int = 10,
                step_days: int = 10) -> DataFrame:
    """A small table of as-of dates: start + k * step for k = 0..periods-1."""
    start_dt = X.to_datetime(start)
    rows = [(start_dt + _dt.timedelta(days=step_days * k),) for k in range(periods)]
    return spark.createDataFrame(rows, "as_of timestamp_ntz")


def orders_as_of_series(summary: DataFrame, dates: DataFrame) -> DataFrame:
    """Orders visible at each date of ``dates`` (column ``as_of``), one row
    per (as_of, order), with the dated columns.

    The date table is bounded by the number of requested dates, so it is
    broadcast; each order is matched to the dates it is visible at by a range
    predicate, without any shuffle of the orders.
    """
    d = F.broadcast(dates.select("as_of").distinct())
    joined = summary.join(
        d, F.col("purchase_time") <= F.col("as_of") - F.expr("INTERVAL 1 DAY"),
        "inner")
    return add_dated_columns(joined, F.col("as_of"))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _partials() -> list[Column]:
    """Stage-1 aggregates over the orders of one (customer, elapsed day)."""
    aggs = [
        F.count(F.lit(1)).alias("_n"),
        F.sum(_cents(F.col("order_cost"))).alias("_cost"),
        F.max("n_items").alias("_items_max"),
        F.min("n_items").alias("_items_min"),
        F.sum("n_items").alias("_items_sum"),
        F.count("n_items").alias("_items_cnt"),
        F.sum("review_score").alias("_rev_sum"),
        F.count("review_score").alias("_rev_cnt"),
        F.min("review_score").alias("_rev_min"),
        F.max("review_score").alias("_rev_max"),
        F.bool_or(F.col("order_cost_minus_payment") > 0).alias("_underpaid"),
        F.bool_or(F.col("binary_order_status") == "not_delivered").alias("_undelivered"),
        F.max("payment_installments").alias("_inst_max"),
        F.min("delay_purchase_delivery").alias("_del_min"),
        F.max("delay_purchase_delivery").alias("_del_max"),
        F.sum("delay_purchase_delivery").alias("_del_sum"),
        F.count("delay_purchase_delivery").alias("_del_cnt"),
    ]
    for i, m in enumerate(X.WEEK_MOMENTS):
        aggs.append(_count_if(F.col("week_moment") == m).alias(f"_wm{i}"))
    for i, m in enumerate(X.DAY_MOMENTS):
        aggs.append(_count_if(F.col("day_moment") == m).alias(f"_dm{i}"))
    for c in SPEND_COLUMNS:
        aggs.append(F.sum(_cents(F.col(c))).alias(f"_s_{c}"))
    return aggs


def _cents(money: Column) -> Column:
    """Exact decimal(18,2) money as whole cents in a long.  Long sums keep
    the aggregation buffers small (decimal sums carry overflow state), which
    keeps the wide customer aggregate inside generated code."""
    return (money * 100).cast("long")


def _from_cents(cents: Column) -> Column:
    return F.coalesce((cents.cast("decimal(20,0)") / 100), F.lit(0)).cast(MONEY)


def _preferred(counts: list[Column], labels: list[str], n_orders: Column) -> Column:
    """The label with the strictly largest count; null on a tie for first
    place and for customers with one order."""
    top = F.greatest(*counts)
    n_top = X.sum_columns([F.when(c == top, 1).otherwise(0) for c in counts])
    pick = F.lit(None).cast("string")
    for c, label in reversed(list(zip(counts, labels))):
        pick = F.when(c == top, F.lit(label)).otherwise(pick)
    return F.when((n_orders > 1) & (n_top == 1), pick)


def customer_summary(dated_orders: DataFrame, keys: Sequence[str] = (),
                     threshold_old_clients: int = 90) -> DataFrame:
    """Per customer (and per extra ``keys``): the 73 behavioural columns.

    ``dated_orders`` are order summary rows with the dated columns of
    ``add_dated_columns`` (see ``orders_as_of``).  Columns and their order are
    ``[*keys, customer_unique_id, *SUMMARY_COLUMNS]``.
    """
    keys = list(keys)
    group = keys + [KEY]
    stage1 = dated_orders.groupBy(*group, "elapsed_days").agg(*_partials())

    w = Window.partitionBy(*group)
    stage1 = stage1.withColumn("_middle",
                               F.max("elapsed_days").over(w).cast("double") / 2)
    first_half = F.col("elapsed_days") >= F.col("_middle")
    second_half = F.col("elapsed_days") < F.col("_middle")

    n = F.sum("_n")
    cost = _from_cents(F.sum("_cost")).cast("double")
    aggs = [
        cost.alias("monetary_value_sum"),
        (cost / n).alias("monetary_value_mean_per_order"),
        n.alias("total_number_of_purchases"),
        F.max("_items_max").cast("int").alias("max_number_of_items_ordered"),
        F.min("_items_min").cast("int").alias("min_number_of_items_ordered"),
        (F.sum("_items_sum").cast("double") / F.sum("_items_cnt"))
        .alias("mean_number_of_items_per_order"),
        (F.sum("_rev_sum") / F.sum("_rev_cnt")).alias("review_score_mean"),
        F.min("_rev_min").cast("double").alias("review_score_min"),
        F.max("_rev_max").cast("double").alias("review_score_max"),
        F.coalesce(F.bool_or("_underpaid"), F.lit(False)).alias("paid_less_than_due"),
        F.coalesce(F.bool_or("_undelivered"), F.lit(False))
        .alias("has_had_a_non_delivered_order"),
        F.coalesce(F.max("_inst_max") > 1, F.lit(False))
        .alias("has_contracted_payment_installments"),
        F.min("_del_min").cast("int").alias("days_delivery_min"),
        F.max("_del_max").cast("int").alias("days_delivery_max"),
        (F.sum("_del_sum").cast("double") / F.sum("_del_cnt")).alias("days_delivery_mean"),
        *[F.sum(f"_wm{i}").alias(f"_wm{i}") for i in range(len(X.WEEK_MOMENTS))],
        *[F.sum(f"_dm{i}").alias(f"_dm{i}") for i in range(len(X.DAY_MOMENTS))],
        *[_from_cents(F.sum(f"_s_{c}")).alias(c) for c in SPEND_COLUMNS],
        F.min("elapsed_days").cast("int").alias("days_last_purchase"),
        F.max("elapsed_days").cast("int").alias("days_first_purchase"),
        F.first("_middle").alias("days_middle"),
        F.coalesce(F.sum(F.when(first_half, F.col("_n"))), F.lit(0))
        .cast("bigint").alias("number_of_purchases_first_half"),
        F.coalesce(F.sum(F.when(second_half, F.col("_n"))), F.lit(0))
        .cast("bigint").alias("number_of_purchases_second_half"),
        _from_cents(F.sum(F.when(first_half, F.col("_cost")))).alias("value_spent_first_half"),
        _from_cents(F.sum(F.when(second_half, F.col("_cost")))).alias("value_spent_second_half"),
    ]
    per_customer = stage1.groupBy(*group).agg(*aggs)
    return _post_process(per_customer, keys, threshold_old_clients)


def _post_process(df: DataFrame, keys: list[str], threshold: int) -> DataFrame:
    n = F.col("total_number_of_purchases")
    week = _preferred([F.col(f"_wm{i}") for i in range(len(X.WEEK_MOMENTS))],
                      X.WEEK_MOMENTS, n)
    day = _preferred([F.col(f"_dm{i}") for i in range(len(X.DAY_MOMENTS))],
                     X.DAY_MOMENTS, n)
    old = F.col("days_first_purchase") > F.lit(threshold)
    value_ratio = F.when(old, X.round_half_even(
        X.ratio(F.col("value_spent_second_half"), F.col("value_spent_first_half")), 2)
    ).otherwise(F.lit(1.0))
    count_ratio = F.when(old, X.round_half_even(
        X.ratio(F.col("number_of_purchases_second_half"),
                F.col("number_of_purchases_first_half")), 2)
    ).otherwise(F.lit(1.0))
    total = F.col("monetary_value_sum")
    shares = {}
    for c in SPEND_COLUMNS:
        raw = X.ratio(F.col(c), total)
        name = f"ratio_{c}"
        shares[name] = raw if name in UNCAPPED_RATIOS else X.cap_at(raw, 1.0)
    other = X.sum_columns([shares[c] for c in MINOR_CATEGORY_RATIOS])
    derived = {
        "preferred_week_moment_to_purchase": week,
        "preferred_day_moment_to_purchase": day,
        "value_ratio_p2_p1": X.cap_at(value_ratio, 10.0),
        "n_purchases_ratio_p2_p1": count_ratio,
        **shares,
        "new_ratio_value_other": other,
    }
    out = [*keys, KEY]
    cols = []
    for c in SUMMARY_COLUMNS:
        cols.append(derived[c].alias(c) if c in derived else F.col(c))
    return df.select(*[F.col(k) for k in out], *cols)


def clustering_features(summary: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The 13 clustering features as doubles; customers with a null in any of
    them (no scored review, no delivery time, zero spend) are dropped."""
    keys = list(keys)
    return (summary.select(*keys, KEY, *[F.col(c).cast("double").alias(c)
                                         for c in FEATURES])
            .na.drop(subset=FEATURES))


def customer_features_as_of(order_summary: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each customer's 13 clustering features at ``as_of``, complete rows only."""
    return clustering_features(customer_summary(orders_as_of(order_summary, as_of)))


def customer_features_series(order_summary: DataFrame, dates: DataFrame) -> DataFrame:
    """Clustering features at every date of ``dates``: one row per
    (as_of, customer); each date is computed independently.

    Orders are gathered by customer before they are matched to the dates, so
    each is shuffled once and not once per date."""
    dated = orders_as_of_series(order_summary.repartition(F.col(KEY)), dates)
    return clustering_features(customer_summary(dated, keys=["as_of"]), keys=["as_of"])


def trailing_purchases(order_summary: DataFrame, as_of=DEFAULT_AS_OF,
                       windows: Sequence[int] = (365, 90, 30)) -> DataFrame:
    """Per customer: orders with age <= each window (in days) and the smallest
    age.  No visibility cut: orders after ``as_of`` have negative age and
    count in every window."""
    age = X.whole_days(F.col("purchase_time"), X.as_timestamp(as_of))
    aged = order_summary.select(KEY, age.alias("age_days"))
    aggs = [F.count(F.when(F.col("age_days") <= w, 1)).alias(f"n_orders_{w}d")
            for w in windows]
    return aged.groupBy(KEY).agg(*aggs, F.min("age_days").cast("int").alias("min_age_days"))


RFM_SEGMENT_RULES = [
    ("champions", "r_score >= 4 AND f_score >= 4 AND m_score >= 4"),
    ("new", "r_score >= 4 AND f_score <= 2"),
    ("at_risk", "r_score <= 2 AND f_score >= 3"),
    ("lost", "r_score <= 2 AND f_score <= 2"),
]


def rfm_segments(summary: DataFrame, probabilities=(0.2, 0.4, 0.6, 0.8)) -> DataFrame:
    """Quintile RFM scores and a segment name per customer.

    Cut points are exact, linearly interpolated percentiles over all customers,
    found by rank over a distributed sort; only the 12 cut values reach the
    driver.
    A score is 1 + the number of cut points strictly below the value, and the
    recency score is reversed so recent buyers score high; equal values get
    equal scores.
    """
    base = summary.select(
        KEY, F.col("days_last_purchase").cast("int").alias("recency"),
        F.col("total_number_of_purchases").cast("bigint").alias("frequency"),
        F.col("monetary_value_sum").cast("double").alias("monetary"))
    from cohortlens.operators.profiling import exact_percentiles
    probs = list(probabilities)
    # Rank-based exact percentiles of the three columns in one sort: no
    # single task holds all customers.
    long = base.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("_c"), F.col(c).cast("double").alias("_x"))
        for c in ("recency", "frequency", "monetary")])).alias("_r")).select("_r.*")
    row = {r["_c"]: r["_q"] for r in exact_percentiles(long, ["_c"], "_x", probs).collect()}

    def below(col: str) -> Column:
        cuts = row.get(col) or []
        return X.sum_columns([F.when(F.col(col) > F.lit(float(v)), 1).otherwise(0)
                              for v in cuts]) if cuts else F.lit(0)

    n_cuts = len(probs)
    scored = base.select(
        "*", (n_cuts + 1 - below("recency")).cast("int").alias("r_score"),
        (1 + below("frequency")).cast("int").alias("f_score"),
        (1 + below("monetary")).cast("int").alias("m_score"))
    seg = F.lit("regular")
    for name, rule in reversed(RFM_SEGMENT_RULES):
        seg = F.when(F.expr(rule), F.lit(name)).otherwise(seg)
    return scored.select(
        KEY, "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
        F.concat_ws("", "r_score", "f_score", "m_score").alias("rfm_code"),
        seg.alias("segment"))
