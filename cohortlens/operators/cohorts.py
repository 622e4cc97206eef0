"""Groups of customers and what became of them: by the month they were won in,
and by their segment at a date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import expressions as X
from cohortlens.operators.customers import KEY, RFM_SEGMENT_RULES, customer_summary, orders_as_of_series
from cohortlens.operators.profiling import exact_percentiles

#: The segment of customers that no rule names.
OTHER_SEGMENT = "regular"


def _month_number(day: Column) -> Column:
    """Calendar months since year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def cohort_retention(summary: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: customers who ordered,
    their orders and spend, and the share of the cohort that they are.

    ``summary`` is an order summary; orders without a customer or a purchase
    time are left out.  Months are calendar months, so 31 January and
    1 February are one apart.  Every cohort has a row for each month up to the
    latest purchase of all orders, zeros included.  A customer is reduced to one row per
    month before the first month is looked up, so a buyer with very many
    orders costs no more than one with a few a month.
    """
    months = (summary.where(F.col(KEY).isNotNull() & F.col("purchase_time").isNotNull())
              .groupBy(KEY, F.trunc("purchase_time", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("_orders"), F.sum("order_cost").alias("_cost")))
    cohort = F.min("month").over(Window.partitionBy(KEY))
    since = (_month_number(F.col("month")) - _month_number(F.col("cohort_month"))).cast("int")
    cells = (months.withColumn("cohort_month", cohort)
             .groupBy("cohort_month", since.alias("months_since"))
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("_orders").alias("_orders"),
                  F.sum("_cost").alias("_cost"), F.max("month").alias("_month")))
    # From here on there is one row per pair of months.
    latest = F.max(F.max("_month")).over(Window.partitionBy(F.lit(0)))
    grid = (cells.groupBy("cohort_month")
            .agg(F.max(F.when(F.col("months_since") == 0, F.col("_n"))).alias("cohort_size"), latest.alias("_latest"))
            .select("cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), (
                _month_number(F.col("_latest")) - _month_number(F.col("cohort_month"))).cast("int"))).alias("months_since")))
    zero = F.lit(0)
    return grid.join(cells, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.coalesce("_n", zero).cast("bigint").alias("n_customers"),
        F.coalesce("_orders", zero).cast("bigint").alias("n_orders"),
        F.coalesce("_cost", zero).cast("decimal(18,2)").alias("spend"),
        (F.coalesce("_n", zero) / F.col("cohort_size")).cast("double").alias("retention"))


def rfm_segments_series(summary: DataFrame) -> DataFrame:
    """(as_of, customer_unique_id, segment): the RFM segment of each customer
    at each date of a customer summary with the key ``as_of``.

    Each date has its own quintiles.  They are few numbers a date, so they are
    broadcast to the rows."""
    columns = {"recency": "days_last_purchase", "frequency": "total_number_of_purchases", "monetary": "monetary_value_sum"}
    rows = summary.select("as_of", KEY, *[F.col(c).cast("double").alias(name) for name, c in columns.items()])
    long = rows.unpivot(["as_of", KEY], list(columns), "measure", "value")
    cuts = (exact_percentiles(long, ["as_of", "measure"], "value", [0.2, 0.4, 0.6, 0.8])
            .groupBy("as_of").agg(F.map_from_entries(F.collect_list(F.struct("measure", "_q"))).alias("_cuts")))

    def above(name: str) -> Column:
        return F.size(F.filter(F.col("_cuts")[name], lambda cut: cut < F.col(name)))

    scored = rows.join(F.broadcast(cuts), "as_of").select(
        "as_of", KEY, (5 - above("recency")).alias("r_score"), (1 + above("frequency")).alias("f_score"),
        (1 + above("monetary")).alias("m_score"))
    segment = F.lit(OTHER_SEGMENT)
    for name, rule in reversed(RFM_SEGMENT_RULES):
        segment = F.when(F.expr(rule), F.lit(name)).otherwise(segment)
    return scored.select("as_of", KEY, segment.alias("segment"))


def segment_outcomes(summary: DataFrame, dates: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Per date and RFM segment: its customers, those who ordered again within
    ``horizon_days`` after the date's visible orders end, their orders and spend.

    ``summary`` is an order summary and ``dates`` a small table of ``as_of``.
    Every date has a row for each of the five segments, empty ones included.
    """
    segments = rfm_segments_series(customer_summary(orders_as_of_series(summary, dates), keys=["as_of"]))
    end = F.col("as_of") - F.expr("INTERVAL 1 DAY")
    later = (summary.join(F.broadcast(dates), (F.col("purchase_time") > end)
                          & (F.col("purchase_time") <= end + F.make_dt_interval(F.lit(horizon_days))))
             .groupBy("as_of", KEY).agg(F.count(F.lit(1)).alias("_orders"), F.sum("order_cost").alias("_cost")))
    found = (segments.join(later, ["as_of", KEY], "left").groupBy("as_of", "segment")
             .agg(F.count(F.lit(1)).alias("_n"), F.count("_orders").alias("_back"), F.sum("_orders").alias("_orders"),
                  F.sum("_cost").alias("_cost")))
    names = [name for name, _ in RFM_SEGMENT_RULES] + [OTHER_SEGMENT]
    grid = dates.select("as_of", F.explode(F.array(*[F.lit(name) for name in names])).alias("segment"))
    zero = F.lit(0)
    return grid.join(found, ["as_of", "segment"], "left").select(
        "as_of", "segment", F.coalesce("_n", zero).cast("bigint").alias("n_customers"),
        F.coalesce("_back", zero).cast("bigint").alias("n_returning"),
        F.coalesce("_orders", zero).cast("bigint").alias("n_orders"),
        F.coalesce("_cost", zero).cast("decimal(18,2)").alias("spend"),
        (F.col("_back") / F.col("_n")).cast("double").alias("return_rate"))
