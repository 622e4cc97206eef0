"""Customer features from what was known at each date, beside those with hindsight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.customers import KEY, clustering_features, customer_summary, orders_as_of_series

#: The features that a later delivery or review can change.
LATE_FEATURES = {"days_delivery_mean": "days_delivery", "review_score_mean": "review_score"}


def features_as_known(summary: DataFrame, reviews: DataFrame, dates: DataFrame) -> DataFrame:
    """Clustering features at every date of ``dates``, without later knowledge.

    An order counts as delivered only if it arrived by ``as_of``, and a review only if
    it was answered by then.  ``reviews`` are raw review rows; exact copies count once.
    """
    # The few answers of an order travel with it, and orders are gathered by customer before
    # they are matched to the dates, so neither is shuffled once per date.
    answers = (reviews.select("review_id", "order_id", "review_score", "review_comment_title",
                              "review_comment_message", "review_creation_date", "review_answer_timestamp")
               .dropDuplicates()
               .where(F.col("review_answer_timestamp").isNotNull() & F.col("review_score").isNotNull())
               .groupBy("order_id").agg(F.collect_list(F.struct(
                   F.col("review_answer_timestamp").alias("time"),
                   F.col("review_score").cast("long").alias("score"))).alias("answers")))
    answered = F.filter("answers", lambda answer: answer["time"] <= F.col("as_of"))
    total = F.aggregate(answered, F.lit(0).cast("long"), lambda so_far, answer: so_far + answer["score"])
    arrived = F.col("delivery_time") <= F.col("as_of")
    by_customer = summary.drop("review_score").join(answers, "order_id", "left").repartition(F.col(KEY))
    orders = (orders_as_of_series(by_customer, dates)
              .withColumn("delay_purchase_delivery", F.when(arrived, F.col("delay_purchase_delivery")))
              .withColumn("review_score", F.when(F.size(answered) > 0, total / F.size(answered))))
    return clustering_features(customer_summary(orders, keys=["as_of"]), keys=["as_of"])


def compare_with_hindsight(known: DataFrame, hindsight: DataFrame, dates: DataFrame) -> DataFrame:
    """Per date: customers on both sides, how many changed since, and the mean of each late
    feature on both sides over the customers known then.  Dates without customers stay."""
    then = known.select("as_of", KEY, F.lit(True).alias("known"),
                        *[F.col(c).alias(f"{name}_known") for c, name in LATE_FEATURES.items()])
    now = hindsight.select("as_of", KEY, *[F.col(c).alias(f"{name}_hindsight")
                                           for c, name in LATE_FEATURES.items()])
    changed = F.lit(False)
    for name in LATE_FEATURES.values():
        changed = changed | (F.abs(F.col(f"{name}_hindsight") - F.col(f"{name}_known")) > 1e-9)
    means = [f"{name}_{side}" for name in LATE_FEATURES.values() for side in ("hindsight", "known")]
    rows = (now.join(then, ["as_of", KEY], "left").groupBy("as_of")
            .agg(F.count(F.lit(1)).alias("n_hindsight"), F.count("known").alias("n_known"),
                 F.count_if(F.col("known") & changed).alias("n_changed"),
                 *[F.avg(F.when(F.col("known"), F.col(c))).alias(c) for c in means]))
    return (dates.join(rows, "as_of", "left")
            .na.fill(0, ["n_hindsight", "n_known", "n_changed"])
            .select("as_of", "n_hindsight", "n_known", "n_changed", *means))
