"""Answers that are fixed by definition: constant columns, single rows, reruns."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.operators.profiling import eta_squared
from cohortlens.operators.segments import adjusted_rand_index
from cohortlens.plans import customers, validation


def test_eta_squared_of_equal_values_is_null(spark):
    df = spark.createDataFrame([("a", 0.1), ("a", 0.1), ("b", 0.1)], "c string, v double")
    assert tuple(eta_squared(df, "c", "v").first()) == (3, 2, None)
    assert tuple(eta_squared(df.limit(0), "c", "v").first()) == (0, 0, None)


def test_adjusted_rand_index_of_few_rows(spark):
    df = spark.createDataFrame([(1, 1)], "a int, b int")
    assert tuple(adjusted_rand_index(df, "a", "b").first()) == (1, 1.0)
    assert tuple(adjusted_rand_index(df.limit(0), "a", "b").first()) == (0, 1.0)


def test_validation_rerun_replaces_the_quarantine(spark, sf0001, tmp_path):
    counts = []
    for _ in range(2):
        validation.order_data_validation(spark, sf0001, str(tmp_path))
        counts.append(spark.read.parquet(str(tmp_path / "quarantine")).count())
    assert counts[0] == counts[1] > 0


def test_lifetime_summary_equals_late_order_stats(spark, sf0001):
    columns = ["customer_unique_id", "total_number_of_purchases", "monetary_value_sum", "review_score_mean"]
    life = customers.customer_lifetime_summary(spark, sf0001)
    stats = customers.customer_order_stats(spark, sf0001, "2030-01-01").select(columns)
    both = life.select(columns).join(stats.toDF(*[f"{c}_2" for c in columns]),
                                     F.col(columns[0]) == F.col(f"{columns[0]}_2"), "full")
    wrong = [~F.col(c).eqNullSafe(F.col(f"{c}_2")) for c in columns[:2]] + [
        F.coalesce(F.abs(F.col(c) - F.col(f"{c}_2")), F.lit(0.0)) > 1e-9 for c in columns[2:]]
    assert both.where(wrong[0] | wrong[1] | wrong[2] | wrong[3]).count() == 0
    assert life.where("first_purchase_time > last_purchase_time").count() == 0


def test_customers_without_a_logarithm_are_reported(spark, tmp_path, monkeypatch):
    """Made-up features: one customer's deliveries came before the purchases."""
    from cohortlens.operators.customers import FEATURES, KEY
    from cohortlens.plans import profiling
    rows = [(name, *([1.0, days] + [0.5] * 11)) for name, days in (("a", 3.0), ("b", 5.0), ("early", -2.0))]
    table = spark.createDataFrame(rows, [KEY, *FEATURES])
    monkeypatch.setattr(profiling, "customer_features_as_of", lambda *_: table)
    scaled = profiling.scale_features(spark, "", excluded_path=str(tmp_path / "excluded"))
    assert sorted((r[KEY], round(r["days_delivery_mean_pp"], 9)) for r in scaled.collect()) == [("a", -1.0), ("b", 1.0)]
    assert [r[KEY] for r in spark.read.parquet(str(tmp_path / "excluded")).collect()] == ["early"]
