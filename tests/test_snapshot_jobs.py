"""Snapshot jobs: the store follows its input, and the laws of the models."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import features as M
from cohortlens.operators import segments as K
from cohortlens.plans import snapshots as S
from cohortlens.plans.customers import customer_features_as_of, rfm_segments
from cohortlens.plans.orders import order_summary
from cohortlens.sources.tables import ORDER_TABLES, read_table, table_path

SERIES = {"periods": 3, "step_days": 30}


@pytest.fixture(scope="module")
def shop(spark, sf0001, tmp_path_factory):
    """A copy of the order tables that the tests may change."""
    base = str(tmp_path_factory.mktemp("shop"))
    for name in ORDER_TABLES:
        read_table(spark, sf0001, name).write.parquet(table_path(base, name))
    return base


def counts(spark, base):
    return {r["as_of"]: r["n_customers"] for r in S.customer_counts(spark, base, **SERIES).collect()}


def true_counts(spark, base):
    return {d: customer_features_as_of(spark, base, d).count()
            for d in S.series_dates(periods=3, step_days=30)}


def test_transitions_and_drift_follow_the_models(spark, shop):
    n = counts(spark, shop)
    assert n == true_counts(spark, shop)
    moves = S.segment_transitions(spark, shop, **SERIES).toPandas()
    assert len(moves) == 2 * 25
    for (_, to), part in moves.groupby(["from_as_of", "to_as_of"]):
        assert part["n_customers"].sum() == n[to.to_pydatetime()]
    ari = {(r["model_as_of"], r["as_of"]): r["ari"] for r in S.segment_stability_backtest(
        spark, shop, from_index=2, **SERIES).collect()}
    first, second = sorted(n)[:2]
    table = [(r.from_cluster, r.to_cluster) for r in moves.itertuples()
             if r.to_as_of == second for _ in range(r.n_customers)]
    again = K.adjusted_rand_index(spark.createDataFrame(table, "a int, b int"), "a", "b").first()["ari"]
    assert again == pytest.approx(ari[first, second])

    drift = S.segment_drift_by_feature(spark, shop, **SERIES).toPandas()
    assert len(drift) == 6 * 5 * 13
    own = drift[drift["as_of"] == drift["model_as_of"]]
    assert own["shift"].abs().max() < 1e-6
    late = drift[drift["as_of"] != drift["model_as_of"]]
    assert late["feature_shift"].max() > 0
    means = late.assign(d=late["shift"].abs()).groupby(["model_as_of", "as_of", "feature"])
    assert (means["d"].mean() - means["feature_shift"].first()).abs().max() < 1e-9


def test_counts_growth_and_readback(spark, shop):
    n = counts(spark, shop)
    dates = sorted(n)
    growth = {r["as_of"]: (r["n_customers"], r["change"], r["mean_change"]) for r in S.customer_growth(spark, shop, **SERIES).collect()}
    changes = [n[b] - n[a] for a, b in zip(dates, dates[1:])]
    assert growth == {d: (n[d], change, sum(changes) / 2) for d, change in zip(dates, [None, *changes])}
    assert {r["as_of"]: r["count"] for r in S.snapshot_readback(spark, shop).groupBy("as_of").count().collect()}.items() >= n.items()
    orders = order_summary(spark, shop).toPandas()
    last = S.growth_since_snapshot(spark, shop, **SERIES).first()
    days = (orders["purchase_time"].max() - dates[-1]).days
    assert (last["n_all"], last["n_last"], last["days"]) == (orders["customer_unique_id"].nunique(), n[dates[-1]], days)
    assert last["growth_per_10_days"] == pytest.approx((last["n_all"] - n[dates[-1]]) * 10 / days)


def test_approximate_quantiles_are_values_near_their_rank(spark, shop):
    rows = S.customer_snapshot_backfill(spark, shop, **SERIES).toPandas()
    found = S.approx_feature_quantiles(spark, shop, **SERIES).collect()
    assert len(found) == 3 * 13 * 5
    for r in found:
        x = rows.loc[rows["as_of"] == r["as_of"], r["feature"]]
        assert r["n"] == len(x) and (x == r["value"]).any()
        rank = math.ceil(r["p"] * len(x))
        assert (x < r["value"]).sum() - 0.01 * len(x) <= rank <= (x <= r["value"]).sum() + 0.01 * len(x)


def test_trajectories_and_refit_interval_follow_the_models(spark, shop):
    last = max(counts(spark, shop))
    found = {(r["model_as_of"], r["cluster"]): list(r)[2:] for r in S.centroid_trajectories(spark, shop, **SERIES).collect()}
    scaled = S.scaled_snapshots(spark, shop, **SERIES).toPandas()
    x = scaled.loc[scaled["as_of"] == last, M.SCALED_FEATURES].to_numpy()
    axes = np.linalg.eigh(np.cov(x.T, bias=True))[1][:, ::-1][:, :4]
    models = S.snapshot_models(spark, shop, **SERIES).collect()
    assert len(found) == len(models) == 15
    for r in models:
        place = (np.array(r["centroid"]) - x.mean(axis=0)) @ axes
        assert np.abs(found[r["model_as_of"], r["cluster"]]) == pytest.approx(np.abs(place), abs=1e-6)

    pairs = S.segment_stability_backtest(spark, shop, from_index=5, periods=6, step_days=30).toPandas()
    age = (pairs["as_of"] - pairs["model_as_of"]).dt.days
    means = pairs.groupby(age)["ari"].mean()
    for threshold in (-1.0, (means.min() + means.max()) / 2, 2.0):
        rows = S.refit_interval(spark, shop, threshold, periods=6, step_days=30).collect()
        assert {r["age_days"]: r["mean_ari"] for r in rows} == pytest.approx(means.to_dict())
        low = means[means < threshold]
        assert {r["refit_after_days"] for r in rows} == {int(low.index.min()) if len(low) else None}


def test_segment_outcomes_equal_counting_by_hand(spark, shop):
    found = {(r["as_of"], r["segment"]): r for r in S.segment_outcomes(spark, shop, 120, periods=2, step_days=60).collect()}
    assert len(found) == 10
    orders = order_summary(spark, shop).toPandas()
    for date in S.series_dates(periods=2, step_days=60):
        end = date - dt.timedelta(days=1)
        later = orders[(orders["purchase_time"] > end) & (orders["purchase_time"] <= end + dt.timedelta(days=120))]
        segment = rfm_segments(spark, shop, date).toPandas().set_index("customer_unique_id")["segment"]
        for name in ("champions", "new", "at_risk", "lost", "regular"):
            people = segment.index[segment == name]
            mine, r = later[later["customer_unique_id"].isin(people)], found[date, name]
            back = mine["customer_unique_id"].nunique()
            assert (r["n_customers"], r["n_returning"], r["n_orders"]) == (len(people), back, len(mine))
            assert float(r["spend"]) == pytest.approx(float(mine["order_cost"].sum()))
            assert r["return_rate"] == (back / len(people) if len(people) else None)


def test_a_finished_date_can_be_written_again(spark, shop):
    before = S.customer_snapshot_backfill(spark, shop, **SERIES).count()
    assert S.customer_snapshot_backfill(spark, shop, refresh=True, **SERIES).count() == before


def test_a_model_folder_without_rows_is_filled(spark, shop, tmp_path):
    # Made up: what a write leaves that stopped before its first file.
    path = S._model_path(spark, shop, S.DEFAULT_AS_OF, 2, 30, 5, 2)
    spark.createDataFrame([], S._MODEL_SCHEMA).write.parquet(path)
    assert S.snapshot_models(spark, shop, periods=2, step_days=30, n_starts=2).count() == 10


def test_counts_follow_changed_tables(spark, shop, sf0001):
    before = counts(spark, shop)
    # Made up: the same orders once more under new ids and buyers.
    for name, ids in {"purchases": ["order_id", "customer_id"], "buyers": ["customer_id", "customer_unique_id"],
                      "purchase_items": ["order_id"], "purchase_payments": ["order_id"],
                      "purchase_reviews": ["order_id", "review_id"]}.items():
        new = read_table(spark, sf0001, name).withColumns({c: F.concat(F.lit("new-"), c) for c in ids})
        new.write.mode("append").parquet(table_path(shop, name))
    after = counts(spark, shop)
    assert after == true_counts(spark, shop)
    assert all(after[d] == 2 * before[d] > 0 for d in before)
