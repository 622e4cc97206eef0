"""Service decisions over a made-up series of dates in which the customers move."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from cohortlens.operators.maintenance import decide_service, service_labels
from cohortlens.plans import maintenance, snapshots

DATES = [dt.datetime(2020, 1, day) for day in range(1, 7)]
LOW, HIGH = np.array([[0.0], [10.0]]), np.array([[20.0], [30.0]])


@pytest.fixture(scope="module")
def series(spark):
    """Points that lie at 0 and 10, later at 20 and 30 and then at 0 and 10 again;
    nobody is there on the fourth day."""
    places = [(0, 10), (0, 10), (20, 30), (), (20, 30), (0, 10)]
    rows = [(day, f"c{i}", float(places[n][i % 2])) for n, day in enumerate(DATES) if places[n] for i in range(6)]
    return spark.createDataFrame(rows, "as_of timestamp_ntz, key string, x double")


def test_the_model_is_replaced_when_it_agrees_too_little(series):
    models = {DATES[0]: LOW, DATES[1]: LOW + 1, DATES[2]: HIGH, DATES[4]: HIGH - 1, DATES[5]: LOW}
    read = []

    def rows_at(date):
        read.append(date)
        return series.where(series.as_of == date)

    decided = decide_service(rows_at, models, DATES, ["x"])
    assert [s.model_as_of for s in decided] == [DATES[0], DATES[0], DATES[2], DATES[2], DATES[2], DATES[5]]
    assert [s.ari for s in decided] == [None, 1.0, 0.0, None, 1.0, 0.0]
    assert read == [DATES[1], DATES[2], DATES[4], DATES[5]]
    labels = service_labels(series, models, decided, ["x"], "key").collect()
    assert len(labels) == 30
    assert all(row["cluster"] == int(row["key"][1]) % 2 for row in labels)
    assert {(row["as_of"], row["model_as_of"]) for row in labels} == {(s.as_of, s.model_as_of) for s in decided
                                                                     if s.as_of != DATES[3]}
    kept = decide_service(rows_at, models, DATES, ["x"], threshold=-1.0)
    assert {s.model_as_of for s in kept} == {DATES[0]}


def test_job_writes_the_labels_it_counts(spark, sf0001, tmp_path):
    series = {"periods": 3, "step_days": 60}
    steps = {r["as_of"]: r for r in maintenance.segment_maintenance(
        spark, sf0001, threshold=0.999, labels_path=str(tmp_path / "labels"), **series).collect()}
    labels = spark.read.parquet(str(tmp_path / "labels")).toPandas()
    counts = {r["as_of"]: r["n_customers"] for r in snapshots.customer_counts(spark, sf0001, **series).collect()}
    ari = {(r["model_as_of"], r["as_of"]): r["ari"] for r in snapshots.segment_stability_backtest(
        spark, sf0001, from_index=2, **series).collect()}
    seen, serving = set(), None
    for date in sorted(steps):
        mine = labels[labels["as_of"] == date]
        people = set(mine["customer_unique_id"])
        assert steps[date]["n_customers"] == counts[date] == len(mine)
        assert steps[date]["n_new_customers"] == len(people - seen)
        if serving is None:
            assert steps[date]["ari"] is None
            serving = date
        else:
            assert steps[date]["ari"] == pytest.approx(ari[serving, date])
            serving = date if ari[serving, date] < 0.999 else serving
        assert steps[date]["model_as_of"] == serving
        assert set(mine["model_as_of"]) == {serving}
        seen |= people
