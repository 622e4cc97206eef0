"""Correlations of all numeric columns against NumPy."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest

from cohortlens.operators.correlations import correlation_pairs
from cohortlens.plans import customers, profiling


def test_customer_table_against_numpy(spark, sf0001):
    found = {(r["feature_x"], r["feature_y"]): r["corr"]
             for r in profiling.customer_summary_correlations(spark, sf0001).collect()}
    table = customers.customer_summary(spark, sf0001).toPandas()
    columns = [c for c in table.columns if table[c].map(lambda v: isinstance(v, (int, float, Decimal, np.number))
                                                        and not isinstance(v, bool)).any()]
    assert len(columns) == 68 and len(found) == 2278
    x = table[columns].astype(float).to_numpy()
    x = x[np.isfinite(x).all(axis=1)]
    assert len(x) > 20
    for i, a in enumerate(columns):
        for j, b in enumerate(columns[:i]):
            if np.ptp(x[:, i]) == 0 or np.ptp(x[:, j]) == 0:
                assert found[a, b] is None
            else:
                assert found[a, b] == pytest.approx(np.corrcoef(x[:, i], x[:, j])[0, 1], abs=0.005 + 1e-9)


def test_odd_columns(spark):
    """Made-up columns: constant to the last digit, far from 0, huge, and a text and a flag that do not count."""
    rows = [(float(i), -3 * i, 0.1, 1e9 + i % 2, 1e200 * i, "t", True) for i in range(50)]
    table = spark.createDataFrame(rows, "a double, b int, constant double, far double, huge double, t string, f boolean")
    pairs = {(r["feature_x"], r["feature_y"]): r["corr"] for r in correlation_pairs(table.repartition(6)).collect()}
    assert len(pairs) == 10
    assert pairs["b", "a"] == -1.0 and pairs["huge", "a"] == 1.0
    assert pairs["far", "a"] == pytest.approx(np.corrcoef(np.arange(50), np.arange(50) % 2)[0, 1], abs=0.005)
    assert all(corr is None for pair, corr in pairs.items() if "constant" in pair)
    # One more column adds its pairs and changes no other, unless it has gaps.
    more = table.selectExpr("*", "a * a as square")
    wider = {(r["feature_x"], r["feature_y"]): r["corr"] for r in correlation_pairs(more).collect()}
    assert wider.items() >= pairs.items() and len(wider) == 15
    gaps = table.selectExpr("*", "if(a < 25, a, null) as half", "if(a = 3, double('nan'), a) as nan")
    whole = correlation_pairs(gaps.where("a < 25 and a <> 3"), ["a", "far", "half", "nan"]).collect()
    assert correlation_pairs(gaps, ["a", "far", "half", "nan"]).collect() == whole
    empty = correlation_pairs(table.where("a < 0")).collect()
    assert len(empty) == 10 and all(row["corr"] is None for row in empty)
    assert correlation_pairs(table, ["a"]).collect() == []
