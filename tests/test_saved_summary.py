"""The saved order summary: exact round trips, strict reads, jobs that start from it."""

from __future__ import annotations

import datetime as dt
import gzip
from decimal import Decimal

import pytest

from cohortlens.operators.orders import ORDER_SUMMARY_COLUMNS
from cohortlens.plans import  orders
from cohortlens.sources.order_summary import (ORDER_SUMMARY_SCHEMA, SavedSummary, load_saved_summary,
                                              write_order_summary, write_order_summary_csv)


def _row(order_id, status="delivered", **values):
    row = dict.fromkeys(ORDER_SUMMARY_COLUMNS)
    return tuple((row | {"order_id": order_id, "order_status": status} | values)[c] for c in ORDER_SUMMARY_COLUMNS)


@pytest.fixture(scope="module")
def summary(spark):
    # Made-up texts that a careless CSV reader changes.
    texts = ["", None, " outer blanks ", "a,b;c", 'say "hi"', '"', '\\', '\\"', "two\nlines", "dos\r\nline", "old\rmac",
             "\n", "null", "\\N", "\t", "é\U0001F511", "#1", "'", ",", '""', "a\\,b"]
    rows = [_row(f"o{i}", text) for i, text in enumerate(texts)]
    rows.append(_row("full", purchase_time=dt.datetime(2017, 1, 2, 3, 4, 5, 678901), order_cost=Decimal("0.10"),
                     order_cost_minus_payment=Decimal("-9999999999999999.99"), review_score=0.1 + 0.2, n_items=0,
                     payment_installments=-(2 ** 31)))
    return spark.createDataFrame(rows, ORDER_SUMMARY_SCHEMA)


def test_round_trips_are_exact(spark, summary, tmp_path):
    write_order_summary_csv(summary, str(tmp_path / "csv"))
    write_order_summary(summary, str(tmp_path / "parquet"))
    for form in ("csv", "parquet"):
        saved = load_saved_summary(spark, str(tmp_path / form))
        assert saved.schema == ORDER_SUMMARY_SCHEMA
        assert sorted(saved.collect(), key=str) == sorted(summary.collect(), key=str)


def _save(path, columns, *rows):
    with gzip.open(path, "wt") as file:
        file.write("\n".join(",".join(row) for row in (columns, *rows)) + "\n")
    return SavedSummary(str(path))


def test_columns_are_found_by_name(spark, tmp_path):
    columns = ["note", *reversed(ORDER_SUMMARY_COLUMNS)]
    values = {"order_id": "x", "purchase_time": "2017-01-02 03:04:05", "order_cost": "1.50", "note": "n"}
    path = _save(tmp_path / "one.csv.gz", columns, [values.get(c, "") for c in columns])
    row = orders.order_summary(spark, path).first()
    assert (row["order_id"], row["order_cost"], row["n_items"]) == ("x", Decimal("1.50"), None)
    assert row["purchase_time"] == dt.datetime(2017, 1, 2, 3, 4, 5)


def test_a_missing_column_is_an_error(spark, tmp_path):
    path = _save(tmp_path / "short.csv.gz", ORDER_SUMMARY_COLUMNS[:-1])
    with pytest.raises(ValueError, match=ORDER_SUMMARY_COLUMNS[-1]):
        orders.order_summary(spark, path)


@pytest.mark.parametrize("column,value", [
    ("n_items", "two"), ("n_items", "1.5"), ("n_items", "3000000000"), ("order_cost", "1.505"), ("order_cost", "1e20"),
    ("purchase_time", "2017-13-01 00:00:00"), ("review_score", "good"), ("review_score", '""'), (None, "one field more")])
def test_a_value_that_does_not_fit_is_an_error(spark, tmp_path, column, value):
    row = [value if c == column else "" for c in ORDER_SUMMARY_COLUMNS] + ([value] if column is None else [])
    path = _save(tmp_path / "bad.csv.gz", ORDER_SUMMARY_COLUMNS, row)
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            with pytest.raises(Exception, match="(?i)is not|malformed"):
                orders.order_summary(spark, path).collect()
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
