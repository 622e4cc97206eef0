"""Profiles of raw tables and joins, over small made-up tables with known answers."""

from __future__ import annotations

import pandas as pd
import pytest

from cohortlens.plans import profiling as P
from cohortlens.sources.tables import MARKETPLACE_TABLES, SCHEMAS, table_path


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Made-up tables: a repeated row, a null key on both sides, a level in two spellings."""
    base = str(tmp_path_factory.mktemp("shop"))
    rows = {
        "purchases": [{"order_id": "o1", "order_status": "shipped"}] * 2 + [{"order_id": "o2", "order_status": "Shipped"},
                      {"order_id": None, "order_status": None}, {"order_id": None, "order_status": "canceled"}],
        "purchase_items": [{"order_id": "o1", "order_item_id": 1, "product_id": "p1"},
                           {"order_id": "o1", "order_item_id": 2, "product_id": "p9"},
                           {"order_id": "o2", "order_item_id": 1, "product_id": None}],
        "products": [{"product_id": "p1", "product_category_name": "toys"}, {"product_id": "p2", "product_category_name": "Toys"},
                     {"product_id": "p3", "product_category_name": "toys"}, {"product_id": None, "product_category_name": None}],
    }
    for name in MARKETPLACE_TABLES:
        table = [tuple(row.get(field) for field in SCHEMAS[name].fieldNames()) for row in rows.get(name, [])]
        spark.createDataFrame(table, SCHEMAS[name]).write.parquet(table_path(base, name))
    return base


def test_dataset_summary(spark, shop):
    found = {r["table_name"]: r for r in P.dataset_summary(spark, shop).collect()}
    assert set(found) == set(MARKETPLACE_TABLES)
    shapes = {name: (r["n_rows"], r["n_columns"], r["n_duplicate_rows"]) for name, r in found.items()}
    assert shapes["purchases"] == (5, 8, 1) and shapes["products"] == (4, 9, 0) and shapes["sellers"] == (0, 4, 0)
    assert found["sellers"]["column_names"] == SCHEMAS["sellers"].fieldNames()


def test_null_profile(spark, shop):
    found = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in P.null_profile(spark, shop).collect()}
    assert len(found) == sum(len(SCHEMAS[name]) for name in MARKETPLACE_TABLES)
    assert found["purchases", "order_id"] == ("string", 2, 40.0, 0.6)
    assert found["purchase_items", "price"] == ("decimal(18,2)", 3, 100.0, 0.0)
    assert found["sellers", "seller_id"] == ("string", 0, None, None)


def test_distinct_levels(spark, shop):
    assert sorted(map(tuple, P.distinct_levels(spark, shop).collect())) == [("Toys", 1, 2, 1), ("toys", 2, 2, 2)]
    assert P.distinct_levels(spark, shop, "sellers", "seller_id").collect() == []


def test_audited_join(spark, shop, tmp_path):
    audit = P.audited_join(spark, shop, joined_path=str(tmp_path / "joined")).collect()
    joined = spark.read.parquet(str(tmp_path / "joined")).select("order_id", "order_item_id", "product_category_name").collect()
    assert sorted(map(tuple, joined)) == [("o1", 1, "toys"), ("o1", 2, None), ("o2", 1, None)]
    shares = {r["column_name"]: r["non_null_share"] for r in audit}
    # Null product ids match each other, and p9 matches nothing.
    assert shares["order_id"] == 1.0 and shares["product_id"] == pytest.approx(2 / 3)
    assert shares["product_category_name"] == pytest.approx(1 / 3)
    assert {tuple(r)[2:] for r in audit} == {(3, 7, 4, 9, 3, 15)}
    outer = P.audited_join(spark, shop, how="outer").first()
    assert outer["out_rows"] == 5


def test_join_cardinality_check(spark, shop):
    check = P.join_cardinality_check
    assert sorted(map(tuple, check(spark, shop).collect()), key=str) == [("left", "o1", 2), ("left", None, 2)]
    assert [tuple(r) for r in check(spark, shop, validate="m:1").collect()] == [("right", "o1", 2)]
    assert check(spark, shop, validate="m:m").collect() == []
    with pytest.raises(ValueError, match="right side repeats key 'o1'"):
        check(spark, shop, validate="m:1", strict=True)


def test_one_hot_encoding(spark, shop, tmp_path):
    found = P.one_hot_encoding(spark, shop, levels_path=str(tmp_path / "levels")).toPandas().sort_values("order_status", na_position="last")
    assert list(found.columns) == ["order_id", "order_status", "order_status_Shipped", "order_status_canceled", "order_status_shipped"]
    assert found.iloc[:, 2:].to_numpy().tolist() == [[1, 0, 0], [0, 1, 0], [0, 0, 1], [0, 0, 0]]
    levels = spark.read.parquet(str(tmp_path / "levels")).orderBy("position").collect()
    assert [tuple(r) for r in levels] == [("order_status", 1, "Shipped"), ("order_status", 2, "canceled"), ("order_status", 3, "shipped")]
    fewer = P.one_hot_encoding(spark, shop, drop="first")
    assert "order_status_Shipped" not in fewer.columns and "order_status_canceled" in fewer.columns
    assert isinstance(fewer.toPandas(), pd.DataFrame)
