"""Raw-table validation against a pandas brute-force count of each rule."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest

from cohortlens.operators.validation import PAYMENT_TYPES, flag_rows
from cohortlens.plans.validation import order_data_validation
from cohortlens.sources.tables import MARKETPLACE_TABLES, SCHEMAS
from tests.oracle import assert_frames_match, duckdb_result


def _brute(base: str) -> dict[tuple[str, str], int]:
    t = {n: pd.read_parquet(os.path.join(base, f"{n}.parquet")) for n in MARKETPLACE_TABLES}
    keys = ["order_id", "customer_id", "product_id", "seller_id", "review_id",
            "order_item_id", "payment_sequential"]
    parents = {"order_id": ("purchases", "order_id"), "customer_id": ("buyers", "customer_id"),
               "product_id": ("products", "product_id"), "seller_id": ("sellers", "seller_id")}
    out = {}
    for name, df in t.items():
        filled = df.astype(object).where(df.notna(), "<null>")
        out[(name, "repeated_row")] = int(filled.duplicated().sum())
        present = [c for c in keys if c in df.columns]
        out[(name, "null_key")] = int(df[present].isna().any(axis=1).sum())
        fks = [c for c in parents if c in df.columns and parents[c][0] != name]
        if fks:
            bad = pd.Series(False, index=df.index)
            for c in fks:
                known = set(t[parents[c][0]][parents[c][1]].dropna())
                bad |= df[c].notna() & ~df[c].isin(known)
            out[(name, "orphan")] = int(bad.sum())
    items = t["purchase_items"]
    f = items.astype(object).where(items.notna(), "<null>")
    variants = f.drop_duplicates().groupby(["order_id", "order_item_id"]).size()
    bad_keys = set(variants[variants > 1].index)
    out[("purchase_items", "conflicting_copy")] = int(
        f.apply(lambda r: (r["order_id"], r["order_item_id"]) in bad_keys, axis=1).sum())
    p = t["purchases"]
    out[("purchases", "delivered_before_purchase")] = int(
        (p["order_delivered_customer_date"] < p["order_purchase_timestamp"]).sum())
    pay = t["purchase_payments"]
    out[("purchase_payments", "bad_payment_type")] = int(
        (~pay["payment_type"].isin(PAYMENT_TYPES)).sum())
    rv = t["purchase_reviews"]["review_score"]
    out[("purchase_reviews", "bad_score")] = int((rv.isna() | (rv < 1) | (rv > 5)).sum())
    return out


def test_counts_match_brute_force_and_rows_account(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="validation-")
    got = {(r["table_name"], r["rule"]): r["n_rows"]
           for r in order_data_validation(spark, odd_dir, out).collect()}
    assert got == _brute(odd_dir)
    total = sum(pd.read_parquet(os.path.join(odd_dir, f"{n}.parquet")).shape[0]
                for n in MARKETPLACE_TABLES)
    clean = sum(spark.read.parquet(os.path.join(out, "clean", n)).count()
                for n in MARKETPLACE_TABLES)
    assert clean + spark.read.parquet(os.path.join(out, "quarantine")).count() == total


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_counts_match_reference_sql(spark, which):
    base = os.path.join(os.environ["TEST_DATA_DIR"], which)
    out = tempfile.mkdtemp(prefix="validation-")
    got = order_data_validation(spark, base, out).toPandas()
    assert_frames_match(got, duckdb_result(base, "order_data_validation"),
                        ["table_name", "rule"])


def test_copies_are_checked_once_and_all_come_back(spark):
    """Any table will do, also one that is not read from files."""
    tables = {n: spark.createDataFrame([], SCHEMAS[n]) for n in MARKETPLACE_TABLES}
    # Made up: one payment 25,000 times and another once, of an order that does not exist.
    pay = (spark.range(25_001).selectExpr(
        "'o' AS order_id", "if(id = 0, 2, 1) AS payment_sequential", "'voucher' AS payment_type",
        "1 AS payment_installments", "CAST(5 AS decimal(18,2)) AS payment_value"))
    flagged = flag_rows("purchase_payments", pay, tables)
    got = {(r["payment_sequential"], *r["_rules"]): r["count"]
           for r in flagged.groupBy("payment_sequential", "_rules").count().collect()}
    assert got == {(1, "orphan"): 1, (1, "repeated_row", "orphan"): 24_999, (2, "orphan"): 1}
