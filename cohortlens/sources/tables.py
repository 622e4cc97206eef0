"""Declared schemas and readers for the raw marketplace tables.

Tables are read with explicit schemas, never inferred, so a file with a drifted
type fails at the scan instead of silently changing results downstream.
Timestamps are timestamp without time zone; money is decimal(18,2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlens.session import path_join

_S = T.StringType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "buyers": _schema(
        ("customer_id", _S), ("customer_unique_id", _S),
        ("customer_zip_code_prefix", _S), ("customer_city", _S),
        ("customer_state", _S)),
    "purchases": _schema(
        ("order_id", _S), ("customer_id", _S), ("order_status", _S),
        ("order_purchase_timestamp", _TS), ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS),
        ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS)),
    "purchase_items": _schema(
        ("order_id", _S), ("order_item_id", _I), ("product_id", _S),
        ("seller_id", _S), ("shipping_limit_date", _TS), ("price", _MONEY),
        ("freight_value", _MONEY)),
    "purchase_payments": _schema(
        ("order_id", _S), ("payment_sequential", _I), ("payment_type", _S),
        ("payment_installments", _I), ("payment_value", _MONEY)),
    "purchase_reviews": _schema(
        ("review_id", _S), ("order_id", _S), ("review_score", _I),
        ("review_comment_title", _S), ("review_comment_message", _S),
        ("review_creation_date", _TS), ("review_answer_timestamp", _TS)),
    "products": _schema(
        ("product_id", _S), ("product_category_name", _S),
        ("product_name_lenght", _I), ("product_description_lenght", _I),
        ("product_photos_qty", _I), ("product_weight_g", _I),
        ("product_length_cm", _I), ("product_height_cm", _I),
        ("product_width_cm", _I)),
    "sellers": _schema(
        ("seller_id", _S), ("seller_zip_code_prefix", _S),
        ("seller_city", _S), ("seller_state", _S)),
}

# The tables an order summary is built from, in the order jobs read them.
ORDER_TABLES = ("purchases", "buyers", "purchase_items", "products",
                "purchase_payments", "purchase_reviews")
MARKETPLACE_TABLES = ORDER_TABLES + ("sellers",)


def table_path(base_dir: str, name: str) -> str:
    return path_join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str,
                names: tuple[str, ...] | list[str] = ORDER_TABLES
                ) -> dict[str, DataFrame]:
    """Read several raw tables; returns a dict of name to DataFrame."""
    return {n: read_table(spark, base_dir, n) for n in names}
