"""Rule checks on the raw order tables, with clean and quarantine outputs.

Every raw row is checked against the rules that apply to its table; a row
passing all of them goes to the table's clean copy, any other row goes to one
quarantine table with its table name and the rules it broke, so the clean
and quarantined rows together are exactly the input rows.

No rule collects a group into one task: exact copies are counted as
they stream by, checked once and written out again as often as they came,
the first without the mark of a repeated row; conflicting copies come from a
count of distinct row variants per item key; orphans are left joins to the
distinct parent keys.  Rows are shuffled by their first foreign key, which serves the
copies, the item keys and the first of these joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAYMENT_TYPES = ["credit_card", "debit_card", "voucher", "boleto", "not_defined"]
KEY_COLUMNS = ["order_id", "customer_id", "product_id", "seller_id", "review_id",
               "order_item_id", "payment_sequential"]
# Foreign key column -> the table that must hold the value.
PARENTS = {"order_id": "purchases", "customer_id": "buyers",
           "product_id": "products", "seller_id": "sellers"}
PARENT_KEY = {"purchases": "order_id", "buyers": "customer_id",
              "products": "product_id", "sellers": "seller_id"}
ITEM_KEY = ["order_id", "order_item_id"]
COPY_BLOCK = 10_000


def applicable_rules(name: str, columns: list[str]) -> list[str]:
    rules = ["repeated_row"]
    if any(c in columns for c in KEY_COLUMNS):
        rules.append("null_key")
    if any(c in columns and PARENTS[c] != name for c in PARENTS):
        rules.append("orphan")
    if name == "purchase_items":
        rules.append("conflicting_copy")
    if name == "purchases":
        rules.append("delivered_before_purchase")
    if name == "purchase_payments":
        rules.append("bad_payment_type")
    if name == "purchase_reviews":
        rules.append("bad_score")
    return rules


def flag_rows(name: str, df: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The table's rows with ``_rules``: the array of rules each row breaks."""
    cols = df.columns
    foreign = [c for c, parent in PARENTS.items() if c in cols and parent != name]
    rows = (df.repartition(F.col(foreign[0])) if foreign else df).groupBy(*cols).agg(
        F.count(F.lit(1)).alias("_copies"))
    if name == "purchase_items":
        rows = rows.withColumn("_variants", F.count(F.lit(1)).over(Window.partitionBy(*ITEM_KEY)))
    checks: list[tuple[str, Column]] = [("repeated_row", F.col("_copy") > 1)]
    keys = [c for c in KEY_COLUMNS if c in cols]
    if keys:
        checks.append(("null_key", F.greatest(*[F.col(c).isNull() for c in keys])
                       if len(keys) > 1 else F.col(keys[0]).isNull()))
    orphan_flags = []
    for c in foreign:
        parent = PARENTS[c]
        known = (tables[parent].select(F.col(PARENT_KEY[parent]).alias(c))
                 .where(F.col(c).isNotNull()).distinct()
                 .withColumn(f"_has_{c}", F.lit(True)))
        rows = rows.join(known, c, "left")
        orphan_flags.append(F.col(c).isNotNull() & F.col(f"_has_{c}").isNull())
    if orphan_flags:
        checks.append(("orphan", F.greatest(*orphan_flags) if len(orphan_flags) > 1
                       else orphan_flags[0]))
    if name == "purchase_items":
        known_key = F.col("order_id").isNotNull() & F.col("order_item_id").isNotNull()
        checks.append(("conflicting_copy", known_key & (F.col("_variants") > 1)))
    if name == "purchases":
        checks.append(("delivered_before_purchase",
                       F.col("order_delivered_customer_date")
                       < F.col("order_purchase_timestamp")))
    if name == "purchase_payments":
        checks.append(("bad_payment_type",
                       F.col("payment_type").isNull() | ~F.col("payment_type").isin(PAYMENT_TYPES)))
    if name == "purchase_reviews":
        checks.append(("bad_score", F.col("review_score").isNull()
                       | (F.col("review_score") < 1) | (F.col("review_score") > 5)))
    broken = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(r))
                                       for r, c in checks]))
    # Copies are numbered in two steps, so that no row holds a long list of numbers.
    block = F.explode(F.sequence(F.lit(1).cast("long"), "_copies", F.lit(COPY_BLOCK).cast("long")))
    copy = F.explode(F.sequence("_block", F.least("_copies", F.col("_block") + (COPY_BLOCK - 1))))
    return (rows.select("*", block.alias("_block")).select("*", copy.alias("_copy"))
            .select(*cols, broken.alias("_rules")))


def rule_counts(name: str, flagged: DataFrame) -> DataFrame:
    """(table_name, rule, n_rows) for every rule that applies, 0 included."""
    spark = flagged.sparkSession
    rules = applicable_rules(name, [c for c in flagged.columns if c != "_rules"])
    wanted = spark.createDataFrame([(name, r) for r in rules], "table_name string, rule string")
    counts = (flagged.select(F.explode("_rules").alias("rule"))
              .groupBy("rule").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("table_name", F.lit(name)))
    return wanted.join(counts, ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_rows"))


def clean_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.size("_rules") == 0).drop("_rules")


def quarantined_rows(name: str, flagged: DataFrame) -> DataFrame:
    """(table_name, rules, row): offending rows, each kept whole as JSON."""
    cols = [c for c in flagged.columns if c != "_rules"]
    return flagged.where(F.size("_rules") > 0).select(
        F.lit(name).alias("table_name"), F.col("_rules").alias("rules"),
        F.to_json(F.struct(*cols)).alias("row"))
