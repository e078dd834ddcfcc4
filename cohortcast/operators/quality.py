"""Quality checks of the input tables, producing quarantine reports.

The checks only report; the campaign jobs keep reading the raw tables, whose
quirks (repeats, several cards per client) the campaign rules already handle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.dates import midnight_before


def _reasons(*pairs) -> F.Column:
    """Array of the reason names whose condition holds (NULL conditions count as false)."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]), lambda x: x.isNotNull()
    )


def client_table_issues(client_cards: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row per distinct registration row and reason: repeated, null_card,
    null_createdate, future (on or after the day after as_of) or negative_id."""
    tomorrow = midnight_before(as_of, -1)
    rows = client_cards.groupBy("push_id", "card_number", "createdate").agg(
        F.count(F.lit(1)).alias("copies")
    )
    reasons = _reasons(
        ("repeated", F.col("copies") > 1),
        ("null_card", F.col("card_number").isNull()),
        ("null_createdate", F.col("createdate").isNull()),
        ("future", F.col("createdate") >= tomorrow),
        ("negative_id", F.col("push_id") < 0),
    )
    return rows.select(
        "push_id", "card_number", "createdate", F.explode(reasons).alias("reason"), "copies"
    )


def receipt_table_issues(receipts: DataFrame, client_cards: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row per receipt id and reason: repeated, null_card, unknown_card or future.

    Receipts are first reduced to one row per id_check (repeats are copies), so
    the card lookup joins ids, not raw rows. Receipts without a card skip it, so
    they don't meet in one task; adaptive execution splits the till card's.
    """
    tomorrow = midnight_before(as_of, -1)
    per_check = receipts.groupBy("id_check").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col("card_number").isNull().cast("int")).alias("_null_card"),
        F.max("card_number").alias("card_number"),
        F.max("check_time").alias("check_time"),
    )
    known = (
        client_cards.select("card_number")
        .where(F.col("card_number").isNotNull())
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    flagged = per_check.where(F.col("card_number").isNotNull()).join(known, "card_number", "left").unionByName(
        per_check.where(F.col("card_number").isNull()), allowMissingColumns=True
    )
    reasons = _reasons(
        ("repeated", F.col("rows") > 1),
        ("null_card", F.col("_null_card") == 1),
        ("unknown_card", F.col("card_number").isNotNull() & F.col("_known").isNull()),
        ("future", F.col("check_time") >= tomorrow),
    )
    return flagged.select("id_check", F.explode(reasons).alias("reason"), "rows")


def dedup_sale_lines(online_sales: DataFrame) -> DataFrame:
    """One row per (id_check, line_no); copies are identical, so any one is kept."""
    return online_sales.dropDuplicates(["id_check", "line_no"])


def sale_line_issues(online_sales: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Issues of the online sale-line feed, one row per issue found.

    null_sku, lower_case_sku (text differs from its upper case), padded_sku
    (leading or trailing spaces), repeated_line (a receipt line delivered more
    than once; every copy counts) and late_line (loaded more than
    `late_after_hours` after the sale). lines = affected rows, receipts = their
    distinct id_check. Repeats are counted from one aggregate per line key, so
    a line delivered very many times collapses map-side instead of being
    joined back to its rows.
    """
    delay = F.timestamp_diff("MICROSECOND", F.col("sale_time"), F.col("loaded_at"))
    reasons = _reasons(
        ("null_sku", F.col("sku").isNull()),
        ("lower_case_sku", F.col("sku") != F.upper("sku")),
        ("padded_sku", F.col("sku") != F.trim("sku")),
        ("late_line", delay > F.lit(late_after_hours * 3600 * 1_000_000)),
    )
    per_row = (
        online_sales.select("id_check", F.explode(reasons).alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("id_check").alias("receipts"))
    )
    repeated = (
        online_sales.groupBy("id_check", "line_no")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .agg(
            F.sum("_copies").alias("lines"),
            F.count_distinct("id_check").alias("receipts"),
        )
        .where(F.col("lines").isNotNull())
        .select(F.lit("repeated_line").alias("reason"), "lines", "receipts")
    )
    return per_row.unionByName(repeated)
