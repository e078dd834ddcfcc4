"""Card and receipt analyses that explain who counts as a buyer and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.operators.buyers import online_receipt_ids


def shared_cards(client_cards: DataFrame) -> DataFrame:
    """Cards registered to two or more distinct client ids, with how many."""
    pairs = client_cards.select("card_number", "push_id").where(
        F.col("card_number").isNotNull() & F.col("push_id").isNotNull()
    ).distinct()
    return (
        pairs.groupBy("card_number")
        .agg(F.count(F.lit(1)).alias("clients"))
        .where(F.col("clients") >= 2)
    )


def multi_card_clients(client_cards: DataFrame) -> DataFrame:
    """Client ids with two or more distinct registration times."""
    return (
        client_cards.where(F.col("push_id").isNotNull())
        .groupBy("push_id")
        .agg(
            F.count_distinct("card_number").alias("cards"),
            F.count_distinct("createdate").alias("registrations"),
            F.min("createdate").alias("first_createdate"),
            F.max("createdate").alias("last_createdate"),
        )
        .where(F.col("registrations") >= 2)
    )


def hot_cards(receipts: DataFrame, k: int = 20) -> DataFrame:
    """Top-k cards by receipt rows, ties to the smaller card; share of all receipt rows.

    The per-card count is partially aggregated before the shuffle, and the
    top-k is taken per partition before the final merge, so only k rows per
    partition travel to the last step.
    """
    total = receipts.select(F.count(F.lit(1))).scalar()
    top = (
        receipts.where(F.col("card_number").isNotNull())
        .groupBy("card_number")
        .agg(F.count(F.lit(1)).alias("receipts"))
        .orderBy(F.desc("receipts"), F.asc("card_number"))
        .limit(k)
    )
    w = Window.orderBy(F.desc("receipts"), F.asc("card_number"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "card_number",
        "receipts",
        (F.col("receipts") / total).alias("share"),
    )


def orphan_online_sales(receipts: DataFrame, online_sales: DataFrame) -> DataFrame:
    """Sale-line receipts missing from the receipt table, with line count and first arrival."""
    return (
        online_sales.select("id_check", "loaded_at")
        .join(receipts.select("id_check").where(F.col("id_check").isNotNull()), "id_check", "left_anti")
        .groupBy("id_check")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("loaded_at").alias("first_loaded_at"))
    )


def buyer_receipts(client_cards: DataFrame, receipts: DataFrame, online_sales: DataFrame) -> DataFrame:
    """Distinct (push_id, id_check) pairs linking a client to an online receipt."""
    online = receipts.select("id_check", "card_number").where(
        F.col("card_number").isNotNull()
    ).join(online_receipt_ids(online_sales), "id_check", "left_semi").distinct()
    clients = client_cards.select("push_id", "card_number").where(
        F.col("card_number").isNotNull()
    ).distinct()
    return (
        online.join(clients, "card_number")
        .select("push_id", "id_check")
        .distinct()
    )
