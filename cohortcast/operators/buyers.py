"""Online buyers: who bought online, and excluding them with NOT IN semantics.

A buyer is a client id with a registered card that appears on a receipt whose
id_check has at least one online sale line. Dates play no part: the whole
history of all cards counts, whether or not the card row is in a round's window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def online_receipt_ids(online_sales: DataFrame) -> DataFrame:
    """Distinct id_check values that have at least one online sale line."""
    return online_sales.select("id_check").where(F.col("id_check").isNotNull()).distinct()


def online_cards(receipts: DataFrame, online_sales: DataFrame) -> DataFrame:
    """Distinct cards used on at least one online receipt.

    Two semi joins instead of the fan-out chain: the till card that carries a
    large share of receipts collapses to one row in the map-side partial
    aggregate before any shuffle on card_number.
    """
    return (
        receipts.select("id_check", "card_number")
        .join(online_receipt_ids(online_sales), "id_check", "left_semi")
        .select("card_number")
        .where(F.col("card_number").isNotNull())
        .distinct()
    )


def distinct_buyers(client_cards: DataFrame, receipts: DataFrame, online_sales: DataFrame) -> DataFrame:
    """One row per buyer id, including a NULL row when a NULL id holds a bought card."""
    return (
        client_cards.select("push_id", "card_number")
        .join(online_cards(receipts, online_sales), "card_number", "left_semi")
        .select("push_id")
        .distinct()
    )


def first_online_sale(client_cards: DataFrame, receipts: DataFrame, online_sales: DataFrame, time: str = "sale_time") -> DataFrame:
    """(push_id, <time>): per buyer, the earliest `time` of the sale lines on receipts of its cards.

    sale_time gives the first purchase, loaded_at when the client became known
    as a buyer. Lines are reduced to receipts and receipts to cards before they
    meet the clients, so a card with very many receipts is one row by then.
    """
    lines = online_sales.where(F.col("id_check").isNotNull()).groupBy("id_check").agg(F.min(time).alias(time))
    cards = receipts.select("id_check", "card_number").where(F.col("card_number").isNotNull())
    cards = cards.join(lines, "id_check").groupBy("card_number").agg(F.min(time).alias(time))
    return client_cards.select("push_id", "card_number").join(cards, "card_number").groupBy("push_id").agg(F.min(time).alias(time))


def buyer_checks(client_cards: DataFrame, receipts: DataFrame, online_sales: DataFrame) -> DataFrame:
    """Client row x receipt x online sale line chain: (push_id, createdate, id_check).

    Repeats in any input multiply the output, as in the plain three-way join.
    Receipts are first joined to sale lines on id_check (not skewed), then to
    client rows on card_number, an inner join whose hot cards adaptive execution
    splits on either side.
    """
    lines = online_sales.select("id_check").where(F.col("id_check").isNotNull())
    online_receipts = receipts.select("id_check", "card_number").where(
        F.col("card_number").isNotNull()
    ).join(lines, "id_check", "inner")
    clients = client_cards.select("push_id", "card_number", "createdate").where(
        F.col("card_number").isNotNull()
    )
    return online_receipts.join(clients, "card_number").select("push_id", "createdate", "id_check")


def client_checks(client_cards: DataFrame, receipts: DataFrame) -> DataFrame:
    """Every client row with each receipt of its card; clients without receipts kept once.

    An inner join, whose hot cards adaptive execution can split, and the client
    rows whose card has no receipt. An outer join would keep it from splitting
    the receipts' side.
    """
    clients = client_cards.select("push_id", "card_number", "createdate")
    checks = receipts.select("card_number", "id_check", "check_time").where(F.col("card_number").isNotNull())
    without = clients.join(checks.select("card_number").distinct(), "card_number", "left_anti")
    columns = ["push_id", "card_number", "createdate", "id_check", "check_time"]
    return clients.join(checks, "card_number").select(columns).unionByName(without, allowMissingColumns=True)


def exclude_buyers(df: DataFrame, buyers: DataFrame, null_aware: bool = True, key: str = "push_id") -> DataFrame:
    """Rows of `df` whose `key` is not a buyer.

    null_aware=True follows SQL `key NOT IN (SELECT push_id FROM buyers)`: a NULL
    buyer id empties the result, and a NULL `key` survives only when there are no
    buyers. It is planned as a shuffle anti join plus a one-row summary of the
    buyer set (non-NULL count, any NULL id) joined by broadcast, not as Spark's
    null-aware anti join, which would broadcast the ever-growing buyer set.
    The summary is one global aggregate, so it has exactly one row.
    null_aware=False is the plain anti join: NULL keys always stay and NULL
    buyers exclude nothing.
    """
    ids = buyers.select(F.col("push_id").alias(key))
    known = ids.where(F.col(key).isNotNull())
    kept = df.join(known, key, "left_anti")
    if not null_aware:
        return kept
    # One-row summary: how many non-NULL buyers (planned from the same subplan
    # as the anti join's right side, so its shuffle is reused) and whether a
    # NULL buyer exists (a scan of the few NULL-id rows).
    marks = known.select(F.lit(1).alias("_known"), F.lit(0).alias("_null")).unionByName(
        ids.where(F.col(key).isNull()).select(F.lit(0).alias("_known"), F.lit(1).alias("_null"))
    )
    summary = marks.agg(
        F.coalesce(F.sum("_known"), F.lit(0)).alias("_n_buyers"),
        F.coalesce(F.max("_null") == 1, F.lit(False)).alias("_null_buyer"),
        F.lit(1).alias("_one"),
    )
    guarded = kept.withColumn("_one", F.lit(1)).join(F.broadcast(summary), "_one", "inner")
    keep = ~F.col("_null_buyer") & ((F.col("_n_buyers") == 0) | F.col(key).isNotNull())
    return guarded.where(keep).drop("_one", "_n_buyers", "_null_buyer")


def buyer_overlap_audit(df: DataFrame, checks: DataFrame) -> DataFrame:
    """Rows of `df` that belong to buyers, with the buyer's registration and receipt.

    `checks` is the output of buyer_checks. Empty for a correct recipient list.
    """
    b = checks.select(
        "push_id", F.col("createdate").alias("buyer_createdate"), "id_check"
    )
    audited = df.select("push_id", "createdate")
    # Only buyer rows of audited ids can match; for a recipient list that is
    # almost nothing, so the fan-out join below works on a small remainder.
    relevant = b.join(audited.select("push_id"), "push_id", "left_semi")
    # An inner sort-merge join: adaptive execution splits the partition of a
    # hot id (the till card's owner) on the buyer side and replicates the few
    # matching audited rows, so no detection pass over the buyer rows is needed.
    return relevant.join(audited, "push_id", "inner").select(
        "push_id", "createdate", "buyer_createdate", "id_check"
    )
