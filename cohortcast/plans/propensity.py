"""How likely clients are to make their first online purchase within a month.

A logistic regression learns from earlier months: at each of a few earlier days,
clients without a purchase are described by what was known that day and labelled
by whether they bought in the `HORIZON` days that followed. All of that ends
before the day that is scored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.config import as_date
from cohortcast.functions.dates import midnight_before
from cohortcast.operators.buyers import first_online_sale

HORIZON = 30
#: How many earlier months the model learns from.
MONTHS = 3
FEATURES = ["cards", "receipts", "recent_receipts", "online_store_receipts", "receipt_age", "no_receipt"]


def known_by(client_cards: DataFrame, receipts: DataFrame, days: list[dt.date], online_store: int = 999) -> DataFrame:
    """(push_id, day, *FEATURES): every client registered before each of the days, by the receipts before it.

    Receipts are summed up per card for all days at once, so a card with very
    many receipts is one row before it meets its clients.
    """
    sums = []
    for day in days:
        before = F.col("check_time") < midnight_before(day, 0)
        recent = before & (F.col("check_time") >= midnight_before(day, HORIZON))
        sums.append(
            F.struct(
                F.lit(day).alias("day"), F.count_if(before).alias("n"), F.count_if(recent).alias("recent"),
                F.count_if(before & (F.col("store_id") == online_store)).alias("online"),
                F.max(F.when(before, F.col("check_time"))).alias("last"),
            )
        )
    per_card = receipts.where(F.col("card_number").isNotNull()).groupBy("card_number").agg(F.array(*sums).alias("days"))
    clients = client_cards.groupBy("push_id", "card_number").agg(F.min("createdate").alias("createdate"))
    with_card = clients.where(F.col("card_number").isNotNull()).join(per_card, "card_number", "left")
    every = with_card.unionByName(clients.where(F.col("card_number").isNull()), allowMissingColumns=True)
    none = F.array(*[F.struct(F.lit(d).alias("day"), *(F.lit(0).cast("long").alias(c) for c in ("n", "recent", "online")), F.lit(None).cast("timestamp_ntz").alias("last")) for d in days])
    rows = every.select("push_id", "card_number", "createdate", F.explode(F.coalesce("days", none)).alias("of"))
    rows = rows.where(F.col("createdate") < F.col("of.day").cast("timestamp_ntz"))
    wait = F.datediff(F.col("day"), F.to_date(F.max("of.last")))
    return rows.groupBy("push_id", F.col("of.day").alias("day")).agg(
        F.count("card_number").cast("double").alias("cards"),
        F.log1p(F.sum("of.n")).alias("receipts"),
        F.log1p(F.sum("of.recent")).alias("recent_receipts"),
        F.log1p(F.sum("of.online")).alias("online_store_receipts"),
        F.log1p(F.coalesce(wait, F.lit(0))).alias("receipt_age"),
        F.max("of.last").isNull().cast("double").alias("no_receipt"),
    )


def first_purchase_propensity(client_cards: DataFrame, receipts: DataFrame, online_sales: DataFrame, cut: dt.date | str) -> DataFrame:
    """(push_id, score) of every client registered before `cut` that had not bought online by then.

    Nothing that happened on or after that day has a part in a score. Without an
    earlier month to learn from, the score is 0.
    """
    cut = as_date(cut)
    end = midnight_before(cut, 0)
    cards, lines = client_cards.where(F.col("createdate") < end), online_sales.where(F.col("sale_time") < end)
    bought = first_online_sale(cards, receipts, lines)
    days = [cut - dt.timedelta(days=HORIZON * i) for i in range(MONTHS + 1)]
    known = known_by(cards, receipts.where(F.col("check_time") < end), days)
    rows = known.join(bought, "push_id", "left").where(F.col("sale_time").isNull() | (F.col("sale_time") >= F.col("day").cast("timestamp_ntz")))
    soon = F.col("sale_time") < F.date_add("day", HORIZON).cast("timestamp_ntz")
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    rows = rows.select("push_id", "day", "features", F.coalesce(soon, F.lit(False)).cast("double").alias("label")).checkpoint(eager=True)
    earlier, now = rows.where(F.col("day") < F.lit(cut)), rows.where(F.col("day") == F.lit(cut))
    if earlier.isEmpty():
        return now.select("push_id", F.lit(0.0).alias("score"))
    model = LogisticRegression(regParam=1e-4).fit(earlier)
    return model.transform(now).select("push_id", vector_to_array("probability")[1].alias("score"))
