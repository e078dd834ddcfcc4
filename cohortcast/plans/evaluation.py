"""What the campaign achieves: how soon newcomers buy, and which lists bring them to it.

All of it rests on the first online purchase of each client
(`operators.buyers.first_online_sale`), one row per buyer.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast.config import STAGE_DAYS
from cohortcast.functions.dates import midnight_before, run_day
from cohortcast.functions.stages import audience_bucket, milestone_stage


def first_registration(client_cards: DataFrame) -> DataFrame:
    """(push_id, registered_at): each client's earliest known registration."""
    return client_cards.where(F.col("createdate").isNotNull()).groupBy("push_id").agg(F.min("createdate").alias("registered_at"))


def first_purchase_curve(client_cards: DataFrame, purchases: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Share of clients still without an online purchase n days after registering (Kaplan-Meier).

    A client counts from its registration day until its first purchase or, without
    one, until as_of; one that bought before registering doesn't count. After the
    clients are grouped by day there is one row per day, so the running sums and
    the product work on as many rows as the longest wait has days.
    """
    end = midnight_before(as_of, 0)
    clients = first_registration(client_cards).where(F.col("registered_at") < end)
    clients = clients.join(purchases.select("push_id", "sale_time"), "push_id", "left")
    clients = clients.where(F.col("sale_time").isNull() | (F.col("sale_time") >= F.col("registered_at")))
    bought = F.coalesce(F.col("sale_time") < end, F.lit(False))
    last = F.when(bought, F.to_date("sale_time")).otherwise(run_day(as_of))
    left = clients.groupBy(F.datediff(last, F.to_date("registered_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("left"), F.sum(bought.cast("long")).alias("buyers")
    )
    days = left.agg(F.max("day").alias("longest")).where("longest IS NOT NULL").select(F.explode(F.sequence(F.lit(0), "longest")).alias("day"))
    every = days.join(left, "day", "left").fillna(0, ["left", "buyers"])
    later = Window.orderBy(F.desc("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return every.withColumn("at_risk", F.sum("left").over(later)).select(
        "day", "at_risk", "buyers", F.product(1 - F.col("buyers") / F.col("at_risk")).over(so_far).alias("share_without")
    )


def chi_square_tail(x: float, freedom: int) -> float:
    """Chance that a chi-square value with this many degrees of freedom is x or more."""
    half = x / 2
    if half <= 0:
        return 1.0
    start = 1 if freedom % 2 else 2
    tail = math.erfc(math.sqrt(half)) if freedom % 2 else math.exp(-half)
    # each two more degrees of freedom add half^(k/2) e^-half / gamma(k/2 + 1)
    return tail + sum(math.exp(k / 2 * math.log(half) - half - math.lgamma(k / 2 + 1)) for k in range(start, freedom, 2))


@F.pandas_udf(T.DoubleType())
def _p_value(statistic: pd.Series, freedom: pd.Series) -> pd.Series:
    return pd.Series([None if s is None or math.isnan(s) else chi_square_tail(s, int(k)) for s, k in zip(statistic, freedom)], dtype="float64")


def offer_test_results(published_lists: DataFrame, purchases: DataFrame) -> DataFrame:
    """Clients, credited buyers and their share per stage and audience list, with a test per stage.

    A client's first purchase is credited to the list it stood on last before it:
    of equal times the largest stage, then the smallest audience. Rows published
    after the purchase don't count. stage_p_value is Pearson's chi-square test of
    whether the audiences of a stage differ by more than chance.
    """
    seen = published_lists.groupBy("stage_day", "audience", "push_id").agg(F.min("published_at").alias("first_at"))
    latest = published_lists.join(purchases.select("push_id", "sale_time"), "push_id").where("published_at <= sale_time")
    credited = latest.groupBy("push_id").agg(
        F.max(F.struct("published_at", "stage_day", (-F.col("audience")).alias("least"))).alias("last")
    )
    buyers = credited.groupBy(F.col("last.stage_day").alias("stage_day"), (-F.col("last.least")).alias("audience")).agg(F.count(F.lit(1)).alias("buyers"))
    counted = seen.join(purchases.select("push_id", "sale_time"), "push_id", "left").where("sale_time IS NULL OR first_at <= sale_time")
    lists = counted.groupBy("stage_day", "audience").agg(F.count(F.lit(1)).alias("clients"))
    lists = lists.join(buyers, ["stage_day", "audience"], "left").fillna(0, ["buyers"])
    # a stage's lists are as many as its audiences
    stage = Window.partitionBy("stage_day")
    share = F.sum("buyers").over(stage) / F.sum("clients").over(stage)
    expected = F.col("clients") * share
    tested = lists.withColumns({"_share": share, "_lists": F.count(F.lit(1)).over(stage), "_off": F.pow(F.col("buyers") - expected, F.lit(2))})
    part = F.col("_off") / (F.col("clients") * F.col("_share") * (1 - F.col("_share")))
    usable = (F.col("_lists") > 1) & (F.col("_share") > 0) & (F.col("_share") < 1)
    statistic = F.sum(F.when(usable, part)).over(stage)
    return tested.withColumn("_statistic", statistic).select(
        "stage_day", "audience", "clients", "buyers", (F.col("buyers") / F.col("clients")).alias("buyer_share"),
        _p_value("_statistic", F.col("_lists") - 1).alias("stage_p_value"),
    )


def campaign_uplift(published_lists: DataFrame, client_cards: DataFrame, purchases: DataFrame, days: int = 3) -> DataFrame:
    """Per stage, how many listed and unlisted clients buy soon after a send they were equally due for.

    A client is due on the run days that lie a milestone after its registration, if
    it hasn't bought before the first lists of that day are published. uplift is the
    difference of both groups' shares of buyers, with its standard error.
    """
    runs = published_lists.groupBy("run_day").agg(F.min("published_at").alias("start"))
    stage = F.explode(F.array(*map(F.lit, STAGE_DAYS))).alias("stage_day")
    due = first_registration(client_cards).select("push_id", F.to_date("registered_at").alias("_day"), stage)
    due = due.withColumn("run_day", F.date_add("_day", F.col("stage_day"))).join(runs, "run_day")
    due = due.join(purchases.select("push_id", "sale_time"), "push_id", "left").where("sale_time IS NULL OR sale_time >= start")
    listed = published_lists.join(runs, "run_day").where("published_at = start").select("run_day", "push_id").distinct().withColumn("_listed", F.lit(True))
    soon = F.coalesce(F.col("sale_time") < F.col("start") + F.make_dt_interval(days=F.lit(days)), F.lit(False))
    on = F.col("_listed").isNotNull()
    counts = due.join(listed, ["run_day", "push_id"], "left").groupBy("stage_day").agg(
        F.count_if(on).alias("listed"), F.count_if(on & soon).alias("listed_buyers"),
        F.count_if(~on).alias("unlisted"), F.count_if(~on & soon).alias("unlisted_buyers"),
    )
    a, b = (F.try_divide(F.col(f"{g}_buyers"), F.col(g)) for g in ("listed", "unlisted"))
    error = F.sqrt(F.try_divide(a * (1 - a), F.col("listed")) + F.try_divide(b * (1 - b), F.col("unlisted")))
    return counts.select("*", (a - b).alias("uplift"), error.alias("uplift_error"))


def published_list_audit(published_lists: DataFrame, client_cards: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Entries of published lists that were wrong by what was known at their publication, one row per reason.

    arrivals: (push_id, loaded_at), when each buyer became known as one. Reasons:
    unknown (no registration), buyer, stage (no registration that many days before
    the run, or no milestone) and audience (not the client's own).
    """
    entries = published_lists.select("run_day", "published_at", "stage_day", "audience", "push_id").distinct()
    known = client_cards.select("push_id").distinct().withColumn("_known", F.lit(True))
    days = client_cards.select("push_id", F.to_date("createdate").alias("_day")).where(F.col("_day").isNotNull()).distinct().withColumn("_on_day", F.lit(True))
    found = (
        entries.withColumn("_day", F.date_sub("run_day", F.col("stage_day")))
        .join(known, "push_id", "left")
        .join(days, ["push_id", "_day"], "left")
        .join(arrivals.select("push_id", "loaded_at"), "push_id", "left")
    )
    reasons = {
        "unknown": F.col("_known").isNull(),
        "buyer": F.col("loaded_at") < F.col("published_at"),
        "stage": milestone_stage("stage_day").isNull() | (F.col("_known").isNotNull() & F.col("_on_day").isNull()),
        "audience": F.col("audience") != audience_bucket("push_id"),
    }
    reason = F.explode(F.array_compact(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in reasons.items()])))
    return found.select(*entries.columns, reason.alias("reason"))


def first_basket_products(client_cards: DataFrame, receipts: DataFrame, online_sales: DataFrame) -> DataFrame:
    """Products of clients' first and second online orders, with the share of clients who took them.

    Orders are ranked by their earliest sale time, then by receipt. Spark keeps the
    two first ranks of each client before it shuffles, so a card with very many
    orders doesn't meet in one task.
    """
    orders = online_sales.groupBy("id_check").agg(F.min("sale_time").alias("sale_time"))
    cards = receipts.select("id_check", "card_number").where(F.col("card_number").isNotNull())
    owned = orders.join(cards, "id_check").join(client_cards.select("push_id", "card_number"), "card_number")
    rank = F.dense_rank().over(Window.partitionBy("push_id").orderBy("sale_time", "id_check"))
    baskets = owned.select("push_id", "id_check", "sale_time").withColumn("basket", rank).where(F.col("basket") <= 2)
    baskets = baskets.select("push_id", "id_check", "basket").distinct()
    product = F.upper(F.trim("sku"))
    lines = online_sales.select("id_check", product.alias("product")).where(F.col("product") != "").distinct()
    taken = baskets.join(lines, "id_check").groupBy("product").agg(
        F.count_if(F.col("basket") == 1).alias("first_clients"), F.count_if(F.col("basket") == 2).alias("second_clients")
    )
    clients = baskets.agg(F.count_if(F.col("basket") == 1).alias("_first"), F.count_if(F.col("basket") == 2).alias("_second"))  # one row
    return taken.withColumn("_one", F.lit(1)).join(F.broadcast(clients.withColumn("_one", F.lit(1))), "_one").select(
        "product", "first_clients", "second_clients",
        F.try_divide("first_clients", "_first").alias("first_share"), F.try_divide("second_clients", "_second").alias("second_share"),
    )


def won_buyer_retention(
    published_lists: DataFrame, client_cards: DataFrame, receipts: DataFrame, online_sales: DataFrame, as_of: dt.date | str, days: int = 3
) -> DataFrame:
    """Per week after the first online purchase, how many buyers come back, for those won by a list and for the others.

    A buyer is won if it stood on a list published at most `days` days before its
    first purchase. Clients who bought before they registered don't count, nor do
    those whose registration time is unknown or whose first purchase lies less than
    `days` days after the very first list. A week counts once it has passed by as_of.

    Purchases are summed per card and date before cards meet clients, so a card with
    very many receipts is one row a date by then, and a client's purchases are a list
    of at most as many entries as the tables span dates.
    """
    orders = online_sales.groupBy("id_check").agg(F.min("sale_time").alias("sale_time"))
    paid = receipts.where(F.col("card_number").isNotNull()).groupBy("id_check", "card_number").agg(F.max("total").alias("total"))
    by_card = orders.join(paid, "id_check").groupBy("card_number", F.to_date("sale_time").alias("date")).agg(
        F.min("sale_time").alias("sale_time"), F.sum("total").alias("total")
    )
    owners = client_cards.select("card_number", "push_id").distinct()
    bought = by_card.join(owners, "card_number").groupBy("push_id").agg(
        F.min("sale_time").alias("first_at"), F.collect_list(F.struct("date", "total")).alias("purchases")
    )

    span = F.make_dt_interval(days=F.lit(days))
    start = published_lists.select(F.min("published_at")).scalar()
    buyers = bought.where(F.col("first_at") >= start + span).join(first_registration(client_cards), "push_id").where("first_at >= registered_at")
    listed = published_lists.groupBy("push_id").agg(F.collect_set("published_at").alias("sent"))
    won = F.exists("sent", lambda at: (at < F.col("first_at")) & (F.col("first_at") <= at + span))
    first_date = F.to_date("first_at")
    weeks = F.floor((F.datediff(run_day(as_of), first_date) - 1) / 7).cast("int")
    buyers = buyers.join(listed, "push_id", "left").select(F.coalesce(won, F.lit(False)).alias("won"), "purchases", first_date.alias("first_date"), weeks.alias("weeks"))
    each = buyers.where("weeks > 0").select("won", "purchases", "first_date", F.explode(F.sequence(F.lit(1), "weeks")).alias("week"))
    again = F.filter("purchases", lambda p: F.ceil(F.datediff(p["date"], F.col("first_date")) / 7) == F.col("week"))
    each = each.select("won", "week", again.alias("again"))
    return each.groupBy("won", "week").agg(
        F.count(F.lit(1)).alias("clients"),
        F.count_if(F.size("again") > 0).alias("returned"),
        F.sum(F.aggregate("again", F.lit(0.0), lambda total, p: total + p["total"])).alias("revenue"),
    )
