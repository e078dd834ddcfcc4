"""Results of the campaign on small hand-worked examples, and the purchase model against what then happened."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from cohortcast.config import SALE_LINES_SCHEMA
from cohortcast.jobs import buyers, campaign, evaluation
from cohortcast.operators.buyers import distinct_buyers
from cohortcast.plans.buyer_table import BuyerTable
from cohortcast.plans.evaluation import chi_square_tail, first_purchase_curve, offer_test_results, won_buyer_retention
from cohortcast.plans.propensity import first_purchase_propensity
from cohortcast.sources.tables import CampaignTables, read_table
from tests.builders import tables, ts
from tests.helpers import rows

LISTS = "run_day date, published_at timestamp_ntz, stage_day int, audience int, push_id long"


def test_curve_with_clients_still_waiting(spark):
    cards = [
        (1, 1, ts("2024-05-30 10:00")),  # buys after two days
        (2, 2, ts("2024-05-30 12:00")),  # still waiting after two days
        (3, 3, ts("2024-05-28 00:00")),  # buys on the day it registers
        (4, 4, ts("2024-05-28 09:00")),  # buys after the last day: still waiting after four
        (5, 5, ts("2024-05-20 09:00")),  # bought before registering: doesn't count
        (6, 6, None),
        (7, 7, ts("2024-06-01 00:00")),  # registers too late
    ]
    purchases = [(1, ts("2024-05-31 23:59")), (3, ts("2024-05-28 00:00")), (4, ts("2024-06-01 00:00")), (5, ts("2024-05-19 09:00"))]
    t = tables(spark, cards)
    bought = spark.createDataFrame(purchases, "push_id long, sale_time timestamp_ntz")
    got = first_purchase_curve(t.client_cards, bought, "2024-06-01").orderBy("day").collect()
    assert [tuple(r)[:3] for r in got] == [(0, 4, 1), (1, 3, 1), (2, 2, 0), (3, 1, 0), (4, 1, 0)]
    assert [r.share_without for r in got] == pytest.approx([3 / 4, 1 / 2, 1 / 2, 1 / 2, 1 / 2])
    assert first_purchase_curve(t.client_cards.limit(0), bought, "2024-06-01").count() == 0


def test_offer_test_credits_the_latest_list(spark):
    day, noon, later = dt.date(2024, 5, 1), ts("2024-05-01 12:00"), ts("2024-05-02 12:00")
    lists = [
        (day, noon, 1, 1, 10), (day, noon, 1, 1, 10),  # the same row twice
        (day, noon, 3, 2, 10), (day, noon, 3, 1, 10),  # a tie: the largest stage, then the smallest audience
        (day, later, 1, 2, 10),  # after the purchase
        (day, noon, 1, 1, 11), (day, noon, 1, 2, 12), (day, noon, 1, 2, 13),
        (day, later, 1, 1, 13),  # 13 buys at this very moment: the list counts
        (day, noon, 6, 1, 12),
    ]
    bought = spark.createDataFrame([(10, ts("2024-05-02 00:00")), (13, later), (99, later)], "push_id long, sale_time timestamp_ntz")
    got = {(r[0], r[1]): tuple(r)[2:] for r in offer_test_results(spark.createDataFrame(lists, LISTS), bought).collect()}
    # stage 1: 1 of 3 clients against 0 of 2; expected buyers 0.6 and 0.4
    p1 = math.erfc(math.sqrt((0.4**2 / (3 * 0.2 * 0.8) + 0.4**2 / (2 * 0.2 * 0.8)) / 2))
    assert got[1, 1] == (3, 1, pytest.approx(1 / 3), pytest.approx(p1))
    assert got[1, 2] == (2, 0, 0.0, pytest.approx(p1))
    assert got[3, 1][:2] == (1, 1) and got[3, 2][:2] == (1, 0)
    assert got[6, 1] == (1, 0, 0.0, None)
    assert len(got) == 5


def test_retention_of_won_buyers(spark):
    day = dt.date(2024, 4, 1)
    lists = [(day, ts("2024-04-01 10:00"), 1, 1, 90), (day, ts("2024-05-01 10:00"), 1, 1, 1), (day, ts("2024-05-01 10:00"), 1, 1, 2), (day, ts("2024-05-02 10:00"), 1, 1, 3)]
    start = ts("2024-03-01 00:00")
    cards = [(1, 1, start), (1, 11, None), (2, 2, start), (3, 3, start), (4, 4, ts("2024-05-03 00:00")), (5, 5, None)]
    sales = {  # receipt: (card, time)
        10: (1, "2024-05-04 10:00"),  # exactly three days after the list: won
        11: (11, "2024-05-05 00:00"), 12: (1, "2024-05-11 23:00"),  # both in week 1
        13: (1, "2024-05-12 00:00"),  # week 2
        20: (2, "2024-05-04 10:01"),  # a minute too late to be won
        21: (2, "2024-05-04 23:00"),  # on the date of the first purchase: in no week
        30: (3, "2024-05-02 10:00"), 31: (3, "2024-05-20 10:00"),  # at the moment of the list: not before it; week 3
        40: (4, "2024-05-02 23:00"), 50: (5, "2024-05-10 10:00"),  # before registering; registration unknown
    }
    t = tables(spark, cards, [(c, card) for c, (card, _) in sales.items()])
    lines = [(c, n, "SKU-1", 1, 1.0, ts(at) + dt.timedelta(hours=n - 1), ts(at), None) for c, (_, at) in sales.items() for n in (1, 1)]
    got = won_buyer_retention(spark.createDataFrame(lists, LISTS), t.client_cards, t.receipts, spark.createDataFrame(lines, SALE_LINES_SCHEMA), "2024-05-25")
    assert rows(got) == rows([
        (True, 1, 1, 1, 20.0), (True, 2, 1, 1, 10.0),  # week 3 ends on the day of the run
        (False, 1, 2, 0, 0.0), (False, 2, 2, 0, 0.0), (False, 3, 1, 1, 10.0),
    ])


def test_chi_square_tail_against_tables():
    for x, freedom, p in ((3.841459, 1, 0.05), (5.991465, 2, 0.05), (9.487729, 4, 0.05), (13.276704, 4, 0.01), (11.070498, 5, 0.05)):
        assert chi_square_tail(x, freedom) == pytest.approx(p, abs=1e-6)
    assert chi_square_tail(0.0, 3) == 1.0


def test_propensity_ranks_those_who_then_buy(spark, data_root):
    folder, cut = f"{data_root}/sf0.1", dt.date(2024, 5, 1)
    scores = evaluation.first_purchase_propensity_job(spark, folder, cut).toPandas()
    con = duckdb.connect()
    for name in ("client_cards", "receipts", "online_sales"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    truth = con.execute("""
        SELECT c.push_id, coalesce(min(s.sale_time) < TIMESTAMP '2024-05-31', false) AS buys
        FROM (SELECT * FROM client_cards WHERE createdate < TIMESTAMP '2024-05-01') c
        LEFT JOIN receipts r ON c.card_number = r.card_number LEFT JOIN online_sales s ON r.id_check = s.id_check
        GROUP BY c.push_id HAVING min(s.sale_time) IS NULL OR min(s.sale_time) >= TIMESTAMP '2024-05-01'""").df()
    both = truth.merge(scores, on="push_id", how="outer", indicator=True)
    assert (both["_merge"] == "both").all()
    rank, buys = both["score"].rank(), both["buys"].astype(bool)
    n = buys.sum()
    assert n >= 50
    assert (rank[buys].sum() - n * (n + 1) / 2) / (n * (len(buys) - n)) >= 0.6
    assert 0.5 <= both["score"].mean() / buys.mean() <= 2


def test_propensity_knows_nothing_of_later_days(spark, data_root):
    t, cut = CampaignTables.load(spark, f"{data_root}/sf0.01"), dt.date(2024, 5, 1)
    end = F.lit(cut).cast("timestamp_ntz")
    full = first_purchase_propensity(t.client_cards, t.receipts, t.online_sales, cut)
    past = first_purchase_propensity(
        t.client_cards.where(F.col("createdate") < end), t.receipts.where(F.col("check_time") < end), t.online_sales.where(F.col("sale_time") < end), cut
    )
    assert rows(full) == rows(past)
    nothing = first_purchase_propensity(t.client_cards.limit(0), t.receipts, t.online_sales, cut)
    assert nothing.count() == 0


def test_buyer_table_over_deliveries_in_any_order(spark, odd_dir, scratch):
    expected = duckdb.sql(buyers.BUYER_TABLE_UPKEEP_SQL.replace("client_cards c", f"'{odd_dir}/client_cards.parquet' c").replace("receipts r", f"'{odd_dir}/receipts.parquet' r").replace("online_sales s", f"'{odd_dir}/online_sales.parquet' s")).fetchall()
    days = [None, "2024-01-10", "2024-04-20", "2024-05-20", None]
    spans = [(a and dt.date.fromisoformat(a) + dt.timedelta(days=1), b) for a, b in zip(days, days[1:])]
    for i in (2, 0, 3, 2, 1):  # not in order, and one of them twice
        got = buyers.buyer_table_upkeep_job(spark, odd_dir, *spans[i], state_dir=f"{scratch}/state")
    assert rows(got) == rows(expected)
    tables_ = [read_table(spark, odd_dir, n) for n in ("client_cards", "receipts", "online_sales")]
    assert sorted(r.push_id for r in got.collect()) == sorted(r.push_id for r in distinct_buyers(*tables_).collect())


def _delivery(spark, cards=(), receipts=(), lines=()):
    def made(rows_, schema):
        return spark.createDataFrame([(*r[:-1], dt.date.fromisoformat(r[-1])) for r in rows_], schema)

    return made(cards, "push_id long, card_number long, day date"), made(receipts, "id_check long, card_number long, day date"), made(lines, "id_check long, day date")


def test_buyer_table_continues_after_a_stop(spark, scratch, monkeypatch):
    def read():
        return rows(BuyerTable(spark, f"{scratch}/buyers").read())

    table = BuyerTable(spark, f"{scratch}/buyers")
    table.add(*_delivery(spark, lines=[(7, "2024-05-01")], cards=[(1, 100, "2024-05-01"), (None, 300, "2024-05-01")]))
    assert read() == []
    delivery = _delivery(spark, receipts=[(7, 100, "2024-05-03"), (8, 200, "2024-05-03"), (9, None, "2024-05-03")])
    stored, real = [], BuyerTable._store

    def stopping(self, table_, rows_):
        if len(stored) == 2:
            raise KeyboardInterrupt
        stored.append(table_)
        real(self, table_, rows_)

    monkeypatch.setattr(BuyerTable, "_store", stopping)
    with pytest.raises(KeyboardInterrupt):
        table.add(*delivery)
    monkeypatch.setattr(BuyerTable, "_store", real)
    BuyerTable(spark, f"{scratch}/buyers").add(*delivery)
    assert read() == [(1, dt.date(2024, 5, 3))]
    # the card of receipt 8 is registered months later, its sale line arrives later still
    table.add(*_delivery(spark, cards=[(2, 200, "2024-08-01")]))
    table.add(*_delivery(spark, lines=[(8, "2024-09-01")]))
    # a line that was overlooked shows that client 1 was known earlier? No: its receipt came on 05-03
    table.add(*_delivery(spark, lines=[(7, "2024-04-01")]))
    assert read() == [(1, dt.date(2024, 5, 3)), (2, dt.date(2024, 9, 1))]


def test_daily_runs_know_only_what_had_arrived(spark, scratch):
    t = tables(spark, [(11, 11, ts("2024-05-30 10:00"))], receipts=[(5, 11)], registry=[])
    line = (5, 1, "SKU-1", 1, 10.0, ts("2024-05-31 09:00"), ts("2024-06-01 15:00"), None)
    for name, df in (
        ("client_cards", t.client_cards), ("receipts", t.receipts), ("push_registry", t.push_registry), ("offer_grid", t.offer_grid),
        ("online_sales", spark.createDataFrame([line], SALE_LINES_SCHEMA)),
    ):
        df.write.parquet(f"{scratch}/tables/{name}.parquet")
    run = lambda a, b, state: rows(campaign.campaign_daily_operation_job(spark, f"{scratch}/tables", a, b, f"{scratch}/{state}").select("run_date", "round_no", "push_id", "stage_day"))
    # due at ages 1 (05-31) and 3 (06-02); the sale line arrives on 06-01
    whole = run("2024-05-31", "2024-06-02", "one")
    assert whole == [(dt.date(2024, 5, 31), 1, 11, 1)]
    parts = [run(d, d, "two") for d in ("2024-05-31", "2024-06-01", "2024-06-02", "2024-06-02")]
    assert sum(parts[:3], []) == whole and parts[3] == parts[2]
