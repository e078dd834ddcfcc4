"""Streaming jobs over several arriving files, including a restart midway."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortcast.config import SALE_LINES_SCHEMA
from cohortcast.jobs.streams import LIVE_SEND_RESULTS_SQL
from cohortcast.operators.buyers import distinct_buyers
from cohortcast.operators.quality import dedup_sale_lines
from cohortcast.sources.tables import CampaignTables
from cohortcast.streaming import jobs as S
from cohortcast.streaming.sends import SendResults
from cohortcast.streaming.sources import published_list_stream, sale_line_stream
from tests.helpers import duck, rows

N_FILES = 4


@pytest.fixture(scope="module")
def landing(spark, odd_dir, tmp_path_factory):
    """The odd sale lines cut into arrival-ordered files, as a warehouse would land them."""
    root = tmp_path_factory.mktemp("landing")
    lines = spark.read.schema(SALE_LINES_SCHEMA).parquet(f"{odd_dir}/online_sales.parquet")
    cut = lines.withColumn("_part", F.ntile(N_FILES).over(_arrival_window()))
    parts = []
    for i in range(1, N_FILES + 1):
        path = str(root / f"part{i}")
        cut.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        parts.append(path)
    return parts, lines


def _arrival_window():
    from pyspark.sql import Window

    return Window.orderBy("loaded_at", "id_check", "line_no")


def _feed(spark, parts, folder, upto):
    """Copies the first `upto` landed files into the stream folder."""
    for i, p in enumerate(parts[:upto]):
        spark.read.parquet(p).coalesce(1).write.mode("ignore").parquet(f"{folder}/f{i}")


def test_ingest_is_exactly_once_across_restart(spark, landing, scratch):
    parts, lines = landing
    folder = f"{scratch}/incoming"
    paths = S.StreamPaths(f"{scratch}/ck", f"{scratch}/clean")
    _feed(spark, parts, folder, 2)
    S.ingest_sale_lines(sale_line_stream(spark, f"{folder}/*", 1), paths)
    _feed(spark, parts, folder, N_FILES)
    S.ingest_sale_lines(sale_line_stream(spark, f"{folder}/*", 1), paths)
    assert rows(S.read_clean_sale_lines(spark, paths.output)) == rows(dedup_sale_lines(lines))


def test_buyer_set_and_withdrawals(spark, landing, odd_dir, scratch):
    parts, _ = landing
    folder = f"{scratch}/incoming"
    _feed(spark, parts, folder, N_FILES)
    t = CampaignTables.load(spark, odd_dir)
    paths = S.StreamPaths(f"{scratch}/ck_b", f"{scratch}/buyers")
    S.record_online_receipts(sale_line_stream(spark, f"{folder}/*", 1), paths)
    got = S.read_buyer_set(spark, paths.output, t.client_cards, t.receipts)
    exact = distinct_buyers(t.client_cards, t.receipts, t.online_sales)
    assert sorted(r.push_id for r in got.collect()) == sorted(r.push_id for r in exact.collect())


def test_lateness_keeps_latest_figures(spark, landing, scratch):
    parts, lines = landing
    folder = f"{scratch}/incoming"
    _feed(spark, parts, folder, N_FILES)
    paths = S.StreamPaths(f"{scratch}/ck_l", f"{scratch}/late")
    S.monitor_lateness(sale_line_stream(spark, f"{folder}/*", 1), paths)
    got = {r.sale_date: (r.lines, r.late_lines) for r in S.read_lateness(spark, paths.output).collect()}
    exp = {
        r.d: (r.n, r.late)
        for r in lines.groupBy(F.to_date("sale_time").alias("d"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum((F.col("loaded_at") > F.col("sale_time") + F.expr("INTERVAL 24 HOURS")).cast("long")).alias("late"),
        )
        .collect()
    }
    assert got == exp


def test_daily_buyers_across_restart(spark, landing, odd_dir, scratch):
    parts, lines = landing
    folder = f"{scratch}/incoming"
    t = CampaignTables.load(spark, odd_dir)
    paths = S.StreamPaths(f"{scratch}/ck_d", f"{scratch}/daily")
    _feed(spark, parts, folder, 1)
    S.record_online_receipts(sale_line_stream(spark, f"{folder}/*", 1), paths)
    _feed(spark, parts, folder, N_FILES)
    S.record_online_receipts(sale_line_stream(spark, f"{folder}/*", 1), paths)
    got = {r.sale_date: (r.buyers, r.lines) for r in S.read_daily_buyers(spark, paths.output, t.client_cards, t.receipts).collect()}
    cards = t.client_cards.select("card_number", "push_id")
    owners = t.receipts.select("id_check", "card_number").join(cards, "card_number").select("id_check", "push_id").distinct()
    linked = lines.join(owners, "id_check").withColumn("d", F.to_date("sale_time"))
    buyers = {r.d: r.n for r in linked.groupBy("d").agg(F.count_distinct("push_id").alias("n")).collect()}
    counted = (
        lines.join(owners.select("id_check").distinct(), "id_check", "left_semi")
        .groupBy(F.to_date("sale_time").alias("d"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    exp = {r.d: (buyers[r.d], r.n) for r in counted.collect()}
    assert got == exp


def test_withdrawals_leave_the_full_table_recipients(spark, landing, odd_dir, scratch):
    from cohortcast.plans.rounds import round1_recipients

    parts, _ = landing
    folder = f"{scratch}/incoming"
    _feed(spark, parts, folder, N_FILES)
    t = CampaignTables.load(spark, odd_dir)
    start = round1_recipients(t.with_online_sales(spark.createDataFrame([], SALE_LINES_SCHEMA)), "2024-06-01")
    paths = S.StreamPaths(f"{scratch}/ck_w", f"{scratch}/withdrawn")
    S.record_online_receipts(sale_line_stream(spark, f"{folder}/*", 1), paths)
    got = S.current_recipients(start.checkpoint(eager=True), S.read_buyer_set(spark, paths.output, t.client_cards, t.receipts))
    assert rows(got) == rows(round1_recipients(t, "2024-06-01"))


def test_day_run_with_streamed_buyer_set(spark, landing, odd_dir, scratch):
    from cohortcast.plans.campaign import run_day
    from cohortcast.plans.reports import day_recipients
    from cohortcast.sources.registry import RegistryStore

    parts, _ = landing
    folder = f"{scratch}/incoming"
    _feed(spark, parts, folder, N_FILES)
    t = CampaignTables.load(spark, odd_dir)
    paths = S.StreamPaths(f"{scratch}/ck_s", f"{scratch}/buyers")
    S.record_online_receipts(sale_line_stream(spark, f"{folder}/*", 2), paths)
    reg = RegistryStore(spark, f"{scratch}/registry")
    reg.seed_from(t.push_registry)
    day = run_day(
        t, reg, f"{scratch}/l1", f"{scratch}/l2", "2024-06-01", buyers=S.read_buyer_set(spark, paths.output, t.client_cards, t.receipts)
    )
    assert rows(day) == rows(day_recipients(t, "2024-06-01"))


def test_late_card_and_late_receipt_make_buyers(spark, odd_dir, scratch):
    """A card registered after its purchase, and a receipt that arrives after its sale line (made-up rows)."""
    t = CampaignTables.load(spark, odd_dir)
    day = dt.datetime(2024, 5, 30, 12)
    line = [(1, 1, "SKU-1", 1, 9.0, day, day, None), (2, 1, "SKU-1", 1, 9.0, day, day, None)]
    sales = spark.createDataFrame(line, SALE_LINES_SCHEMA)
    sales.write.parquet(f"{scratch}/incoming/f0")
    paths = S.StreamPaths(f"{scratch}/ck", f"{scratch}/buyers")
    S.record_online_receipts(sale_line_stream(spark, f"{scratch}/incoming/*", 1), paths)
    receipt = [(1, 50, day, 999, 9.0)]
    early = spark.createDataFrame(receipt, t.receipts.schema), spark.createDataFrame([], t.client_cards.schema)
    assert S.read_buyer_set(spark, paths.output, early[1], early[0]).count() == 0
    receipts = spark.createDataFrame([*receipt, (2, 60, day, 999, 9.0)], t.receipts.schema)
    cards = spark.createDataFrame([(50, 50, day), (60, 60, day), (70, 70, day)], t.client_cards.schema)
    got = S.read_buyer_set(spark, paths.output, cards, receipts)
    assert sorted(r.push_id for r in got.collect()) == [50, 60] == sorted(r.push_id for r in distinct_buyers(cards, receipts, sales).collect())


def test_send_results_after_a_stop_between_facts_and_results(spark, landing, odd_dir, scratch, monkeypatch):
    """Sale lines come before, with and after the lists; one batch stops after its facts are stored."""
    parts, _ = landing
    t = CampaignTables.load(spark, odd_dir)
    lists = spark.read.parquet(f"{odd_dir}/published_lists.parquet")
    late = F.col("push_id") % 2 == 0  # cuts every list in two
    results = SendResults(spark, S.StreamPaths(f"{scratch}/ck_r", f"{scratch}/results"))

    def follow():
        arrived = published_list_stream(spark, f"{scratch}/lists/*", 1), sale_line_stream(spark, f"{scratch}/incoming/*", 1)
        results.follow(*arrived, t.client_cards, t.receipts)

    def expected(half):
        con = duck(odd_dir)
        con.execute(f"CREATE OR REPLACE VIEW published_lists AS SELECT * FROM '{scratch}/lists/{half}/*.parquet'")
        con.execute(f"CREATE OR REPLACE VIEW online_sales AS SELECT * FROM '{scratch}/incoming/*/*.parquet'")
        return rows(con.execute(LIVE_SEND_RESULTS_SQL).fetchall())

    _feed(spark, parts, f"{scratch}/incoming", 2)
    lists.where(~late).coalesce(1).write.parquet(f"{scratch}/lists/a")
    follow()
    assert rows(results.read()) == expected("a")

    _feed(spark, parts, f"{scratch}/incoming", N_FILES)
    lists.where(late).coalesce(1).write.parquet(f"{scratch}/lists/b")
    with monkeypatch.context() as m:
        m.setattr(SendResults, "_anew", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            follow()
    follow()
    assert rows(results.read()) == expected("*")
    assert sum(r.buyers for r in results.read().collect()) > 0
