"""Multi-day replays: resuming a backfill, and the one-pass rebuild against a daily loop."""

from __future__ import annotations

import datetime as dt

from cohortcast.config import ROUND1
from cohortcast.operators.cohorts import candidates_from_tables, newcomer_ids
from cohortcast.plans.history import backfill_round1, days_between, rebuilt_registry
from cohortcast.sources.registry import RegistryStore
from tests.builders import tables, ts
from tests.helpers import rows

START, END = dt.date(2024, 5, 27), dt.date(2024, 6, 1)

CLIENTS = [
    (1, 1, ts("2024-05-25 10:00")),
    (2, 2, ts("2024-05-26 23:00")),
    (3, 3, ts("2024-05-28 00:00")),
    (3, 30, ts("2024-05-30 12:00")),  # second registration of id 3
    (4, 4, ts("2024-05-29 08:00")),  # buyer
    (5, 5, ts("2024-05-30 09:00")),
    (6, 6, ts("2024-04-20 09:00")),  # enrolled long ago
    (7, 7, ts("2024-05-31 18:00")),
]


def _campaign(spark):
    return tables(spark, CLIENTS, receipts=[(40, 4)], sales=[40], registry=[6])


def test_backfill_resumes_with_the_same_result(spark, scratch):
    t = _campaign(spark)
    full_reg = RegistryStore(spark, f"{scratch}/reg_full")
    full_reg.seed_from(t.push_registry)
    full = backfill_round1(t, full_reg, f"{scratch}/full", START, END)

    reg = RegistryStore(spark, f"{scratch}/reg")
    reg.seed_from(t.push_registry)
    backfill_round1(t, reg, f"{scratch}/resumed", START, dt.date(2024, 5, 29))
    # A stop after enrolling 05-30 but before its results were committed.
    day = dt.date(2024, 5, 30)
    reg.enrol(newcomer_ids(candidates_from_tables(t, ROUND1, day), day), label="enrol-2024-05-30")
    resumed = backfill_round1(t, reg, f"{scratch}/resumed", START, END)

    assert rows(resumed.select(*full.columns)) == rows(full)
    assert sorted(r.push_id for r in reg.read().distinct().collect()) == sorted(
        r.push_id for r in full_reg.read().distinct().collect()
    )
    assert full.select("run_date").distinct().count() > 1


def test_rebuild_matches_a_daily_enrolment_loop(spark, scratch):
    t = _campaign(spark)
    start, end = dt.date(2024, 5, 20), dt.date(2024, 6, 1)
    reg = RegistryStore(spark, f"{scratch}/loop")
    first_day = {}
    for day in days_between(start, end):
        _, written = reg.enrol(newcomer_ids(candidates_from_tables(t, ROUND1, day), day), label=f"d{day}")
        for r in written.collect():
            first_day.setdefault(r.push_id, day)
    got = {r.push_id: r.enrolled_on for r in rebuilt_registry(t, start, end).collect()}
    assert got == first_day
    assert 4 not in got and 6 not in got


def test_send_forecast_matches_a_replay_of_the_coming_days(spark, scratch):
    from pyspark.sql import functions as F

    from cohortcast.plans.reports import round1_send_forecast

    t = _campaign(spark)
    as_of = dt.date(2024, 5, 27)
    reg = RegistryStore(spark, f"{scratch}/future")
    reg.seed_from(t.push_registry)
    replay = backfill_round1(t, reg, f"{scratch}/future_runs", as_of, as_of + dt.timedelta(days=7))
    expected = (
        replay.where(F.col("run_date") > F.lit(as_of))
        .groupBy(F.col("run_date").alias("send_date"), "stage_day", "audience")
        .agg(F.count(F.lit(1)).alias("recipients"))
    )
    got = round1_send_forecast(t, as_of, 7)
    assert rows(got) == rows(expected.select(*got.columns))
    assert got.count() > 0
