"""Reports on one small campaign whose results are worked out by hand.

On 2024-06-01, clients 1 to 5 are due in the first round and 6 and 7 in the second:

* 1 registered yesterday, so today's run enrols it;
* 2 gets an offer, the cell of 3 is blank, 4 was never enrolled, 5 has bought online;
* 6 gets an offer, the cell of 7 is blank.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest

from cohortcast.config import RECEIPTS_SCHEMA, SALE_LINES_SCHEMA
from cohortcast.jobs import buyers, offers, quality, registry, reports
from cohortcast.plans.reports import round_overlap
from tests.builders import offer_grid_rows, tables, ts
from tests.helpers import rows

DAY = dt.date


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    clients = [
        (1, 101, ts("2024-05-31 10:00")),
        (2, 102, ts("2024-05-29 10:00")),
        (3, 103, ts("2024-05-26 10:00")),
        (4, 104, ts("2024-05-29 11:00")),
        (5, 105, ts("2024-05-29 12:00")),
        (6, 106, ts("2024-03-26 12:00")),
        (7, 107, ts("2024-03-26 13:00")),
    ]
    receipts = [(900, 105), (901, 105), (902, 102), (903, None), (904, 999)]
    t = tables(
        spark, clients, receipts, sales=[900, 950, 950], registry=[2, 3, 5, 6, 7, 77, 77],
        grid=offer_grid_rows(blank={(1, 4, 6), (2, 3, 33)}),
    )
    root = tmp_path_factory.mktemp("campaign")
    for f in dataclasses.fields(t):
        getattr(t, f.name).coalesce(1).write.parquet(f"{root}/{f.name}.parquet")
    return str(root)


HAND_WORKED = {
    # round, then rows in the window, not buyers, not of today, enrolled, at a stage, with an offer
    reports.campaign_funnel_counts_job: [(1, 5, 4, 4, 3, 3, 2), (2, 2, 2, 2, 2, 2, 1)],
    reports.audience_balance_job: [(1, 2, 1, 1 / 3), (1, 3, 1, 1 / 3), (1, 4, 1, 1 / 3), (2, 2, 1, 0.5), (2, 3, 1, 0.5)],
    reports.cohort_buyer_share_job: [
        (DAY(2024, 3, 26), 2, 0, 0.0), (DAY(2024, 5, 26), 1, 0, 0.0), (DAY(2024, 5, 29), 3, 1, 1 / 3), (DAY(2024, 5, 31), 1, 0, 0.0),
    ],
    offers.blank_offer_holds_job: [(6, 4, 1)],
    offers.round2_blank_offer_holds_job: [(33, 3, 1)],
    offers.offer_audience_numbering_job: [(a, a + 3, f"Группа {a}") for a in range(1, 6)],
    buyers.hot_cards_top_job: [(1, 105, 2, 0.4), (2, 102, 1, 0.2), (3, 999, 1, 0.2)],
    buyers.orphan_online_sales_job: [(950, 2, ts("2024-05-01 11:00"))],
    buyers.enrolled_buyers_job: [(5, 1)],
    registry.missed_enrolment_job: [(4, ts("2024-05-29 11:00"), 3)],
    registry.registry_orphans_job: [(77, 2)],
    registry.registry_union_job: [(i,) for i in (1, 2, 3, 5, 6, 7, 77, 77)],
    registry.registry_coverage_by_day_job: [
        (DAY(2024, 3, 26), 2, 2, 1.0), (DAY(2024, 5, 26), 1, 1, 1.0), (DAY(2024, 5, 29), 2, 1, 0.5), (DAY(2024, 5, 31), 1, 0, 0.0),
    ],
}


@pytest.mark.parametrize("job", HAND_WORKED, ids=lambda job: job.__name__)
def test_report(spark, folder, job):
    assert rows(job(spark, folder)) == rows(HAND_WORKED[job])


def test_every_offer_cell_is_covered(spark, folder):
    cells = rows(reports.offer_coverage_job(spark, folder))
    assert len(cells) == 2 * 5 * 21
    assert [c for c in cells if c[4]] == [(1, 2, 1, "R1-A2-D1", 1), (1, 3, 3, "R1-A3-D3", 1), (2, 2, 33, "R2-A2-D33", 1)]
    assert [c for c in cells if c[3] is None] == [(1, 4, 6, None, 0), (2, 3, 33, None, 0)]


def test_header_labels_stand_beside_their_cells(spark, folder):
    cells = {(r[0], r[1]): r[2:] for r in rows(offers.offer_header_promote_job(spark, folder))}
    assert cells[4, 1] == ("Аудитория / день", "Группа 1")
    assert cells[4, 2] == ("1 день", "R1-A1-D1")
    assert cells[7, 4] == ("6 день", "N/A")
    assert {row for row, _ in cells} == {4, 5, 6, 7, 8}


def test_clients_of_both_rounds(spark):
    day = [(1, 10, 6), (1, 10, 3), (2, 10, 33), (1, 11, 3), (2, 12, 30)]
    assert rows(round_overlap(spark.createDataFrame(day, "round_no int, push_id long, stage_day int"))) == [(10, 3, 33)]


def test_quarantined_rows(spark, tmp_path):
    late = ts("2024-06-02 00:00")
    t = tables(spark, [(-1, None, late), (-1, None, late), (1, 101, None), (2, 102, ts("2024-06-01 23:59"))])
    checks = [(1, 101, late, 1, 1.0), (2, None, ts("2024-05-01 00:00"), 1, 1.0), (3, 999, ts("2024-05-01 00:00"), 1, 1.0), (4, 102, ts("2024-05-01 00:00"), 1, 1.0)]
    sold = ts("2024-05-01 00:00")
    lines = [
        (1, 1, "sku-1 ", 1, 1.0, sold, ts("2024-05-02 00:00"), None),  # a day, but not more
        (1, 2, None, 1, 1.0, sold, ts("2024-05-02 00:01"), None),
        (2, 1, "SKU-1", 1, 1.0, sold, sold, None), (2, 1, "SKU-1", 1, 1.0, sold, sold, None),
    ]
    t.client_cards.write.parquet(f"{tmp_path}/client_cards.parquet")
    spark.createDataFrame([*checks, checks[0]], RECEIPTS_SCHEMA).write.parquet(f"{tmp_path}/receipts.parquet")
    spark.createDataFrame(lines, SALE_LINES_SCHEMA).write.parquet(f"{tmp_path}/online_sales.parquet")
    assert rows(quality.client_table_validation_job(spark, str(tmp_path))) == rows(
        [(-1, None, late, reason, 2) for reason in ("repeated", "null_card", "future", "negative_id")] + [(1, 101, None, "null_createdate", 1)]
    )
    assert rows(quality.receipt_table_validation_job(spark, str(tmp_path))) == rows(
        [(1, "repeated", 2), (1, "future", 2), (2, "null_card", 1), (3, "unknown_card", 1)]
    )
    assert rows(quality.sale_line_quality_job(spark, str(tmp_path))) == rows(
        [("lower_case_sku", 1, 1), ("padded_sku", 1, 1), ("null_sku", 1, 1), ("late_line", 1, 1), ("repeated_line", 2, 1)]
    )
