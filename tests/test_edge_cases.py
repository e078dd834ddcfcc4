"""Window edges, age rules, NOT IN and enrolment rules on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortcast.operators.buyers import exclude_buyers
from cohortcast.operators.offers import OfferSheetError, load_offers
from cohortcast.plans.rounds import round1_recipients, round2_recipients
from tests.builders import offer_grid_rows, tables, ts

AS_OF = dt.date(2024, 6, 1)

# (push_id, card, createdate); cards equal the id unless noted.
CLIENTS = [
    (10, 10, ts("2024-06-01 09:00")),  # age 0: dropped
    (11, 11, ts("2024-05-31 23:59")),  # enrolled and served in one run
    (12, 12, ts("2024-05-30 10:00")),  # age 2: no milestone
    (13, 13, ts("2024-05-29 10:00")),  # ordinary case
    (14, 14, ts("2024-05-29 10:00")),  # never enrolled
    (15, 15, ts("2024-05-29 10:00")),  # buyer
    (16, 16, ts("2024-05-29 10:00")),  # receipt without online sale
    (17, 17, ts("2024-05-29 08:00")),  # two cards, two times
    (17, 170, ts("2024-05-29 09:00")),
    (18, 18, ts("2024-05-29 08:00")),  # online sale on one of two cards
    (18, 180, ts("2024-05-29 09:00")),
    (19, 19, ts("2024-04-02 00:00")),  # last round-1 stage
    (20, 20, ts("2024-04-01 00:00")),  # exactly on round 1's cutoff
    (21, 21, ts("2024-04-01 10:00")),  # calendar 61, elapsed 60
    (22, 22, ts("2024-03-27 00:00")),  # age 66
    (23, 23, ts("2024-03-27 10:00")),  # elapsed 65
    (24, 24, ts("2024-02-08 00:00")),  # last reachable round-2 stage
    (25, 25, ts("2024-02-02 00:00")),  # age 120: outside the window
    (26, 26, ts("2024-06-03 10:00")),  # future date
    (29, 29, ts("2024-05-26 10:00")),  # blank offer at 6 / 5
    (-7, 7, ts("2024-05-29 10:00")),  # negative id
]
REGISTRY = [12, 13, 15, 16, 17, 18, 19, 20, 21, 22, 23, 24, 25, 26, 29, -7]
RECEIPTS = [(1015, 15), (1016, 16), (1180, 180)]
SALES = [1015, 1180]


@pytest.fixture(scope="module")
def campaign(spark):
    grid = offer_grid_rows(blank={(1, 5, 6)})
    return tables(spark, CLIENTS, RECEIPTS, SALES, REGISTRY, grid)


def _stages(df):
    return sorted((r.push_id, r.stage_day, r.audience) for r in df.collect())


def test_round1_edge_rows(campaign):
    got = _stages(round1_recipients(campaign, AS_OF))
    assert got == sorted(
        [(11, 1, 2), (13, 3, 4), (16, 3, 2), (17, 3, 3), (17, 3, 3), (19, 60, 5), (-7, 3, 4)]
    )


def test_round2_edge_rows(campaign):
    got = _stages(round2_recipients(campaign, AS_OF))
    assert got == sorted([(21, 30, 2), (22, 33, 3), (24, 57, 5)])


def test_round1_offer_is_copied(campaign):
    row = round1_recipients(campaign, AS_OF).where("push_id = 13").collect()[0]
    assert (row.offer, row.age_days, row.createdate) == ("R1-A4-D3", 3, ts("2024-05-29 10:00"))


@pytest.mark.parametrize(
    "buyers,null_aware,expected",
    [
        ([1], True, [2]),
        ([1, None], True, []),
        ([], True, [1, 2, None]),
        ([1], False, [2, None]),
        ([1, None], False, [2, None]),
        ([], False, [1, 2, None]),
    ],
)
def test_not_in_null_rules(spark, buyers, null_aware, expected):
    cands = spark.createDataFrame([(1,), (2,), (None,)], "push_id bigint")
    b = spark.createDataFrame([(x,) for x in buyers], "push_id bigint")
    got = [r.push_id for r in exclude_buyers(cands, b, null_aware).collect()]
    assert sorted(got, key=lambda v: (v is None, v)) == sorted(expected, key=lambda v: (v is None, v))


def test_repeated_rows_give_one_candidate(spark):
    t = tables(spark, [(13, 13, ts("2024-05-29 10:00")), (13, 13, ts("2024-05-29 10:00")),
                       (13, 99, ts("2024-05-29 10:00"))], registry=[13])
    assert _stages(round1_recipients(t, AS_OF)) == [(13, 3, 4)]


def test_buyer_card_outside_window_still_excludes(spark):
    clients = [(13, 13, ts("2024-05-29 10:00")), (13, 130, ts("2023-01-01 10:00"))]
    t = tables(spark, clients, receipts=[(5, 130)], sales=[5], registry=[13])
    assert _stages(round1_recipients(t, AS_OF)) == []


def test_missing_reachable_stage_is_rejected(spark):
    t = tables(spark, CLIENTS, grid=offer_grid_rows(drop_stage=(2, 33)))
    with pytest.raises(OfferSheetError):
        load_offers(t.offer_grid)


def test_repeated_stage_is_rejected(spark):
    t = tables(spark, CLIENTS, grid=offer_grid_rows(repeat_stage=(1, 9)))
    with pytest.raises(OfferSheetError):
        load_offers(t.offer_grid)


def test_unreachable_missing_stage_is_allowed(spark):
    t = tables(spark, CLIENTS, grid=offer_grid_rows(drop_stage=(2, 60)))
    offers = load_offers(t.offer_grid)
    assert offers.count() == 210
    assert offers.where("round_no = 2 AND stage_day = 60 AND offer IS NOT NULL").count() == 0


def test_validation_counts_repeated_and_missing_columns(spark):
    from cohortcast.operators.offers import grid_validation

    grid = offer_grid_rows(blank={(1, 2, 9), (1, 4, 9)}, repeat_stage=(1, 9), drop_stage=(2, 33))
    t = tables(spark, CLIENTS, grid=grid)
    got = {(r.round_no, r.stage_day): (r.header_columns, r.blank_cells, r.status, r.reachable)
           for r in grid_validation(t.offer_grid).collect()}
    assert len(got) == 42
    # The repeated stage-9 column has no cells; the first has two blank rows.
    assert got[(1, 9)] == (2, 2, "duplicate", True)
    assert got[(2, 33)] == (0, 5, "missing", True)
    assert got[(2, 60)] == (1, 0, "ok", False)
    assert got[(1, 3)] == (1, 0, "ok", True)


def test_withdrawals_follow_the_lists_rule_for_unknown_buyers(spark):
    """A bought card without a client id empties the list, as it does when the list is made."""
    from cohortcast.streaming.jobs import current_recipients

    start = spark.createDataFrame([(1, 3), (2, 6)], "push_id long, stage_day int")
    buyers = spark.createDataFrame([(2,)], "push_id long")
    assert [r.push_id for r in current_recipients(start, buyers).collect()] == [1]
    assert current_recipients(start, buyers.union(spark.createDataFrame([(None,)], "push_id long"))).count() == 0
