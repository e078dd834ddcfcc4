import datetime as dt

import pytest
from pyspark.errors import PySparkException

from cohortcast.operators.buyers import client_checks
from cohortcast.operators.cards import multi_card_clients, shared_cards
from cohortcast.operators.published import export_diff
from cohortcast.sources.text import load_registrations


def test_export_diff(spark):
    """Made-up lists: a rerun drops one id, moves another, and repeats a third."""
    day, a, b = dt.date(2024, 5, 1), dt.datetime(2024, 5, 1, 9), dt.datetime(2024, 5, 1, 12)
    rows = [(day, a, 3, 1, 10), (day, a, 3, 1, 11), (day, a, 3, 1, 12), (day, b, 6, 1, 11), (day, b, 3, 1, 12), (day, b, 3, 1, 12)]
    schema = "run_day date, published_at timestamp_ntz, stage_day int, audience int, push_id long"
    got = {tuple(r)[3:] for r in export_diff(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(3, 1, 10, "dropped"), (3, 1, 11, "dropped"), (6, 1, 11, "added")}


def test_text_registrations(spark, scratch):
    """Made-up lines, one at a time that a clock change skips in some zones."""
    lines = ["1,50,2024-03-31 02:30:00.000001", "1,,2024-05-01", ",7,", "1,,2024-05-01"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{scratch}/good")
    got = sorted(map(tuple, load_registrations(spark, f"{scratch}/good", f"{scratch}/table").collect()), key=repr)
    may = (1, None, dt.datetime(2024, 5, 1))
    assert got == sorted([(1, 50, dt.datetime(2024, 3, 31, 2, 30, 0, 1)), may, may, (None, 7, None)], key=repr)
    for i, bad in enumerate(("2024-02-30", "2024-02", "soon")):
        spark.createDataFrame([(f"1,2,{bad}",)], "value string").write.text(f"{scratch}/bad{i}")
        with pytest.raises(PySparkException):
            load_registrations(spark, f"{scratch}/bad{i}", f"{scratch}/table{i}")


def test_cards_by_hand(spark):
    """Made-up registrations: card 5 on two clients, client 1 with two cards, client 3 without one."""
    t = dt.datetime(2024, 5, 1)
    cards = spark.createDataFrame([(1, 5, t), (2, 5, t), (1, 6, t + dt.timedelta(1)), (3, None, t)], "push_id long, card_number long, createdate timestamp_ntz")
    checks = spark.createDataFrame([(100, 5, t), (101, 5, t), (102, None, t)], "id_check long, card_number long, check_time timestamp_ntz")
    assert [tuple(r)[:2] for r in shared_cards(cards).collect()] == [(5, 2)]
    assert [r[0] for r in multi_card_clients(cards).collect()] == [1]
    got = sorted((r.push_id, r.card_number, r.id_check) for r in client_checks(cards, checks).collect() if r.card_number)
    assert got[:4] == [(1, 5, 100), (1, 5, 101), (1, 6, None), (2, 5, 100)]
    plan = client_checks(cards, checks)._jdf.queryExecution().optimizedPlan().toString()
    assert "Outer" not in plan
