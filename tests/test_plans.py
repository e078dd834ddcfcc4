"""Plan shape: pushed filters, no Python in the hot path, no nested-loop joins on the inputs."""

from __future__ import annotations

import datetime as dt

from cohortcast.plans.rounds import round1_recipients
from cohortcast.sources.tables import CampaignTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_round1_plan(spark, sf001):
    df = round1_recipients(CampaignTables.load(spark, sf001), dt.date(2024, 6, 1))
    plan = _plan(df)
    assert "GreaterThan(createdate,2024-04-01T00:00)" in plan
    for slow in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert slow not in plan
    # The only nested-loop join allowed is the NOT IN guard against the
    # one-row buyer summary.
    for line in plan.splitlines():
        if "BroadcastNestedLoopJoin" in line:
            assert "_n_buyers" in line
    assert "ReadSchema: struct<push_id:bigint,createdate:timestamp_ntz>" in plan


def test_result_does_not_depend_on_partitions_or_time_zone(spark, sf001):
    t = CampaignTables.load(spark, sf001)
    base = sorted(round1_recipients(t, "2024-06-01").collect())
    old_p = spark.conf.get("spark.sql.shuffle.partitions")
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Vladivostok")
        assert sorted(round1_recipients(t, "2024-06-01").collect()) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_p)
        spark.conf.set("spark.sql.session.timeZone", old_tz)
