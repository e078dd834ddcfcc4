"""Whole-table properties of the rounds on the bundled data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortcast.jobs import buyers as buyer_jobs
from cohortcast.jobs import rounds as round_jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_no_recipient_is_a_buyer(spark, data_root, folder):
    assert buyer_jobs.recipient_buyer_audit_job(spark, f"{data_root}/{folder}").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audiences_partition_recipients(spark, data_root, folder):
    r = round_jobs.round1_recipients_job(spark, f"{data_root}/{folder}")
    assert r.where(~F.col("audience").between(1, 5)).count() == 0
    per_id = r.groupBy("push_id").agg(F.count_distinct("audience").alias("n"))
    assert per_id.where("n > 1").count() == 0
