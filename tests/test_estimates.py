"""Estimates against exact counts; the sample against its definition."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortcast.jobs import buyers as buyer_jobs
from cohortcast.jobs import campaign as campaign_jobs
from cohortcast.jobs import reports
from cohortcast.jobs import rounds as round_jobs


def test_buyer_count_within_five_percent(spark, sf001):
    est = reports.approx_buyer_count_job(spark, sf001).collect()[0].buyers_estimate
    exact = buyer_jobs.distinct_buyers_job(spark, sf001).where("push_id IS NOT NULL").count()
    assert abs(est - exact) <= 0.05 * exact
    assert est == int(est)


def test_audience_sizes_cover_manifest_groups(spark, sf001):
    est = {(r.stage_day, r.audience): r.ids_estimate for r in reports.approx_audience_sizes_job(spark, sf001).collect()}
    exact = {(r.stage_day, r.audience): r.distinct_ids for r in campaign_jobs.export_manifest_job(spark, sf001).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_age_quantiles_within_one_percent_rank(spark, sf001):
    got = {r.round_no: r for r in reports.candidate_age_quantiles_job(spark, sf001).collect()}
    cohorts = {1: round_jobs.first_cohort_job(spark, sf001), 2: round_jobs.second_cohort_job(spark, sf001)}
    for round_no, df in cohorts.items():
        ages = sorted(r.age_days for r in df.select("age_days").collect())
        n = len(ages)
        for p, name in [(0.1, "p10"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            value = getattr(got[round_no], name)
            assert value in ages
            exact_rank = next(i for i, a in enumerate(ages) if (i + 1) >= p * n)
            ranks = [i for i, a in enumerate(ages) if a == value]
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1


def test_sample_is_reproducible_subset_of_right_size(spark, sf001):
    full = round_jobs.round1_recipients_job(spark, sf001)
    a = reports.recipient_sample_job(spark, sf001)
    b = reports.recipient_sample_job(spark, sf001)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.join(full, list(full.columns), "left_anti").count() == 0
    sizes = {r.audience: r.n for r in full.groupBy("audience").agg(F.count(F.lit(1)).alias("n")).collect()}
    kept = {r.audience: r.n for r in a.groupBy("audience").agg(F.count(F.lit(1)).alias("n")).collect()}
    for aud, n in sizes.items():
        assert abs(kept.get(aud, 0) - 0.01 * n) <= 4 * (0.01 * n + 1) ** 0.5
