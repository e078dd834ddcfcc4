import datetime as dt

import pytest

from cohortcast.jobs import campaign, registry
from cohortcast.sources.registry import RegistryMissing, RegistryStore


def test_second_day_sees_the_first_days_enrolments(spark, odd_dir, scratch):
    state = f"{scratch}/state"
    first = {r.push_id for r in registry.registry_append_job(spark, odd_dir, as_of="2024-05-31", state_dir=state).collect()}
    campaign.campaign_day_run_job(spark, odd_dir, as_of=dt.date(2024, 6, 1), state_dir=state)
    days = {r.push_id: r.enrolled_on for r in RegistryStore(spark, f"{state}/registry").enrolment_days().collect()}
    assert all(days[i] in (None, dt.date(2024, 5, 31)) for i in first)
    again = registry.registry_append_job(spark, odd_dir, as_of="2024-06-01", state_dir=state)
    assert again.count() == 0


def test_missing_registry(spark, odd_dir, scratch):
    """Tables without a registry: read as empty or an error, and enrolment starts from nothing."""
    tables = f"{scratch}/tables"
    for name in ("client_cards", "receipts", "online_sales", "offer_grid"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    assert registry.registry_read_job(spark, tables).count() == 0
    with pytest.raises(RegistryMissing):
        registry.registry_read_job(spark, tables, missing_ok=False)
    store = RegistryStore(spark, f"{scratch}/state/registry")
    with store.lock():
        pass  # a first enrolment that stopped before it wrote
    with pytest.raises(RegistryMissing):
        campaign.round2_campaign_run_job(spark, tables, state_dir=f"{scratch}/state")
    enrolled = registry.registry_enrolment_run_job(spark, tables, state_dir=f"{scratch}/state")
    assert sorted(enrolled.collect()) == sorted(registry.newcomer_ids_job(spark, tables).collect())
