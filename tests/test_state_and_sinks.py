"""Multi-day registry state, export snapshots and their files."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from cohortcast.config import EXPORT_HEADER
from cohortcast.plans.campaign import run_day, run_round1, run_round2
from cohortcast.plans.rounds import round1_recipients
from cohortcast.sinks.exports import audience_rows_folder, publish_stage_lists, read_audience_rows, read_stage_lists, stage_list_folder
from cohortcast.sinks.folder import ExportFolder
from cohortcast.sources.registry import RegistryBusy, RegistryMissing, RegistryStore
from tests.builders import tables, ts
from tests.helpers import rows

AS_OF = dt.date(2024, 6, 1)

CLIENTS = [
    (11, 11, ts("2024-05-31 23:59")),
    (13, 13, ts("2024-05-29 10:00")),
    (14, 14, ts("2024-05-30 10:00")),
    (21, 21, ts("2024-04-01 10:00")),
    (30, 30, ts("2024-05-31 08:00")),
]


@pytest.fixture()
def campaign(spark):
    # Id 30 buys online after registering yesterday: never enrolled.
    return tables(spark, CLIENTS, receipts=[(9, 30)], sales=[9], registry=[13, 21])


def _ids(df):
    return sorted(r.push_id for r in df.collect())


def test_first_run_enrols_and_rerun_changes_nothing(spark, campaign, scratch):
    reg = RegistryStore(spark, f"{scratch}/registry")
    reg.seed_from(campaign.push_registry)
    first = run_round1(campaign, reg, f"{scratch}/lists", AS_OF)
    assert _ids(reg.read()) == [11, 13, 21]
    assert rows(first.recipients) == rows(round1_recipients(campaign, AS_OF))
    lists1 = rows(read_stage_lists(stage_list_folder(spark, f"{scratch}/lists")))

    again = run_round1(campaign, reg, f"{scratch}/lists", AS_OF)
    assert _ids(reg.read()) == [11, 13, 21]
    assert rows(again.recipients) == rows(first.recipients)
    assert rows(read_stage_lists(stage_list_folder(spark, f"{scratch}/lists"))) == lists1


def test_skipped_day_loses_the_cohort(spark, campaign, scratch):
    reg = RegistryStore(spark, f"{scratch}/registry")
    reg.seed_from(campaign.push_registry)
    run_round1(campaign, reg, f"{scratch}/lists", AS_OF)
    # Id 14 registered on 05-30; the run of 05-31 never happened.
    assert 14 not in _ids(reg.read())


def test_round2_needs_the_registry_and_writes_nothing(spark, campaign, scratch):
    reg = RegistryStore(spark, f"{scratch}/missing")
    with pytest.raises(RegistryMissing):
        run_round2(campaign, reg, f"{scratch}/rows", AS_OF)
    assert not os.path.exists(f"{scratch}/rows")


def test_round1_creates_a_missing_registry(spark, campaign, scratch):
    reg = RegistryStore(spark, f"{scratch}/new_registry")
    run_round1(campaign, reg, f"{scratch}/lists", AS_OF)
    assert _ids(reg.read()) == [11]


def test_registry_lock_admits_one_writer(spark, scratch):
    reg = RegistryStore(spark, f"{scratch}/registry")
    with reg.lock():
        with pytest.raises(RegistryBusy):
            with reg.lock():
                pass
    with reg.lock():
        pass


def test_day_run_tags_rounds(spark, campaign, scratch):
    reg = RegistryStore(spark, f"{scratch}/registry")
    reg.seed_from(campaign.push_registry)
    day = run_day(campaign, reg, f"{scratch}/l1", f"{scratch}/l2", AS_OF)
    got = sorted((r.round_no, r.push_id, r.stage_day) for r in day.collect())
    assert got == [(1, 11, 1), (1, 13, 3), (2, 21, 30)]
    published = read_audience_rows(audience_rows_folder(spark, f"{scratch}/l2"))
    assert [(r.push_id, r.audience) for r in published.collect()] == [(21, 2)]


def test_export_header_and_one_list_per_group(spark, campaign, scratch):
    reg = RegistryStore(spark, f"{scratch}/registry")
    reg.seed_from(campaign.push_registry)
    run_round1(campaign, reg, f"{scratch}/lists", AS_OF)
    files = sorted(glob.glob(f"{scratch}/lists/run_day=2024-06-01/stage_day=*/audience=*/*.csv"))
    groups = sorted({os.path.dirname(f).split("run_day=")[1].split("/", 1)[1] for f in files})
    assert groups == ["stage_day=1/audience=2", "stage_day=3/audience=4"]
    expected_header = (
        '"ID пользователя\t""Имя пользователя""\t""Дата проникновения в аудиторию""\t'
        '""Дата исчезновения из аудитории""\t""Номер телефона пользователя""\t'
        '""Номер карты пользователя"""'
    )
    with open(files[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == expected_header
    assert lines[1:] == ["11"]
    assert EXPORT_HEADER.startswith("ID пользователя\t")


def test_stale_list_disappears_and_empty_export_reads_back(spark, scratch):
    folder = stage_list_folder(spark, f"{scratch}/lists")
    yesterday = tables(spark, [(13, 13, ts("2024-05-28 10:00"))], registry=[13])
    publish_stage_lists(round1_recipients(yesterday, dt.date(2024, 5, 31)), folder, "2024-05-31")
    assert rows(read_stage_lists(folder)) == [(3, 4, 13)]
    nobody = tables(spark, [(13, 13, ts("2024-05-28 10:00"))], registry=[])
    publish_stage_lists(round1_recipients(nobody, AS_OF), folder, AS_OF)
    current = read_stage_lists(folder)
    assert current.columns == ["stage_day", "audience", "push_id"]
    assert current.count() == 0 and folder.run_day() == AS_OF


def test_full_row_lists(spark, campaign, scratch):
    folder = ExportFolder(spark, f"{scratch}/full")
    publish_stage_lists(round1_recipients(campaign, AS_OF), folder, AS_OF, full_rows=True)
    schema = round1_recipients(campaign, AS_OF).schema
    assert rows(folder.read(schema).select(*schema.names)) == rows(round1_recipients(campaign, AS_OF))


TWO = [(13, 13, ts("2024-05-28 10:00")), (14, 14, ts("2024-05-29 10:00"))]


def _listed(root):
    """(run day, stage, audience, ids) of every file under an export folder, read without the library."""
    found = []
    for path in glob.glob(f"{root}/**/*.csv", recursive=True):
        keys = [part.split("=")[1] for part in path.split("/") if "=" in part]
        with open(path, encoding="utf-8") as fh:
            found.append((*keys, fh.read().splitlines()[1:]))
    return sorted(found)


def test_export_folder_holds_only_the_latest_days_lists(spark, scratch):
    t = tables(spark, TWO, registry=[13, 14])
    root = f"{scratch}/lists"
    for day in (dt.date(2024, 5, 31), AS_OF):  # two separate runs
        publish_stage_lists(round1_recipients(t, day), stage_list_folder(spark, root), day)
        again = publish_stage_lists(round1_recipients(t, day), stage_list_folder(spark, root), day)
        assert again == f"{root}/run_day={day}"
    assert _listed(root) == [("2024-06-01", "3", "5", ["14"])]
    # lists for an earlier day don't take the place of the latest ones
    path = publish_stage_lists(round1_recipients(t, "2024-05-31"), stage_list_folder(spark, root), "2024-05-31")
    assert rows(read_stage_lists(stage_list_folder(spark, root), path)) == [(3, 4, 13)]
    assert _listed(root) == [("2024-06-01", "3", "5", ["14"])]


@pytest.mark.parametrize("stop_at", [1, 2])
def test_a_stop_while_publishing_leaves_one_complete_export(spark, scratch, monkeypatch, stop_at):
    import cohortcast.sinks.folder as folder_module

    t, root, real, moves = tables(spark, TWO, registry=[13, 14]), f"{scratch}/lists", folder_module.move, []

    def stopping(*args):
        moves.append(args)
        if len(moves) == stop_at:
            raise KeyboardInterrupt
        real(*args)

    publish_stage_lists(round1_recipients(t, "2024-05-31"), stage_list_folder(spark, root), "2024-05-31")
    monkeypatch.setattr(folder_module, "move", stopping)
    with pytest.raises(KeyboardInterrupt):
        publish_stage_lists(round1_recipients(t, AS_OF), stage_list_folder(spark, root), AS_OF)
    monkeypatch.setattr(folder_module, "move", real)
    expected = [(3, 4, 13)] if stop_at == 1 else [(3, 5, 14)]
    assert rows(read_stage_lists(stage_list_folder(spark, root))) == expected
    publish_stage_lists(round1_recipients(t, AS_OF), stage_list_folder(spark, root), AS_OF)
    assert _listed(root) == [("2024-06-01", "3", "5", ["14"])]


def test_registry_joins_shuffle_only_the_clients(spark, scratch):
    reg = RegistryStore(spark, f"{scratch}/registry")
    reg.seed_from(spark.range(1000).select(F.col("id").alias("push_id")))
    reg.enrol(spark.range(990, 1010).select(F.col("id").alias("push_id")), "enrol-2024-06-01")
    clients = spark.range(1005, 1020).select(F.col("id").alias("push_id"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for kind in ("left_semi", "left_anti"):
            joined = clients.join(reg.read(), "push_id", kind)
            plan = joined._jdf.queryExecution().executedPlan().toString()
            registry_side = plan[plan.rindex(":- ") :].split("+- Sort", 1)[1]
            assert "bucketed_" in registry_side and "Exchange" not in registry_side
            assert plan.count("Exchange") == 1
            assert sorted(r[0] for r in joined.collect()) == (list(range(1005, 1010)) if kind == "left_semi" else list(range(1010, 1020)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_registry_csv_import(spark, scratch):
    from cohortcast.sources.registry import read_registry_csv

    path = f"{scratch}/registry.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("push_id\n13\n-7\n13\n")
    assert sorted(r.push_id for r in read_registry_csv(spark, path).collect()) == [-7, 13, 13]
    assert read_registry_csv(spark, f"{scratch}/absent.csv").count() == 0
    with pytest.raises(RegistryMissing):
        read_registry_csv(spark, f"{scratch}/absent.csv", missing_ok=False)


def test_round2_rows_as_csv(spark, campaign, scratch):
    from cohortcast.plans.rounds import round2_recipients
    from cohortcast.sinks.exports import publish_audience_rows

    folder = audience_rows_folder(spark, f"{scratch}/r2csv", fmt="csv")
    publish_audience_rows(round2_recipients(campaign, AS_OF), folder, AS_OF)
    back = read_audience_rows(folder)
    assert [(r.push_id, r.stage_day, r.audience, r.offer) for r in back.collect()] == [
        (21, 30, 2, "R2-A2-D30")
    ]
    files = glob.glob(f"{scratch}/r2csv/run_day=*/audience=2/*.csv")
    with open(files[0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "push_id,createdate,age_days,stage_day,offer"


def test_command_line_lists_jobs(capsys):
    from cohortcast.__main__ import main

    main(["--list"])
    out = capsys.readouterr().out
    assert "round1_recipients" in out and "offer_sheet_load" in out


def test_enrolment_days_over_two_runs(spark, campaign, scratch):
    from cohortcast.plans.campaign import enrol_newcomers

    reg = RegistryStore(spark, f"{scratch}/registry")
    reg.seed_from(campaign.push_registry)
    enrol_newcomers(campaign, reg, dt.date(2024, 5, 31))
    enrol_newcomers(campaign, reg, AS_OF)
    enrol_newcomers(campaign, reg, AS_OF)
    got = {r.push_id: r.enrolled_on for r in reg.enrolment_days().collect()}
    # 14 registered 05-30 (enrolled by the 05-31 run), 11 on 05-31; 30 is a buyer.
    assert got == {13: None, 21: None, 14: dt.date(2024, 5, 31), 11: AS_OF}
