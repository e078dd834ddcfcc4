"""Column rules checked against a brute-force Python statement of each rule."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from cohortcast.functions import (
    audience_bucket,
    audience_label,
    calendar_age,
    elapsed_age,
    milestone_stage,
    period_stage,
    stage_label,
    stage_of_label,
    stretched_stage,
)

AS_OF = dt.date(2024, 6, 1)


def test_ages_match_brute_force(spark):
    base = dt.datetime(2024, 6, 1)
    stamps = [base + dt.timedelta(minutes=m) for m in range(-200 * 1440, 5 * 1440, 677)]
    stamps += [base, base - dt.timedelta(days=1), base + dt.timedelta(hours=12), None]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp_ntz")
    got = df.select("ts", calendar_age("ts", AS_OF).alias("c"), elapsed_age("ts", AS_OF).alias("e")).collect()
    for r in got:
        if r.ts is None:
            assert r.c is None and r.e is None
            continue
        assert r.c == (AS_OF - r.ts.date()).days
        assert r.e == math.floor((base - r.ts).total_seconds() / 86400)


def test_stage_rules_match_brute_force(spark):
    df = spark.range(-5, 130).select(F.col("id").cast("int").alias("age"))
    rows = df.select(
        "age",
        milestone_stage("age").alias("m"),
        stretched_stage("age").alias("s"),
        period_stage("age").alias("p"),
    ).collect()
    for r in rows:
        a = r.age
        assert r.m == (a if a == 1 or (3 <= a <= 60 and a % 3 == 0) else None)
        assert r.s == (a // 2 if 6 <= a <= 120 and a % 6 == 0 else None)
        assert r.p == (1 if a == 1 else (math.ceil(a / 3) * 3 if 2 <= a <= 60 else None))


def test_audience_is_non_negative_remainder(spark):
    df = spark.createDataFrame([(i,) for i in [-12, -7, -5, -1, 0, 1, 4, 12, 2**62]], "push_id bigint")
    for r in df.select("push_id", audience_bucket("push_id").alias("a")).collect():
        assert r.a == r.push_id % 5 + 1


def test_labels(spark):
    df = spark.createDataFrame(
        [(3, 2, "3 день"), (None, 1, "45 дней"), (60, 5, "03 день"), (None, None, "Комментарий")],
        "d int, a int, label string",
    )
    rows = df.select(
        stage_label("d").alias("s"), audience_label("a").alias("al"), stage_of_label("label").alias("n")
    ).collect()
    assert [r.s for r in rows] == ["3 день", None, "60 день", None]
    assert [r.al for r in rows] == ["Аудитория 2", "Аудитория 1", "Аудитория 5", None]
    assert [r.n for r in rows] == [3, None, None, None]


def test_parse_createdate_rejects_bad_text(spark):
    import pytest
    from pyspark.errors import PySparkException
    from pyspark.sql.utils import AnalysisException

    from cohortcast.functions import parse_createdate

    ok = spark.createDataFrame([("2024-05-31 23:59:00",)], "s string").select(parse_createdate("s").alias("t"))
    assert ok.collect()[0].t == dt.datetime(2024, 5, 31, 23, 59)
    bad = spark.createDataFrame([("31/05/2024",)], "s string").select(parse_createdate("s").alias("t"))
    with pytest.raises((PySparkException, AnalysisException, Exception)):
        bad.collect()


def test_unpivot_wide_matrix(spark):
    from cohortcast.operators.offers import unpivot_offer_matrix

    # A made-up two-audience matrix with a number, a blank and a comment column.
    wide = spark.createDataFrame(
        [(1, "Скидка", 500, "x"), (2, None, 0, "y")],
        "audience int, `1 день` string, `3 день` int, `Комментарий` string",
    )
    got = sorted(tuple(r) for r in unpivot_offer_matrix(wide).collect())
    assert got == sorted(
        [
            (1, "1 день", 1, "Скидка"), (1, "3 день", 3, "500"), (1, "Комментарий", None, "x"),
            (2, "1 день", 1, None), (2, "3 день", 3, "0"), (2, "Комментарий", None, "y"),
        ]
    )
