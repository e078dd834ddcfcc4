"""Jobs over client registrations: windows, ages, stages and audiences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.config import DEFAULT_AS_OF
from cohortcast.functions.dates import calendar_age, elapsed_age, registration_day
from cohortcast.functions.stages import (
    audience_bucket,
    milestone_stage,
    period_stage,
    stretched_stage,
)
from cohortcast.jobs._sql import (
    AUDIENCE,
    CALENDAR_AGE,
    ELAPSED_AGE,
    MILESTONE,
    PERIOD,
    STRETCHED,
    midnight,
)
from cohortcast.operators.windows import aged_window, recent_window
from cohortcast.sources.tables import read_table

AS_OF = DEFAULT_AS_OF


def _clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "client_cards")


def recent_registrations_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Registration rows in the first-round window (after midnight 61 days ago)."""
    return recent_window(_clients(spark, tables_dir), as_of, 61)


RECENT_REGISTRATIONS_SQL = f"SELECT * FROM client_cards WHERE createdate > {midnight(61)}"


def aged_registrations_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Registration rows in the second-round window (between the midnights 120 and 60 days ago)."""
    return aged_window(_clients(spark, tables_dir), as_of, 60, 120)


AGED_REGISTRATIONS_SQL = (
    f"SELECT * FROM client_cards WHERE createdate > {midnight(120)} AND createdate < {midnight(60)}"
)


def calendar_age_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Registration day and calendar age for every registration row."""
    return _clients(spark, tables_dir).select(
        "push_id",
        "createdate",
        registration_day("createdate").alias("reg_date"),
        calendar_age("createdate", as_of).alias("age_days"),
    )


CALENDAR_AGE_SQL = (
    "SELECT push_id, createdate, CAST(createdate AS DATE) AS reg_date, "
    f"{CALENDAR_AGE} AS age_days FROM client_cards"
)


def elapsed_age_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Whole days elapsed from each registration to the start of the run day."""
    return _clients(spark, tables_dir).select(
        "push_id", "createdate", elapsed_age("createdate", as_of).alias("age_days")
    )


ELAPSED_AGE_SQL = f"SELECT push_id, createdate, {ELAPSED_AGE} AS age_days FROM client_cards"


def audience_bucket_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable test audience of every client id."""
    return (
        _clients(spark, tables_dir)
        .select("push_id")
        .distinct()
        .select("push_id", audience_bucket("push_id").alias("audience"))
    )


AUDIENCE_BUCKET_SQL = f"SELECT push_id, {AUDIENCE} AS audience FROM (SELECT DISTINCT push_id FROM client_cards)"


def _distinct_ages(df: DataFrame, age) -> DataFrame:
    return df.select(age.alias("age_days")).where(F.col("age_days").isNotNull()).distinct()


def milestone_stage_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """First-round stage of each calendar age met among clients."""
    ages = _distinct_ages(_clients(spark, tables_dir), calendar_age("createdate", as_of))
    return ages.select("age_days", milestone_stage("age_days").alias("stage_day"))


MILESTONE_STAGE_SQL = (
    f"SELECT age_days, {MILESTONE} AS stage_day FROM "
    f"(SELECT DISTINCT {CALENDAR_AGE} AS age_days FROM client_cards WHERE createdate IS NOT NULL)"
)


def stretched_stage_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Second-round stage of each elapsed age met among clients."""
    ages = _distinct_ages(_clients(spark, tables_dir), elapsed_age("createdate", as_of))
    return ages.select("age_days", stretched_stage("age_days").alias("stage_day"))


STRETCHED_STAGE_SQL = (
    f"SELECT age_days, {STRETCHED} AS stage_day FROM "
    f"(SELECT DISTINCT {ELAPSED_AGE} AS age_days FROM client_cards WHERE createdate IS NOT NULL)"
)


def period_stage_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Period-rule stage of each calendar age met among clients."""
    ages = _distinct_ages(_clients(spark, tables_dir), calendar_age("createdate", as_of))
    return ages.select("age_days", period_stage("age_days").alias("stage_day"))


PERIOD_STAGE_SQL = (
    f"SELECT age_days, {PERIOD} AS stage_day FROM "
    f"(SELECT DISTINCT {CALENDAR_AGE} AS age_days FROM client_cards WHERE createdate IS NOT NULL)"
)
