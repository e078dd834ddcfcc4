"""Stage and audience rules, as Column expressions that stay in generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortcast.config import AUDIENCES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def audience_bucket(push_id: Column | str, n: int = AUDIENCES) -> Column:
    """Stable test audience 1..n from the id: the non-negative remainder plus one.

    pmod keeps the divisor's sign, so id -7 lands in audience 4, not 0.
    """
    return (F.pmod(_col(push_id), F.lit(n)) + 1).cast("int")


def milestone_stage(age: Column | str) -> Column:
    """Round-1 stage: the age itself on day 1 and every third day from 3 to 60."""
    age = _col(age)
    fires = (age == 1) | (age.between(3, 60) & (F.pmod(age, F.lit(3)) == 0))
    return F.when(fires, age).cast("int")


def stretched_stage(age: Column | str, factor: int = 2, step: int = 6, last: int = 120) -> Column:
    """Round-2 stage: half the age on every sixth day of age from 6 to 120."""
    age = _col(age)
    fires = age.between(step, last) & (F.pmod(age, F.lit(step)) == 0)
    return F.when(fires, F.floor(age / factor)).cast("int")


def period_stage(age: Column | str) -> Column:
    """Period rule: age 1 maps to stage 1, ages 2..60 to the next multiple of 3."""
    age = _col(age)
    return (
        F.when(age == 1, F.lit(1))
        .when(age.between(2, 60), F.ceil(age / 3) * 3)
        .cast("int")
    )


def stage_by_rule(age: Column | str, rule: str) -> Column:
    """Stage by a round's rule: "milestone", "stretched" or "period"."""
    if rule == "milestone":
        return milestone_stage(age)
    if rule == "stretched":
        return stretched_stage(age)
    if rule == "period":
        return period_stage(age)
    raise ValueError(f"unknown stage rule {rule!r}")
