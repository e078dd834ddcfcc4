"""Column -> Column rules of the campaign."""

from cohortcast.functions.dates import (
    age_by_rule,
    calendar_age,
    elapsed_age,
    midnight_before,
    parse_createdate,
    registration_day,
    run_day,
)
from cohortcast.functions.labels import audience_label, stage_label, stage_of_label
from cohortcast.functions.stages import (
    audience_bucket,
    milestone_stage,
    period_stage,
    stage_by_rule,
    stretched_stage,
)

__all__ = [
    "age_by_rule",
    "audience_bucket",
    "audience_label",
    "calendar_age",
    "elapsed_age",
    "midnight_before",
    "parse_createdate",
    "milestone_stage",
    "period_stage",
    "registration_day",
    "run_day",
    "stage_by_rule",
    "stage_label",
    "stage_of_label",
    "stretched_stage",
]
