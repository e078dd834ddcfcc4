"""Display labels used for folders and files of the exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortcast.config import AUDIENCE_LABEL_PREFIX, STAGE_LABEL_SUFFIX


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stage_label(stage_day: Column | str) -> Column:
    """'N день'; NULL stays NULL."""
    return F.concat(_col(stage_day).cast("string"), F.lit(STAGE_LABEL_SUFFIX))


def audience_label(audience: Column | str) -> Column:
    """'Аудитория N'; NULL stays NULL."""
    return F.concat(F.lit(AUDIENCE_LABEL_PREFIX), _col(audience).cast("string"))


def stage_of_label(label: Column | str) -> Column:
    """N when the text is exactly '<N> день' for a whole number N, else NULL."""
    label = _col(label)
    n = F.regexp_extract(label, r"^([0-9]+) день$", 1).try_cast("int")
    return F.when(stage_label(n) == label, n)
