"""Registration windows of the two rounds.

Both compare the bare createdate column with a constant midnight, so the filter
is pushed into the Parquet scan (row-group statistics) or the JDBC query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.config import RoundSpec
from cohortcast.functions.dates import midnight_before


def recent_window(df: DataFrame, as_of: dt.date | str, days: int = 61) -> DataFrame:
    """Rows registered strictly after midnight of as_of - days; future dates stay."""
    return df.where(F.col("createdate") > midnight_before(as_of, days))


def aged_window(df: DataFrame, as_of: dt.date | str, lo: int = 60, hi: int = 120) -> DataFrame:
    """Rows registered strictly between the midnights of as_of - hi and as_of - lo."""
    return df.where(
        (F.col("createdate") > midnight_before(as_of, hi))
        & (F.col("createdate") < midnight_before(as_of, lo))
    )


def round_window(df: DataFrame, spec: RoundSpec, as_of: dt.date | str) -> DataFrame:
    """The registration window of a round."""
    lo, hi = spec.window_days
    if lo is None:
        return recent_window(df, as_of, hi)
    return aged_window(df, as_of, lo, hi)
