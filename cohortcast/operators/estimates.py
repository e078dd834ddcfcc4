"""Approximate counts, quantiles and reproducible samples.

These trade exactness for a single pass with bounded memory per group:
HyperLogLog++ sketches for distinct counts, Greenwald-Khanna summaries for
quantiles, and a hash of the row key instead of a random draw for sampling,
so a sample is the same on every run, partitioning and task retry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch. 1% keeps the
# estimate within 5% of the truth far more often than 95% of the time.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most 1 / QUANTILE_ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: str | Column, rsd: float = DISTINCT_RSD) -> Column:
    return F.approx_count_distinct(c, rsd).cast("double")


def approx_quantiles(df: DataFrame, col: str, probs: list[float], by: list[str], names: list[str]) -> DataFrame:
    q = F.percentile_approx(col, probs, QUANTILE_ACCURACY)
    return df.groupBy(*by).agg(q.alias("_q")).select(
        *by, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)]
    )


def hash_sample(df: DataFrame, keys: list[str], fraction: float, seed: int) -> DataFrame:
    """Keeps each row independently with probability `fraction`, decided by a hash of its key."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(1 << 30))
    return df.where(bucket < F.lit(int(fraction * (1 << 30))))
