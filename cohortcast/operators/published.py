"""Comparisons of published id lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def export_diff(published_lists: DataFrame) -> DataFrame:
    """Ids that each rerun added to, or dropped from, the lists last published before it for its run day.

    Every row speaks for its own snapshot and, as the earlier side, for the
    next one, so both sides meet in one aggregation.
    """
    by_day = Window.partitionBy("run_day").orderBy("published_at")
    snapshots = (
        published_lists.select("run_day", "published_at")
        .distinct()
        .select("*", F.lag("published_at").over(by_day).alias("old_at"), F.lead("published_at").over(by_day).alias("next_at"))
    )
    sides = F.array(
        F.struct(F.col("old_at"), F.col("published_at").alias("new_at"), F.lit(1).alias("is_new")),
        F.struct(F.col("published_at").alias("old_at"), F.col("next_at").alias("new_at"), F.lit(0).alias("is_new")),
    )
    rows = published_lists.join(snapshots, ["run_day", "published_at"]).select(
        "run_day", "stage_day", "audience", "push_id", F.explode(sides).alias("side")
    )
    return (
        rows.select("run_day", "side.*", "stage_day", "audience", "push_id")
        .where("old_at IS NOT NULL AND new_at IS NOT NULL")
        .groupBy("run_day", "old_at", "new_at", "stage_day", "audience", "push_id")
        .agg(F.min("is_new").alias("least"), F.max("is_new").alias("most"))
        .where("least = most")
        .select(
            "run_day", "old_at", "new_at", "stage_day", "audience", "push_id",
            F.when(F.col("most") == 1, "added").otherwise("dropped").alias("change"),
        )
    )
