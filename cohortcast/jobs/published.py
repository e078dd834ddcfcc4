"""Jobs over the history of published id lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortcast.operators.published import export_diff
from cohortcast.sources.tables import table_path


def export_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that each rerun added to or dropped from the published lists of its run day."""
    return export_diff(spark.read.parquet(table_path(tables_dir, "published_lists")))


EXPORT_DIFF_SQL = """
WITH lists AS (SELECT DISTINCT * FROM published_lists),
snapshots AS (
  SELECT run_day, published_at AS new_at, lag(published_at) OVER (PARTITION BY run_day ORDER BY published_at) AS old_at
  FROM (SELECT DISTINCT run_day, published_at FROM lists)
),
pairs AS (SELECT * FROM snapshots WHERE old_at IS NOT NULL)
SELECT p.run_day, p.old_at, p.new_at, l.stage_day, l.audience, l.push_id, 'added' AS change
FROM pairs p JOIN lists l ON l.run_day = p.run_day AND l.published_at = p.new_at
WHERE NOT EXISTS (SELECT 1 FROM lists o WHERE o.run_day = p.run_day AND o.published_at = p.old_at
                  AND o.stage_day = l.stage_day AND o.audience = l.audience AND o.push_id = l.push_id)
UNION ALL
SELECT p.run_day, p.old_at, p.new_at, l.stage_day, l.audience, l.push_id, 'dropped'
FROM pairs p JOIN lists l ON l.run_day = p.run_day AND l.published_at = p.old_at
WHERE NOT EXISTS (SELECT 1 FROM lists o WHERE o.run_day = p.run_day AND o.published_at = p.new_at
                  AND o.stage_day = l.stage_day AND o.audience = l.audience AND o.push_id = l.push_id)
"""
