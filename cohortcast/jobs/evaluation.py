"""Jobs: what the campaign achieves, and who needs its offers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortcast.config import DEFAULT_AS_OF
from cohortcast.operators.buyers import first_online_sale
from cohortcast.plans import evaluation as E
from cohortcast.plans.propensity import first_purchase_propensity
from cohortcast.sinks.fs import checkpoint_root
from cohortcast.sources.tables import CampaignTables, table_path

AS_OF = DEFAULT_AS_OF
CUT = dt.date(2024, 5, 1)


def _purchases(t: CampaignTables) -> DataFrame:
    return first_online_sale(t.client_cards, t.receipts, t.online_sales)


_FIRST_PURCHASES = """
purchases AS (
  SELECT c.push_id, min(s.sale_time) AS sale_time FROM client_cards c
  JOIN receipts r ON c.card_number = r.card_number JOIN online_sales s ON r.id_check = s.id_check GROUP BY c.push_id
)"""


def first_purchase_curve_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Share of newcomers still without an online purchase n days after registering."""
    t = CampaignTables.load(spark, tables_dir)
    return E.first_purchase_curve(t.client_cards, _purchases(t), as_of)


FIRST_PURCHASE_CURVE_SQL = f"""
WITH {_FIRST_PURCHASES},
clients AS (
  SELECT push_id, min(createdate) AS start FROM client_cards GROUP BY push_id
  HAVING min(createdate) < DATE '{AS_OF}'
),
waits AS (
  SELECT coalesce(p.sale_time < DATE '{AS_OF}', false) AS bought,
         date_diff('day', CAST(c.start AS DATE), CASE WHEN p.sale_time < DATE '{AS_OF}' THEN CAST(p.sale_time AS DATE) ELSE DATE '{AS_OF}' END) AS duration
  FROM clients c LEFT JOIN purchases p ON p.push_id = c.push_id
  WHERE p.sale_time IS NULL OR p.sale_time >= c.start
),
days AS (
  SELECT CAST(d.range AS INTEGER) AS day, count(*) AS at_risk, count(*) FILTER (WHERE bought AND duration = d.range) AS buyers
  FROM range((SELECT max(duration) + 1 FROM waits)) d JOIN waits ON duration >= d.range GROUP BY d.range
)
SELECT day, at_risk, buyers, product(1 - buyers / at_risk) OVER (ORDER BY day) AS share_without FROM days
"""


def offer_test_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stage and audience lists bring clients to their first online purchase."""
    t = CampaignTables.load(spark, tables_dir)
    return E.offer_test_results(spark.read.parquet(table_path(tables_dir, "published_lists")), _purchases(t))


def first_purchase_propensity_job(spark: SparkSession, tables_dir: str, cut: dt.date | str = CUT) -> DataFrame:
    """Chance of each client without online purchases to make the first one within 30 days."""
    checkpoint_root(spark)
    t = CampaignTables.load(spark, tables_dir)
    return first_purchase_propensity(t.client_cards, t.receipts, t.online_sales, cut)


def campaign_uplift_job(spark: SparkSession, tables_dir: str, days: int = 3) -> DataFrame:
    """Whether standing on a published list brings clients to their first online purchase at all."""
    t = CampaignTables.load(spark, tables_dir)
    return E.campaign_uplift(spark.read.parquet(table_path(tables_dir, "published_lists")), t.client_cards, _purchases(t), days)


CAMPAIGN_UPLIFT_SQL = f"""
WITH {_FIRST_PURCHASES},
runs AS (SELECT run_day, min(published_at) AS start FROM published_lists GROUP BY run_day),
clients AS (SELECT push_id, CAST(min(createdate) AS DATE) AS day FROM client_cards GROUP BY push_id HAVING min(createdate) IS NOT NULL),
due AS (
  SELECT date_diff('day', c.day, r.run_day) AS stage_day,
         EXISTS (SELECT 1 FROM published_lists l WHERE l.run_day = r.run_day AND l.published_at = r.start AND l.push_id = c.push_id) AS listed,
         coalesce(p.sale_time < r.start + INTERVAL 3 DAY, false) AS buys
  FROM clients c CROSS JOIN runs r LEFT JOIN purchases p ON p.push_id = c.push_id
  WHERE p.sale_time IS NULL OR p.sale_time >= r.start
),
counts AS (
  SELECT CAST(stage_day AS INTEGER) AS stage_day, count(*) FILTER (WHERE listed) AS l, count(*) FILTER (WHERE listed AND buys) AS lb,
         count(*) FILTER (WHERE NOT listed) AS u, count(*) FILTER (WHERE NOT listed AND buys) AS ub
  FROM due WHERE stage_day = 1 OR (stage_day BETWEEN 3 AND 60 AND stage_day % 3 = 0) GROUP BY stage_day
)
SELECT *, CASE WHEN l > 0 AND u > 0 THEN lb / l - ub / u END,
       CASE WHEN l > 0 AND u > 0 THEN sqrt(lb / l * (1 - lb / l) / l + ub / u * (1 - ub / u) / u) END
FROM counts
"""


def published_list_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients who stood on a published list by mistake, and why."""
    t = CampaignTables.load(spark, tables_dir)
    arrivals = first_online_sale(t.client_cards, t.receipts, t.online_sales, "loaded_at")
    return E.published_list_audit(spark.read.parquet(table_path(tables_dir, "published_lists")), t.client_cards, arrivals)


PUBLISHED_LIST_AUDIT_SQL = """
WITH arrivals AS (
  SELECT c.push_id, min(s.loaded_at) AS loaded_at FROM client_cards c
  JOIN receipts r ON c.card_number = r.card_number JOIN online_sales s ON r.id_check = s.id_check GROUP BY c.push_id
),
entries AS (SELECT DISTINCT run_day, published_at, stage_day, audience, push_id FROM published_lists)
SELECT *, 'unknown' FROM entries WHERE push_id NOT IN (SELECT push_id FROM client_cards)
UNION ALL
SELECT e.*, 'buyer' FROM entries e JOIN arrivals a ON a.push_id = e.push_id AND a.loaded_at < e.published_at
UNION ALL
SELECT *, 'stage' FROM entries e
WHERE NOT (stage_day = 1 OR (stage_day BETWEEN 3 AND 60 AND stage_day % 3 = 0))
   OR (push_id IN (SELECT push_id FROM client_cards)
       AND NOT EXISTS (SELECT 1 FROM client_cards c WHERE c.push_id = e.push_id AND CAST(c.createdate AS DATE) = e.run_day - e.stage_day))
UNION ALL
SELECT *, 'audience' FROM entries WHERE audience <> ((push_id % 5) + 5) % 5 + 1
"""


def first_basket_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that bring clients to their first online order rather than the second."""
    t = CampaignTables.load(spark, tables_dir)
    return E.first_basket_products(t.client_cards, t.receipts, t.online_sales)


FIRST_BASKET_PRODUCTS_SQL = """
WITH baskets AS (
  SELECT c.push_id, s.id_check, row_number() OVER (PARTITION BY c.push_id ORDER BY min(s.sale_time), s.id_check) AS n
  FROM client_cards c JOIN receipts r ON c.card_number = r.card_number JOIN online_sales s ON r.id_check = s.id_check
  GROUP BY c.push_id, s.id_check
),
taken AS (
  SELECT DISTINCT b.push_id, b.n, upper(trim(s.sku)) AS product FROM baskets b JOIN online_sales s ON s.id_check = b.id_check
  WHERE b.n <= 2 AND trim(s.sku) <> ''
)
SELECT product, count(*) FILTER (WHERE n = 1), count(*) FILTER (WHERE n = 2),
       count(*) FILTER (WHERE n = 1) / (SELECT count(*) FROM baskets WHERE n = 1),
       count(*) FILTER (WHERE n = 2) / nullif((SELECT count(*) FROM baskets WHERE n = 2), 0)
FROM taken GROUP BY product
"""


def won_buyer_retention_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF, days: int = 3) -> DataFrame:
    """Whether buyers won right after a campaign message keep buying online in the following weeks."""
    t = CampaignTables.load(spark, tables_dir)
    lists = spark.read.parquet(table_path(tables_dir, "published_lists"))
    return E.won_buyer_retention(lists, t.client_cards, t.receipts, t.online_sales, as_of, days)


WON_BUYER_RETENTION_SQL = f"""
WITH purchases AS (
  SELECT c.push_id, s.id_check, min(s.sale_time) AS sale_time, any_value(r.total) AS total FROM client_cards c
  JOIN receipts r ON c.card_number = r.card_number JOIN online_sales s ON r.id_check = s.id_check GROUP BY c.push_id, s.id_check
),
firsts AS (
  SELECT push_id, min(sale_time) AS first_at FROM purchases GROUP BY push_id
  HAVING min(sale_time) >= (SELECT min(published_at) FROM published_lists) + INTERVAL 3 DAY
     AND min(sale_time) >= (SELECT min(createdate) FROM client_cards c WHERE c.push_id = purchases.push_id)
),
buyers AS (
  SELECT push_id, CAST(first_at AS DATE) AS day,
         EXISTS (SELECT 1 FROM published_lists l WHERE l.push_id = f.push_id AND l.published_at < f.first_at
                 AND l.published_at + INTERVAL 3 DAY >= f.first_at) AS won
  FROM firsts f
),
weeks AS (
  SELECT b.*, CAST(w.range AS INTEGER) AS week FROM buyers b JOIN range(1, 100) w ON b.day + CAST(7 * w.range AS INTEGER) < DATE '{AS_OF}'
),
spent AS (
  SELECT w.won, w.week, w.push_id, count(p.id_check) AS n, coalesce(sum(p.total), 0) AS total FROM weeks w
  LEFT JOIN purchases p ON p.push_id = w.push_id AND CAST(p.sale_time AS DATE) BETWEEN w.day + 7 * w.week - 6 AND w.day + 7 * w.week
  GROUP BY w.won, w.week, w.push_id
)
SELECT won, week, count(*) AS clients, count(*) FILTER (WHERE n > 0) AS returned, CAST(sum(total) AS DOUBLE) AS revenue
FROM spent GROUP BY won, week
"""
