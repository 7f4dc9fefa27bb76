"""Jobs that look after collection: what to fetch next, which days lack an answer, how scrapes went.

The SQL constants state the same results in plain SQL; tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tollbook.operators import collection as ops
from tollbook.plans.ingest import quarantine_reasons
from tollbook.schema import DEFAULT_AS_OF, DEFAULT_LAG, UTC
from tollbook.session import use_utc
from tollbook.sources.tables import read_table


def collection_plan(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_AS_OF, lag: dt.timedelta = DEFAULT_LAG) -> DataFrame:
    """The time span every collector must fetch next."""
    use_utc(spark)
    return ops.collection_plan(read_table(spark, folder, "usage_facts"), read_table(spark, folder, "source_registry"), now, lag)


COLLECTION_PLAN_SQL = """
WITH s AS (
  SELECT source_system, model_id, user_id, MAX(epoch_us(window_end)) AS t FROM usage_facts GROUP BY 1, 2, 3
  UNION ALL
  SELECT DISTINCT source_system, NULL, NULL, 1704067200000000 FROM source_registry
  WHERE source_system <> '__heartbeat__' AND source_system NOT IN (SELECT source_system FROM usage_facts)
)
SELECT source_system, model_id, user_id, make_timestamp(t) AS collect_from, make_timestamp(1780272000000000) AS collect_to
FROM s WHERE t < 1780272000000000
"""


def missing_report_days(spark: SparkSession, folder: str, start: dt.datetime = dt.datetime(2026, 5, 1, tzinfo=UTC), end: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Days that a daily collector has to fetch again, with the reason."""
    use_utc(spark)
    payloads = read_table(spark, folder, "landed_payloads")
    return ops.missing_report_days(payloads, quarantine_reasons(payloads), start, end)


def scrape_health(spark: SparkSession, folder: str) -> DataFrame:
    """Outages, restarts and bad values of each gateway instance and day."""
    use_utc(spark)
    return ops.scrape_health(read_table(spark, folder, "counter_samples"))


SCRAPE_HEALTH_SQL = """
WITH u AS (
  SELECT metric, job, instance, model, model_id, "user", epoch_us(ts) AS t, value, epoch_us(received_at) AS r, COUNT(*) AS n
  FROM counter_samples GROUP BY ALL
), b AS (
  SELECT *, isnan(value) OR isinf(value) OR value < 0 AS bad FROM u
), g AS (
  SELECT *, CASE WHEN NOT bad THEN lag(value) OVER (PARTITION BY metric, job, instance, model, model_id, "user", bad ORDER BY t) END AS p,
         MAX(t) OVER (PARTITION BY job, instance ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM b
)
SELECT job, instance, CAST(make_timestamp(t) AS DATE) AS day, COUNT(*) AS samples, CAST(SUM(n - 1) AS BIGINT) AS repeated_rows,
       COUNT(*) FILTER (bad) AS bad_values, COUNT(*) FILTER (r > t + 300000000) AS late_rows,
       COUNT(*) FILTER (value < p) AS resets, MAX((t - earlier) // 1000000) AS longest_gap_seconds
FROM g GROUP BY 1, 2, 3
"""
