"""Monitoring jobs: freshness scoring, the status board, the health verdict,
resume points, and the provider and pricing rules applied to stored facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import derive_provider as derive_provider_col
from tollbook.operators import monitoring as ops
from tollbook.operators.pricing import price_usage as price_usage_op
from tollbook.schema import DEFAULT_AS_OF
from tollbook.session import new_work_dir, use_utc
from tollbook.sources.tables import read_table


def freshness_check(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_AS_OF, status_dir: str | None = None, checked_by: str = "tollbook") -> DataFrame:
    """Score every registered source, add the heartbeat and store the status table.

    The new status table (these sources replaced, other stored rows kept) is
    written to ``status_dir`` (a new folder under the checkpoint root by
    default); the scored rows are returned.
    """
    use_utc(spark)
    registry = read_table(spark, folder, "source_registry")
    facts = read_table(spark, folder, "usage_facts").select("source_system", "updated_at")
    scored = ops.freshness_check(registry, facts, now)
    stored = read_table(spark, folder, "watchdog_status")
    target = status_dir or new_work_dir(spark, "watchdog_status")
    ops.replace_status_rows(stored, scored, checked_by).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).join(scored.select("source_system"), "source_system", "left_semi").select(*ops.STATUS_COLUMNS)


def health_verdict(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Status counts and the verdict code from the stored status table."""
    use_utc(spark)
    return ops.health_verdict(read_table(spark, folder, "watchdog_status"), now)


HEALTH_VERDICT_SQL = """
WITH a AS (
  SELECT COUNT(*) AS n_rows,
         COUNT(*) FILTER (WHERE status = 'ok') AS n_ok,
         COUNT(*) FILTER (WHERE status = 'stale') AS n_stale,
         COUNT(*) FILTER (WHERE status = 'never_seen') AS n_never_seen,
         COUNT(*) FILTER (WHERE status = 'paused') AS n_paused,
         MAX(CASE WHEN source_system = '__heartbeat__'
                  THEN (1780272300000000 - epoch_us(last_check_at)) // 1000000 END) AS hb_age,
         MAX(CASE WHEN source_system = '__heartbeat__' THEN threshold_seconds END) AS hb_threshold,
         COUNT(*) FILTER (WHERE source_system = '__heartbeat__') AS hb_rows
  FROM watchdog_status
)
SELECT n_ok, n_stale, n_never_seen, n_paused, CAST(hb_age AS BIGINT) AS heartbeat_age_seconds,
       CAST(CASE WHEN n_rows = 0 THEN 2
                 WHEN hb_age > hb_threshold THEN 2
                 WHEN n_stale > 0 THEN 1
                 WHEN hb_rows = 0 THEN 2
                 ELSE 0 END AS INTEGER) AS verdict
FROM a
"""


def status_board(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stored source statuses, worst first."""
    use_utc(spark)
    return ops.status_board(read_table(spark, folder, "watchdog_status"), now)


STATUS_BOARD_SQL = """
SELECT CAST(CASE status WHEN 'stale' THEN 0 WHEN 'never_seen' THEN 1 WHEN 'ok' THEN 2
                        WHEN 'paused' THEN 3 ELSE 4 END AS INTEGER) AS rank,
       source_system, status,
       CAST(COALESCE(stale_seconds, -1) AS BIGINT) AS stale_seconds,
       threshold_seconds,
       COALESCE(message, '') AS message,
       CAST((1780272300000000 - epoch_us(last_check_at)) // 1000000 AS BIGINT) AS check_age_seconds
FROM watchdog_status
ORDER BY rank, source_system
"""


def resume_points(spark: SparkSession, folder: str) -> DataFrame:
    """Where each stored (source, model id, user) resumes: its latest window end."""
    use_utc(spark)
    return ops.resume_points(read_table(spark, folder, "usage_facts"))


RESUME_POINTS_SQL = """
SELECT source_system, model_id, user_id, make_timestamp(MAX(epoch_us(window_end))) AS resume_at
FROM usage_facts GROUP BY 1, 2, 3
"""


def derive_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Provider of every distinct stored (model, model id) by the gateway's naming rules."""
    use_utc(spark)
    pairs = read_table(spark, folder, "usage_facts").select("model", "model_id").distinct()
    return pairs.select("model", "model_id", derive_provider_col("model", "model_id").alias("provider"))


DERIVE_PROVIDER_SQL = """
WITH p AS (SELECT DISTINCT model, model_id FROM usage_facts)
SELECT model, model_id,
  CASE
    WHEN lower(coalesce(model, '')) LIKE '%claude%' OR lower(coalesce(model_id, '')) LIKE '%anthropic%' THEN 'anthropic'
    WHEN lower(coalesce(model, '')) LIKE '%gpt%' OR regexp_matches(lower(coalesce(model, '')), '^o[13]-')
         OR lower(coalesce(model_id, '')) LIKE '%openai%' THEN 'openai'
    WHEN lower(coalesce(model, '')) LIKE '%gemini%' THEN 'google'
    WHEN split_part(coalesce(model_id, ''), '-', 1) <> '' THEN split_part(coalesce(model_id, ''), '-', 1)
    ELSE 'local'
  END AS provider
FROM p
"""


def price_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Price every stored fact row from the price list by its model name."""
    use_utc(spark)
    facts = read_table(spark, folder, "usage_facts")
    prices = read_table(spark, folder, "price_list")
    return price_usage_op(facts, prices)


PRICE_USAGE_SQL = """
SELECT f.id,
  CAST(CASE WHEN p.model IS NULL THEN 0 ELSE
    ROUND(CAST(COALESCE(f.input_tokens, 0) AS DECIMAL(38,6)) * COALESCE(p.input_per_million, 0)
        + CAST(COALESCE(f.output_tokens, 0) AS DECIMAL(38,6)) * COALESCE(p.output_per_million, 0)
        + CASE WHEN f.cached_read_tokens IS NOT NULL AND p.cache_read_per_million IS NOT NULL
               THEN CAST(f.cached_read_tokens AS DECIMAL(38,6)) * p.cache_read_per_million ELSE 0 END, 0) / 1000000
  END AS DECIMAL(18,6)) AS cost_usd
FROM usage_facts f LEFT JOIN price_list p ON f.model = p.model
"""

