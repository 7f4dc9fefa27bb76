"""Cost jobs over a folder's fact table: cache savings, spikes and prorated fees.

The SQL constants state the same results in plain SQL; tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.functions.columns import MICROS_PER_DAY, add_micros, ceil_to_grid, round_half_up_long
from tollbook.operators import costs as ops
from tollbook.operators.counters import sample_deltas
from tollbook.schema import INPUT_METRIC, OUTPUT_METRIC, SERIES_COLUMNS
from tollbook.session import use_utc
from tollbook.sources.counters import clean_samples
from tollbook.sources.tables import read_table


def cache_savings(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """What cached reads saved per provider and model, largest saving first."""
    use_utc(spark)
    return ops.cache_savings(read_table(spark, folder, "usage_facts"), read_table(spark, folder, "price_list"), start, end)


CACHE_SAVINGS_SQL = """
WITH s AS (
  SELECT provider, model, CAST(SUM(COALESCE(input_tokens, 0)) AS BIGINT) AS input_tokens,
         CAST(SUM(cached_read_tokens) AS BIGINT) AS cached_read_tokens
  FROM usage_facts WHERE cached_read_tokens IS NOT NULL GROUP BY 1, 2
)
SELECT s.provider, s.model, s.input_tokens, s.cached_read_tokens,
       CAST(CAST(round(CAST(s.cached_read_tokens AS DECIMAL(18,0)) * CAST(p.input_per_million - p.cache_read_per_million AS DECIMAL(14,6)), 0)
                 AS DECIMAL(28,0)) * 0.000001 AS DECIMAL(22,6)) AS savings_usd
FROM s LEFT JOIN price_list p ON p.model = s.model
"""


def cost_spikes(spark: SparkSession, folder: str, history: int = 7, factor: int = 3) -> DataFrame:
    """Days on which a model cost far more than in the week before."""
    use_utc(spark)
    return ops.cost_spikes(read_table(spark, folder, "usage_facts"), history, factor)


COST_SPIKES_SQL = """
WITH d AS (
  SELECT source_system, model_id, CAST(make_timestamp(epoch_us(window_start)) AS DATE) AS day,
         CAST(SUM(COALESCE(cost_usd, 0)) AS DECIMAL(22,6)) AS cost_usd
  FROM usage_facts WHERE source_system <> 'subscription' GROUP BY 1, 2, 3
), b AS (
  SELECT d.source_system, d.model_id, d.day, d.cost_usd, COALESCE(SUM(e.cost_usd), 0) AS before
  FROM d LEFT JOIN d e ON e.source_system = d.source_system AND e.model_id = d.model_id AND e.day >= d.day - 7 AND e.day < d.day
  WHERE d.day - 7 >= (SELECT MIN(f.day) FROM d f WHERE f.source_system = d.source_system AND f.model_id = d.model_id)
  GROUP BY 1, 2, 3, 4
)
SELECT source_system, model_id, day, cost_usd,
       CAST(CAST((CAST(before * 1000000 AS HUGEINT) * 2 + 7) // 14 AS DECIMAL(28,0)) * 0.000001 AS DECIMAL(22,6)) AS baseline_usd
FROM b WHERE cost_usd > 0 AND cost_usd * 7 > before * 3
"""


def subscription_proration(spark: SparkSession, folder: str) -> DataFrame:
    """Flat fees spread over the days they cover, next to each day's usage."""
    use_utc(spark)
    return ops.subscription_proration(read_table(spark, folder, "usage_facts"))


def spend_statement(spark: SparkSession, folder: str) -> DataFrame:
    """What was really spent per month and provider; usage that a provider billed counts only once."""
    use_utc(spark)
    return ops.spend_statement(read_table(spark, folder, "usage_facts"))


# One row per key, with the values of its latest write.
_REPAIRED_SQL = """
repaired AS (
  SELECT * FROM usage_facts
  QUALIFY row_number() OVER (PARTITION BY source_system, model_id, window_start, window_end, user_id
                             ORDER BY updated_at DESC, created_at DESC, id DESC) = 1
), f AS (
  SELECT source_system, provider, model_id, CAST(make_timestamp(epoch_us(window_start)) AS DATE) AS day, cost_usd FROM repaired
)
"""

SPEND_STATEMENT_SQL = f"""
WITH {_REPAIRED_SQL}, p AS (
  SELECT *, CASE WHEN source_system IN ('openai_api', 'anthropic_api') THEN 'reported'
                 WHEN source_system = 'subscription' THEN 'subscription'
                 WHEN source_system <> 'litellm' THEN 'other'
                 WHEN (day, model_id) IN (SELECT (day, model_id) FROM f WHERE source_system IN ('openai_api', 'anthropic_api') AND cost_usd IS NOT NULL)
                 THEN 'covered' ELSE 'gateway' END AS part
  FROM f
), m AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, provider,
         COALESCE(SUM(cost_usd) FILTER (part = 'reported'), 0) AS reported, COALESCE(SUM(cost_usd) FILTER (part = 'gateway'), 0) AS gateway,
         COALESCE(SUM(cost_usd) FILTER (part = 'subscription'), 0) AS subscription, COALESCE(SUM(cost_usd) FILTER (part = 'other'), 0) AS other,
         COALESCE(SUM(cost_usd) FILTER (part = 'covered'), 0) AS covered
  FROM p GROUP BY 1, 2
)
SELECT month, provider, CAST(reported AS DECIMAL(22,6)) AS reported_usd, CAST(gateway AS DECIMAL(22,6)) AS gateway_usd,
       CAST(subscription AS DECIMAL(22,6)) AS subscription_usd, CAST(other AS DECIMAL(22,6)) AS other_usd,
       CAST(reported + gateway + subscription + other AS DECIMAL(22,6)) AS total_usd, CAST(covered AS DECIMAL(22,6)) AS covered_usd
FROM m ORDER BY month, total_usd DESC
"""


def allocate_provider_cost(spark: SparkSession, folder: str, job: str = "litellm") -> DataFrame:
    """The providers' bills shared among the gateway's users by the tokens that each one used that day."""
    use_utc(spark)
    samples = read_table(spark, folder, "counter_samples").select(*SERIES_COLUMNS, "ts", "value").filter(F.col("metric").isin(INPUT_METRIC, OUTPUT_METRIC))
    deltas = sample_deltas(clean_samples(samples, job)).filter("model_id IS NOT NULL")
    # A sample at midnight ends the day before.
    day = F.to_date(add_micros(ceil_to_grid("ts", MICROS_PER_DAY), -MICROS_PER_DAY))
    tokens = deltas.groupBy(day.alias("day"), "model_id", "user").agg(round_half_up_long(F.sum("delta")).alias("tokens"))
    return ops.allocate_bills(read_table(spark, folder, "usage_facts"), tokens)


ALLOCATE_PROVIDER_COST_SQL = f"""
WITH {_REPAIRED_SQL}, b AS (
  SELECT day, model_id, SUM(cost_usd) AS billed FROM f WHERE source_system IN ('openai_api', 'anthropic_api') GROUP BY 1, 2 HAVING SUM(cost_usd) <> 0
), c AS (
  SELECT DISTINCT metric, instance, model, model_id, "user", epoch_us(ts) AS t, greatest(value, 0) AS v
  FROM counter_samples
  WHERE job = 'litellm' AND metric IN ('{INPUT_METRIC}', '{OUTPUT_METRIC}') AND NOT isnan(value) AND NOT isinf(value)
), d AS (
  SELECT *, lag(v) OVER (PARTITION BY metric, instance, model, model_id, "user" ORDER BY t) AS p FROM c
), u AS (
  SELECT CAST(make_timestamp(t - 1) AS DATE) AS day, model_id, "user",
         CAST(floor(SUM(CASE WHEN p IS NULL THEN 0 WHEN v < p THEN v ELSE v - p END) + 0.5) AS HUGEINT) AS tokens
  FROM d WHERE model_id IS NOT NULL GROUP BY 1, 2, 3
), s AS (
  SELECT b.*, u."user", COALESCE(u.tokens, 0) AS tokens,
         COALESCE(CAST(billed * 1000000 AS HUGEINT) * tokens // SUM(tokens) OVER (PARTITION BY b.day, b.model_id), 0) AS share,
         row_number() OVER (PARTITION BY b.day, b.model_id ORDER BY u.tokens DESC, u."user") AS place
  FROM b LEFT JOIN u ON u.day = b.day AND u.model_id = b.model_id AND u.tokens > 0
)
SELECT day, model_id, "user", CAST(tokens AS BIGINT) AS tokens, CAST(billed AS DECIMAL(22,6)) AS billed_usd,
       CAST(CAST(share + CASE WHEN place = 1 THEN CAST(billed * 1000000 AS HUGEINT) - SUM(share) OVER (PARTITION BY day, model_id) ELSE 0 END
                 AS DECIMAL(28,0)) * 0.000001 AS DECIMAL(22,6)) AS allocated_usd
FROM s
"""
