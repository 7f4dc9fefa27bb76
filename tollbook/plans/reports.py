"""Report jobs: dashboard panels and the usage report API over a folder's fact table.

Each job takes ``(spark, folder, ...)``, reads ``usage_facts`` lazily and
returns the report DataFrame.  The SQL constants state the same reports in
plain SQL over the stored tables (timestamps as epoch microseconds, results as
UTC timestamps) with the default parameters; tests compare both.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tollbook.operators import reports as ops
from tollbook.schema import DEFAULT_AS_OF, MEASUREMENT_BASES
from tollbook.session import use_utc
from tollbook.sources.tables import read_table


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "usage_facts")


def cost_by_provider(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Total cost, tokens and distinct models per provider, most expensive first."""
    return ops.cost_by_provider(_facts(spark, folder), start, end)


COST_BY_PROVIDER_SQL = """
SELECT provider,
       SUM(cost_usd) AS total_cost_usd,
       SUM(input_tokens + output_tokens) AS total_tokens,
       COUNT(DISTINCT model_id) AS models_used
FROM usage_facts
WHERE cost_usd IS NOT NULL
GROUP BY provider
ORDER BY total_cost_usd DESC NULLS FIRST, provider
"""


def usage_over_time(spark: SparkSession, folder: str, start=None, end=None, interval: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Input and output tokens per hourly bucket and source."""
    return ops.usage_over_time(_facts(spark, folder), start, end, interval)


USAGE_OVER_TIME_SQL = """
SELECT make_timestamp(epoch_us(window_start) - (epoch_us(window_start) % 3600000000)) AS bucket_start,
       source_system,
       SUM(input_tokens) AS input_tokens,
       SUM(output_tokens) AS output_tokens
FROM usage_facts
GROUP BY 1, 2
ORDER BY 1, 2
"""


def cache_hit_by_provider(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Share of input served from cache per provider, over rows that report cache."""
    return ops.cache_hit_by_provider(_facts(spark, folder), start, end)


CACHE_HIT_BY_PROVIDER_SQL = """
WITH s AS (
  SELECT provider, SUM(cached_read_tokens) AS cached_tokens, SUM(input_tokens) AS total_input_tokens
  FROM usage_facts WHERE cached_read_tokens IS NOT NULL GROUP BY provider
)
SELECT provider,
       CASE WHEN total_input_tokens IS NULL OR total_input_tokens = 0 THEN NULL
            ELSE CAST(CAST((20000 * CAST(cached_tokens AS HUGEINT) + total_input_tokens) // (2 * CAST(total_input_tokens AS HUGEINT)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2))
       END AS cache_hit_pct,
       cached_tokens, total_input_tokens
FROM s
ORDER BY cache_hit_pct DESC NULLS LAST, provider
"""


def cost_burn_trend(spark: SparkSession, folder: str, start=None, end=None, bases: Sequence[str] = tuple(MEASUREMENT_BASES)) -> DataFrame:
    """Hourly cost per source for the chosen measurement bases."""
    return ops.cost_burn_trend(_facts(spark, folder), start, end, bases)


COST_BURN_TREND_SQL = """
SELECT make_timestamp(epoch_us(window_start) - (epoch_us(window_start) % 3600000000)) AS hour,
       source_system,
       SUM(cost_usd) AS cost_usd
FROM usage_facts
WHERE measurement_basis IN ('exact', 'provider_aggregate', 'derived_estimate')
GROUP BY 1, 2
ORDER BY 1, 2
"""


def cache_efficiency_by_source(spark: SparkSession, folder: str, start=None) -> DataFrame:
    """Cache efficiency per source with a colour band."""
    return ops.cache_efficiency_by_source(_facts(spark, folder), start)


CACHE_EFFICIENCY_BY_SOURCE_SQL = """
WITH s AS (
  SELECT source_system, SUM(cached_read_tokens) AS c, SUM(input_tokens) AS i
  FROM usage_facts WHERE cached_read_tokens IS NOT NULL GROUP BY source_system
), e AS (
  SELECT source_system,
         CASE WHEN i IS NULL OR i = 0 THEN NULL ELSE 100.0::DOUBLE * c::DOUBLE / i::DOUBLE END AS efficiency
  FROM s
)
SELECT source_system, efficiency,
       CASE WHEN efficiency IS NULL THEN NULL WHEN efficiency < 10 THEN 'red'
            WHEN efficiency < 30 THEN 'yellow' ELSE 'green' END AS band
FROM e ORDER BY source_system
"""


def tokens_by_source(spark: SparkSession, folder: str, start=None) -> DataFrame:
    """Total tokens per source, largest first."""
    return ops.tokens_by_source(_facts(spark, folder), start)


TOKENS_BY_SOURCE_SQL = """
SELECT source_system, SUM(input_tokens + output_tokens) AS total_tokens
FROM usage_facts GROUP BY source_system
ORDER BY total_tokens DESC NULLS FIRST, source_system
"""


def usage_report_by_provider(spark: SparkSession, folder: str, start=None, end=None, source=None, provider=None, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Usage report grouped by provider over the last seven days by default."""
    return ops.usage_report(_facts(spark, folder), "provider", start, end, source, provider, as_of)


def usage_report_by_source(spark: SparkSession, folder: str, start=None, end=None, source=None, provider=None, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Usage report grouped by source."""
    return ops.usage_report(_facts(spark, folder), "source", start, end, source, provider, as_of)


def usage_report_by_model(spark: SparkSession, folder: str, start=None, end=None, source=None, provider=None, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Usage report grouped by model id."""
    return ops.usage_report(_facts(spark, folder), "model", start, end, source, provider, as_of)


def usage_report_by_day(spark: SparkSession, folder: str, start=None, end=None, source=None, provider=None, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Usage report grouped by UTC day."""
    return ops.usage_report(_facts(spark, folder), "day", start, end, source, provider, as_of)


def usage_report_by_user(spark: SparkSession, folder: str, start=None, end=None, source=None, provider=None, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Usage report grouped by user; rows without a user form one group."""
    return ops.usage_report(_facts(spark, folder), "user", start, end, source, provider, as_of)


def usage_summary(spark: SparkSession, folder: str, start=None, end=None, source=None, provider=None, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Grand totals over the usage report's rows."""
    return ops.usage_summary(_facts(spark, folder), start, end, source, provider, as_of)


def _usage_report_sql(group_expr: str) -> str:
    return f"""
SELECT {group_expr} AS group_key,
       SUM(input_tokens) AS input_tokens,
       SUM(output_tokens) AS output_tokens,
       SUM(COALESCE(cached_read_tokens, 0)) AS cached_read_tokens,
       CAST(SUM(COALESCE(cost_usd, 0)) AS DECIMAL(22,6)) AS cost_usd,
       COUNT(DISTINCT model_id) AS models_count,
       make_timestamp(MIN(epoch_us(window_start))) AS earliest_window,
       make_timestamp(MAX(epoch_us(window_end))) AS latest_window
FROM usage_facts
WHERE epoch_us(window_start) >= 1779667500000000 AND epoch_us(window_start) < 1780272300000000
GROUP BY 1
ORDER BY cost_usd DESC NULLS FIRST, group_key
"""


USAGE_REPORT_BY_PROVIDER_SQL = _usage_report_sql("provider")
USAGE_REPORT_BY_SOURCE_SQL = _usage_report_sql("source_system")
USAGE_REPORT_BY_MODEL_SQL = _usage_report_sql("model_id")
USAGE_REPORT_BY_USER_SQL = _usage_report_sql("user_id")
USAGE_REPORT_BY_DAY_SQL = _usage_report_sql("make_timestamp(epoch_us(window_start) - (epoch_us(window_start) % 86400000000))")

USAGE_SUMMARY_SQL = """
SELECT CAST(COALESCE(SUM(COALESCE(input_tokens, 0)), 0) AS BIGINT) AS total_input,
       CAST(COALESCE(SUM(COALESCE(output_tokens, 0)), 0) AS BIGINT) AS total_output,
       CAST(COALESCE(SUM(COALESCE(cost_usd, 0)), 0) AS DECIMAL(22,6)) AS total_cost_usd
FROM usage_facts
WHERE epoch_us(window_start) >= 1779667500000000 AND epoch_us(window_start) < 1780272300000000
"""


def cost_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Gateway-priced cost against provider-reported cost per day and model id."""
    return ops.cost_reconciliation(_facts(spark, folder))


COST_RECONCILIATION_SQL = """
SELECT CAST(make_timestamp(epoch_us(window_start) - (epoch_us(window_start) % 86400000000)) AS DATE) AS day,
       model_id,
       CAST(SUM(CASE WHEN source_system = 'litellm' THEN COALESCE(cost_usd, 0) ELSE 0 END) AS DECIMAL(22,6)) AS gateway_cost,
       CAST(SUM(CASE WHEN source_system <> 'litellm' THEN COALESCE(cost_usd, 0) ELSE 0 END) AS DECIMAL(22,6)) AS reported_cost,
       CAST(SUM(CASE WHEN source_system = 'litellm' THEN COALESCE(cost_usd, 0) ELSE 0 END)
          - SUM(CASE WHEN source_system <> 'litellm' THEN COALESCE(cost_usd, 0) ELSE 0 END) AS DECIMAL(23,6)) AS difference
FROM usage_facts
WHERE source_system IN ('litellm', 'openai_api', 'anthropic_api')
GROUP BY 1, 2
ORDER BY 1, 2
"""
