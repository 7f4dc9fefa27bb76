"""Dashboard panels and the usage report API over the fact table.

Each function takes the fact table (any DataFrame with the fact columns) and
returns the report as a lazy DataFrame.  Filters are plain comparisons on
stored columns, so they reach the Parquet scan; every report is one partial
plus final hash aggregation.  Rows are placed whole at their ``window_start``;
windows are never prorated across buckets.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.functions.columns import MICROS_PER_DAY, floor_to_grid, micros
from tollbook.schema import DEFAULT_AS_OF, MEASUREMENT_BASES


def _range_filter(df: DataFrame, start, end, *, end_inclusive: bool) -> DataFrame:
    if start is not None:
        df = df.filter(F.col("window_start") >= F.lit(start))
    if end is not None:
        df = df.filter(F.col("window_start") <= F.lit(end) if end_inclusive else F.col("window_start") < F.lit(end))
    return df


def _sum_tokens_both_known() -> Column:
    """SUM(input + output): a row adds only when both counts are known."""
    return F.sum(F.col("input_tokens") + F.col("output_tokens"))


def cost_by_provider(facts: DataFrame, start=None, end=None) -> DataFrame:
    """Total cost, tokens and distinct models per provider; rows without a cost are left out."""
    rows = _range_filter(facts, start, end, end_inclusive=True).filter(F.col("cost_usd").isNotNull())
    return (
        rows.groupBy("provider")
        .agg(
            F.sum("cost_usd").alias("total_cost_usd"),
            _sum_tokens_both_known().alias("total_tokens"),
            F.countDistinct("model_id").alias("models_used"),
        )
        .orderBy(F.col("total_cost_usd").desc_nulls_first(), "provider")
    )


def usage_over_time(facts: DataFrame, start=None, end=None, interval: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Input and output tokens per epoch-aligned time bucket and source."""
    rows = _range_filter(facts, start, end, end_inclusive=True)
    return (
        rows.withColumn("bucket_start", floor_to_grid("window_start", micros(interval)))
        .groupBy("bucket_start", "source_system")
        .agg(F.sum("input_tokens").alias("input_tokens"), F.sum("output_tokens").alias("output_tokens"))
        .orderBy("bucket_start", "source_system")
    )


def _percent_2dp(part: Column, whole: Column) -> Column:
    """round(100 * part / whole, 2), ties up, in exact integer arithmetic; NULL when whole is 0 or NULL."""
    p = part.cast("decimal(20,0)")
    w = whole.cast("decimal(20,0)")
    hundredths = F.floor((p * F.lit(20000) + w) / (w * F.lit(2)))
    return F.when(w.isNull() | (w == 0), F.lit(None)).otherwise((hundredths / F.lit(100)).cast("decimal(10,2)"))


def cache_hit_by_provider(facts: DataFrame, start=None, end=None) -> DataFrame:
    """Share of input served from cache per provider, over rows that report cache."""
    rows = _range_filter(facts, start, end, end_inclusive=True).filter(F.col("cached_read_tokens").isNotNull())
    agg = rows.groupBy("provider").agg(
        F.sum("cached_read_tokens").alias("cached_tokens"), F.sum("input_tokens").alias("total_input_tokens")
    )
    return agg.select(
        "provider",
        _percent_2dp(F.col("cached_tokens"), F.col("total_input_tokens")).alias("cache_hit_pct"),
        "cached_tokens",
        "total_input_tokens",
    ).orderBy(F.col("cache_hit_pct").desc_nulls_last(), "provider")


def cost_burn_trend(facts: DataFrame, start=None, end=None, bases: Sequence[str] = tuple(MEASUREMENT_BASES)) -> DataFrame:
    """Hourly cost per source for the chosen measurement bases (upper bound inclusive)."""
    rows = _range_filter(facts, start, end, end_inclusive=True).filter(F.col("measurement_basis").isin(list(bases)))
    return (
        rows.withColumn("hour", floor_to_grid("window_start", 3_600_000_000))
        .groupBy("hour", "source_system")
        .agg(F.sum("cost_usd").alias("cost_usd"))
        .orderBy("hour", "source_system")
    )


def cache_efficiency_by_source(facts: DataFrame, start=None) -> DataFrame:
    """Unrounded cache efficiency per source since ``start`` with a colour band."""
    rows = _range_filter(facts, start, None, end_inclusive=True).filter(F.col("cached_read_tokens").isNotNull())
    agg = rows.groupBy("source_system").agg(
        F.sum("cached_read_tokens").alias("cached"), F.sum("input_tokens").alias("inp")
    )
    eff = F.when(F.col("inp").isNull() | (F.col("inp") == 0), F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * F.col("cached").cast("double") / F.col("inp").cast("double")
    )
    return (
        agg.select("source_system", eff.alias("efficiency"))
        .withColumn(
            "band",
            F.when(F.col("efficiency").isNull(), F.lit(None).cast("string"))
            .when(F.col("efficiency") < 10, F.lit("red"))
            .when(F.col("efficiency") < 30, F.lit("yellow"))
            .otherwise(F.lit("green")),
        )
        .orderBy("source_system")
    )


def tokens_by_source(facts: DataFrame, start=None) -> DataFrame:
    """Total tokens per source since ``start``, largest first, NULL totals first."""
    rows = _range_filter(facts, start, None, end_inclusive=True)
    return (
        rows.groupBy("source_system")
        .agg(_sum_tokens_both_known().alias("total_tokens"))
        .orderBy(F.col("total_tokens").desc_nulls_first(), "source_system")
    )


# Report API -----------------------------------------------------------------

REPORT_GROUPS = ("provider", "source", "model", "day", "user")


def _group_column(group: str) -> Column:
    if group == "day":
        return floor_to_grid("window_start", MICROS_PER_DAY)
    return F.col({"provider": "provider", "source": "source_system", "model": "model_id", "user": "user_id"}[group])


def report_rows(facts: DataFrame, start=None, end=None, source: str | None = None, provider: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows a usage report covers: ``start <= window_start < end``, optionally one
    source and one provider.  A missing start is seven days before ``as_of``, a
    missing end ``as_of``."""
    start, end = start or as_of - dt.timedelta(days=7), end or as_of
    rows = _range_filter(facts, start, end, end_inclusive=False)
    if source is not None:
        rows = rows.filter(F.col("source_system") == source)
    if provider is not None:
        rows = rows.filter(F.col("provider") == provider)
    return rows


def usage_report(facts: DataFrame, group: str = "provider", start=None, end=None, source: str | None = None, provider: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Token, cache and cost totals per group, most expensive first.

    ``group`` is one of provider, source, model, day or user; anything else is an error.
    """
    if group not in REPORT_GROUPS:
        raise ValueError(f"group must be one of {sorted(REPORT_GROUPS)}, not {group!r}")
    rows = report_rows(facts, start, end, source, provider, as_of)
    return (
        rows.groupBy(_group_column(group).alias("group_key"))
        .agg(
            F.sum("input_tokens").alias("input_tokens"),
            F.sum("output_tokens").alias("output_tokens"),
            F.sum(F.coalesce(F.col("cached_read_tokens"), F.lit(0))).alias("cached_read_tokens"),
            F.sum(F.coalesce(F.col("cost_usd"), F.lit(0).cast("decimal(12,6)"))).alias("cost_usd"),
            F.countDistinct("model_id").alias("models_count"),
            F.min("window_start").alias("earliest_window"),
            F.max("window_end").alias("latest_window"),
        )
        .orderBy(F.col("cost_usd").desc_nulls_first(), "group_key")
    )


def usage_summary(facts: DataFrame, start=None, end=None, source: str | None = None, provider: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Grand totals of input, output and cost over the report's rows; zeros when empty."""
    rows = report_rows(facts, start, end, source, provider, as_of)
    return rows.agg(
        F.coalesce(F.sum(F.coalesce(F.col("input_tokens"), F.lit(0))), F.lit(0)).cast("bigint").alias("total_input"),
        F.coalesce(F.sum(F.coalesce(F.col("output_tokens"), F.lit(0))), F.lit(0)).cast("bigint").alias("total_output"),
        F.coalesce(F.sum(F.coalesce(F.col("cost_usd"), F.lit(0).cast("decimal(12,6)"))), F.lit(0).cast("decimal(22,6)"))
        .cast("decimal(22,6)")
        .alias("total_cost_usd"),
    )


def cost_reconciliation(facts: DataFrame) -> DataFrame:
    """Per UTC day and model id: cost the gateway priced against cost providers reported."""
    zero = F.lit(0).cast("decimal(12,6)")
    cost = F.coalesce(F.col("cost_usd"), zero)
    rows = facts.filter(F.col("source_system").isin("litellm", "openai_api", "anthropic_api"))
    agg = rows.groupBy(F.to_date(floor_to_grid("window_start", MICROS_PER_DAY)).alias("day"), "model_id").agg(
        F.sum(F.when(F.col("source_system") == "litellm", cost).otherwise(zero)).alias("gateway_cost"),
        F.sum(F.when(F.col("source_system") != "litellm", cost).otherwise(zero)).alias("reported_cost"),
    )
    return agg.withColumn(
        "difference", (F.col("gateway_cost") - F.col("reported_cost")).cast("decimal(23,6)")
    ).orderBy("day", "model_id")
