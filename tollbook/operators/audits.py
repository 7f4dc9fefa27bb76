"""Data-quality audits of the fact table and the gate that can fail a deployment.

The gate fails on two things only: cache values on the daily-report source,
which never reports cache, and natural keys stored more than once.  The other
audits inform.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, floor_to_grid, is_on_grid
from tollbook.operators.series import prefix_max_in_series
from tollbook.schema import DEFAULT_AS_OF, KEY

# Source whose reports never carry cache columns.
NO_CACHE_SOURCE = "copilot"


def audit_coverage(facts: DataFrame) -> DataFrame:
    """Row count and the time span covered; NULL bounds on an empty table."""
    return facts.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("window_start").alias("earliest_window"),
        F.max("window_end").alias("latest_window"),
    )


def audit_ingest_recency(facts: DataFrame, now: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per source: rows, latest window end, latest first write and hours since it."""
    agg = facts.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.max("window_end").alias("last_window_end"),
        F.max("created_at").alias("last_ingested_at"),
    )
    age_micros = (F.lit(int(now.timestamp() * 1_000_000)) - F.unix_micros("last_ingested_at")).cast("decimal(20,0)")
    hours = F.round(age_micros / F.lit(3_600_000_000).cast("decimal(20,0)"), 1).cast("decimal(10,1)")
    return agg.withColumn("hours_since_last_ingest", hours).orderBy(
        F.col("hours_since_last_ingest").asc_nulls_last(), "source_system"
    )


def audit_cache_nulls(facts: DataFrame) -> DataFrame:
    """Daily-report rows carrying a cache value (0 counts as set)."""
    return facts.filter(
        (F.col("source_system") == NO_CACHE_SOURCE)
        & (F.col("cached_read_tokens").isNotNull() | F.col("cached_write_tokens").isNotNull())
    ).select("id", "window_start", "cached_read_tokens", "cached_write_tokens")


def audit_duplicate_keys(facts: DataFrame) -> DataFrame:
    """Natural keys held by more than one row; grouping treats NULL users as equal."""
    return (
        facts.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .filter(F.col("duplicate_count") > 1)
    )


def audit_null_user_duplicates(facts: DataFrame) -> DataFrame:
    """Organisation-level (NULL user) keys held by more than one row."""
    cols = ["source_system", "model_id", "window_start", "window_end"]
    return (
        facts.filter(F.col("user_id").isNull())
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .filter(F.col("duplicate_count") > 1)
    )


def audit_basis_distribution(facts: DataFrame) -> DataFrame:
    """Rows per source and measurement basis."""
    return (
        facts.groupBy("source_system", "measurement_basis")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy("source_system", "measurement_basis")
    )


def audit_last_24h(facts: DataFrame, now: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Tokens, cache reads and cost per source and provider since ``now`` - 24 h."""
    rows = facts.filter(F.col("window_start") >= F.lit(now - dt.timedelta(hours=24)))
    zero_cost = F.lit(0).cast("decimal(12,6)")
    return (
        rows.groupBy("source_system", "provider")
        .agg(
            F.sum("input_tokens").alias("input_tokens_24h"),
            F.sum("output_tokens").alias("output_tokens_24h"),
            F.sum(F.coalesce(F.col("cached_read_tokens"), F.lit(0))).alias("cached_read_24h"),
            F.round(F.sum(F.coalesce(F.col("cost_usd"), zero_cost)), 4).cast("decimal(22,4)").alias("cost_usd_24h"),
        )
        .orderBy(F.col("cost_usd_24h").desc_nulls_first(), "source_system", "provider")
    )


def audit_window_tiling(facts: DataFrame) -> DataFrame:
    """Rows whose window overlaps an earlier window of the same series, or
    starts off the grid of its granularity.

    A series is (source, model id, user).  The running maximum of earlier
    window ends is computed per series and UTC day of ``window_start``, with
    the maximum of earlier days carried in, so a long series is split by day.
    """
    series = ["source_system", "model_id", "user_id"]
    rows = facts.select("id", *series, "window_start", "window_end", "granularity").withColumn(
        "_day", floor_to_grid("window_start", MICROS_PER_DAY)
    )
    with_max = prefix_max_in_series(rows, series, ["window_start", "window_end", "id"], "window_end", "_day", "_prior_end")
    off_grid = (
        F.when(F.col("granularity") == "15min", ~is_on_grid("window_start", 15 * MICROS_PER_MINUTE))
        .when(F.col("granularity") == "hour", ~is_on_grid("window_start", MICROS_PER_HOUR))
        .when(F.col("granularity") == "day", ~is_on_grid("window_start", MICROS_PER_DAY))
        .otherwise(F.lit(False))
    )
    overlaps = F.coalesce(F.col("window_start") < F.col("_prior_end"), F.lit(False))
    return (
        with_max.select("id", *series, "window_start", overlaps.alias("overlaps"), off_grid.alias("off_grid"))
        .filter(F.col("overlaps") | F.col("off_grid"))
    )


def verification_gate(facts: DataFrame) -> DataFrame:
    """The failing checks: cache violations (rows) and duplicate keys (keys), and
    their sum as 'overall'; ``passed`` when failures are 0."""
    cache = audit_cache_nulls(facts).agg(F.count(F.lit(1)).alias("n")).select(F.lit("cache_nulls").alias("check_name"), "n")
    dups = audit_duplicate_keys(facts).agg(F.count(F.lit(1)).alias("n")).select(F.lit("duplicate_keys").alias("check_name"), "n")
    both = cache.unionByName(dups)
    overall = both.agg(F.sum("n").alias("n")).select(F.lit("overall").alias("check_name"), F.col("n").cast("bigint").alias("n"))
    return (
        both.unionByName(overall)
        .select("check_name", F.col("n").cast("bigint").alias("failures"), (F.col("n") == 0).alias("passed"))
    )
