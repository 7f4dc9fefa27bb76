"""What to collect next and how healthy collection was."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.functions.columns import MICROS_PER_DAY, add_micros, complete_days, utc_day, whole_seconds_between
from tollbook.operators.monitoring import HEARTBEAT, resume_points
from tollbook.operators.series import previous_in_series
from tollbook.schema import DEFAULT_AS_OF, DEFAULT_LAG, SERIES_COLUMNS, UTC
from tollbook.sources.counters import finite_value

FIRST_START = dt.datetime(2024, 1, 1, tzinfo=UTC)
DAILY_KINDS = ["usage_buckets", "cache_usage_buckets", "cost_buckets", "daily_report"]


def collection_plan(facts: DataFrame, registry: DataFrame, now: dt.datetime = DEFAULT_AS_OF, lag: dt.timedelta = DEFAULT_LAG, first_start: dt.datetime = FIRST_START) -> DataFrame:
    """The span each stored (source, model id, user) must fetch next, and one from
    ``first_start`` for each registered source that has stored nothing."""
    stored = resume_points(facts)
    idle = registry.select("source_system").distinct().filter(F.col("source_system") != HEARTBEAT)
    idle = idle.join(stored.select("source_system").distinct(), "source_system", "left_anti")
    nothing = F.lit(None).cast("string")
    spans = stored.withColumnRenamed("resume_at", "collect_from").unionByName(
        idle.select("source_system", nothing.alias("model_id"), nothing.alias("user_id"), F.lit(first_start).alias("collect_from"))
    )
    return spans.withColumn("collect_to", F.lit(now - lag)).filter(F.col("collect_from") < F.col("collect_to"))


def missing_report_days(payloads: DataFrame, rejected: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Whole UTC days for which a daily collector lacks a usable answer fetched after the day.

    ``rejected`` lists unusable payloads by ``payload_id`` with their ``reason``.
    Expected days and answers meet in one aggregation, where NULL identities are equal.
    """
    collector = ["source_system", "identity", "kind"]
    daily = payloads.filter(F.col("kind").isin(DAILY_KINDS))
    days = complete_days(utc_day(F.lit(start)), F.lit(end))
    nothing = F.lit(None)
    expected = daily.select(*collector).distinct().select(
        *collector, F.explode(days).alias("_start"), F.lit(True).alias("_expected"),
        nothing.cast("boolean").alias("_final"), nothing.cast("bigint").alias("seq"), nothing.cast("string").alias("reason"),
    )
    answers = daily.join(rejected.select("payload_id", "reason"), "payload_id", "left").select(
        *collector, F.col("window_start").alias("_start"), F.lit(False).alias("_expected"),
        (F.col("fetched_at") >= add_micros("window_start", MICROS_PER_DAY)).alias("_final"), "seq", "reason",
    )
    usable = F.col("seq").isNotNull() & F.col("reason").isNull()
    found = expected.unionByName(answers).groupBy(*collector, "_start").agg(
        F.max("_expected").alias("_expected"),
        F.count("seq").alias("_answers"),
        F.coalesce(F.max(usable), F.lit(False)).alias("_usable"),
        F.coalesce(F.max(usable & F.col("_final")), F.lit(False)).alias("_complete"),
        F.max(F.struct("seq", "reason"))["reason"].alias("_reason"),
    )
    reason = F.when(F.col("_answers") == 0, F.lit("never_fetched")).when(F.col("_usable"), F.lit("open_day")).otherwise(F.col("_reason"))
    return found.filter(F.col("_expected") & ~F.col("_complete")).select(*collector, F.to_date("_start").alias("day"), reason.alias("reason"))


def scrape_health(samples: DataFrame, late_after: dt.timedelta = DEFAULT_LAG) -> DataFrame:
    """Per job, instance and day: samples, repeats, bad and late ones, counter resets
    and the longest silence before a sample.  Everything but ``repeated_rows``
    counts identical samples once."""
    place = ["job", "instance", "day"]
    distinct = samples.groupBy(*samples.columns).agg(F.count(F.lit(1)).alias("_copies")).withColumn("day", F.to_date("ts"))
    good = finite_value() & (F.col("value") >= 0)
    counts = distinct.groupBy(*place).agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum(F.col("_copies") - 1).alias("repeated_rows"),
        F.count_if(~good).alias("bad_values"),
        F.count_if(F.col("received_at") > F.col("ts") + F.lit(late_after)).alias("late_rows"),
    )
    # Copies of a sample never lie below each other, so they need not be removed here.
    readings = samples.filter(good).select(*SERIES_COLUMNS, "ts", "value", F.to_date("ts").alias("day"))
    readings = previous_in_series(readings, SERIES_COLUMNS, ["ts"], ["value"], "day")
    resets = readings.groupBy(*place).agg(F.count_if(F.col("value") < F.col("prev_value")).alias("resets"))
    signs = samples.select("job", "instance", "ts", F.to_date("ts").alias("day")).distinct()
    signs = previous_in_series(signs, ["job", "instance"], ["ts"], ["ts"], "day")
    gaps = signs.groupBy(*place).agg(F.max(whole_seconds_between("prev_ts", "ts")).alias("longest_gap_seconds"))
    return counts.join(resets, place, "left").join(gaps, place, "left").select(
        *place, "samples", "repeated_rows", "bad_values", "late_rows", F.coalesce("resets", F.lit(0)).alias("resets"), "longest_gap_seconds"
    )
