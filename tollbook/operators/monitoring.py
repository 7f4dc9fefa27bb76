"""Source freshness, the stored status board and the system health verdict.

Freshness is scored from the latest *write* of a source (``MAX(updated_at)``),
so replays of already stored windows count as signs of life.  A heartbeat row
proves that the checker itself ran.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.functions.columns import whole_seconds_between
from tollbook.schema import DEFAULT_AS_OF

HEARTBEAT = "__heartbeat__"

STATUS_COLUMNS = [
    "source_system",
    "status",
    "threshold_seconds",
    "stale_seconds",
    "last_ingest_at",
    "last_check_at",
    "message",
]


def last_ingest_by_source(facts: DataFrame, sources: DataFrame) -> DataFrame:
    """``MAX(updated_at)`` per listed source (a semi join keeps only those)."""
    per_source = facts.groupBy("source_system").agg(F.max("updated_at").alias("last_ingest_at"))
    return per_source.join(sources.select("source_system"), "source_system", "left_semi")


def freshness_check(registry: DataFrame, facts: DataFrame, now: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Score every registered source and add the heartbeat row.

    Status, first match: the override; never_seen without facts; stale when a
    threshold is set and the age in whole seconds exceeds it; else ok.
    Sources with facts but no registry entry are ignored.
    """
    now_ts = F.lit(now).cast("timestamp")
    sources = registry.filter(F.col("source_system") != HEARTBEAT)
    last = last_ingest_by_source(facts, sources)
    scored = sources.join(last, "source_system", "left")
    age = whole_seconds_between(F.col("last_ingest_at"), now_ts)
    overridden = F.col("override_status").isNotNull()
    status = (
        F.when(overridden, F.col("override_status"))
        .when(F.col("last_ingest_at").isNull(), F.lit("never_seen"))
        .when(F.col("threshold_seconds").isNotNull() & (age > F.col("threshold_seconds")), F.lit("stale"))
        .otherwise(F.lit("ok"))
    )
    allowed = F.coalesce(F.format_string("%d seconds allowed", "threshold_seconds"), F.lit("no limit set"))
    message = (
        F.when(overridden, F.col("override_message"))
        .when(F.col("last_ingest_at").isNull(), F.lit("this source has not delivered anything yet"))
        .when(
            F.col("threshold_seconds").isNotNull() & (age > F.col("threshold_seconds")),
            F.format_string("overdue by %d seconds; %s", age - F.col("threshold_seconds"), allowed),
        )
        .otherwise(F.format_string("current; newest row stored %d seconds before this check, %s", age, allowed))
    )
    rows = scored.select(
        "source_system",
        status.alias("status"),
        F.col("threshold_seconds").cast("int").alias("threshold_seconds"),
        age.alias("stale_seconds"),
        "last_ingest_at",
        now_ts.alias("last_check_at"),
        message.alias("message"),
    )
    heartbeat = heartbeat_row(registry, now)
    return rows.unionByName(heartbeat)


def heartbeat_row(registry: DataFrame, now: dt.datetime) -> DataFrame:
    """The checker's own row: ok, age 0, ingest time now, threshold from the registry."""
    now_ts = F.lit(now).cast("timestamp")
    spark = registry.sparkSession
    one = spark.range(1).select(F.lit(HEARTBEAT).alias("source_system"))
    threshold = registry.filter(F.col("source_system") == HEARTBEAT).select("source_system", "threshold_seconds")
    return one.join(threshold, "source_system", "left").select(
        "source_system",
        F.lit("ok").alias("status"),
        F.col("threshold_seconds").cast("int").alias("threshold_seconds"),
        F.lit(0).cast("bigint").alias("stale_seconds"),
        now_ts.alias("last_ingest_at"),
        now_ts.alias("last_check_at"),
        F.lit("freshness of all sources was evaluated").alias("message"),
    )


def replace_status_rows(stored: DataFrame, fresh: DataFrame, checked_by: str = "tollbook") -> DataFrame:
    """The status table after storing ``fresh``: its sources replaced, others kept."""
    new_rows = fresh.select(*STATUS_COLUMNS, F.lit(checked_by).alias("checked_by"))
    kept = stored.join(fresh.select("source_system"), "source_system", "left_anti").select(*STATUS_COLUMNS, "checked_by")
    return kept.unionByName(new_rows)


def status_board(status: DataFrame, now: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stored statuses worst first, with NULL ages as -1 and NULL messages as ''."""
    rank = (
        F.when(F.col("status") == "stale", 0)
        .when(F.col("status") == "never_seen", 1)
        .when(F.col("status") == "ok", 2)
        .when(F.col("status") == "paused", 3)
        .otherwise(4)
    ).cast("int")
    return status.select(
        rank.alias("rank"),
        "source_system",
        "status",
        F.coalesce(F.col("stale_seconds"), F.lit(-1)).cast("bigint").alias("stale_seconds"),
        F.col("threshold_seconds").cast("int").alias("threshold_seconds"),
        F.coalesce(F.col("message"), F.lit("")).alias("message"),
        whole_seconds_between(F.col("last_check_at"), F.lit(now).cast("timestamp")).alias("check_age_seconds"),
    ).orderBy("rank", "source_system")


def health_verdict(status: DataFrame, now: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Counts of ok (heartbeat included), stale, never_seen and paused, and one verdict:
    2 for an empty table; 2 when the heartbeat is older than its threshold; 1 when
    any source is stale; 2 without a heartbeat row; else 0."""
    is_hb = F.col("source_system") == HEARTBEAT
    hb_age = whole_seconds_between(F.col("last_check_at"), F.lit(now).cast("timestamp"))
    agg = status.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.count_if(F.col("status") == "stale").alias("n_stale"),
        F.count_if(F.col("status") == "never_seen").alias("n_never_seen"),
        F.count_if(F.col("status") == "paused").alias("n_paused"),
        F.max(F.when(is_hb, hb_age)).alias("heartbeat_age_seconds"),
        F.max(F.when(is_hb, F.col("threshold_seconds"))).alias("_hb_threshold"),
        F.count_if(is_hb).alias("_hb_rows"),
    )
    verdict = (
        F.when(F.col("_rows") == 0, 2)
        .when(
            F.col("heartbeat_age_seconds").isNotNull()
            & F.col("_hb_threshold").isNotNull()
            & (F.col("heartbeat_age_seconds") > F.col("_hb_threshold")),
            2,
        )
        .when(F.col("n_stale") > 0, 1)
        .when(F.col("_hb_rows") == 0, 2)
        .otherwise(0)
    ).cast("int")
    return agg.select(
        F.col("n_ok").cast("bigint"),
        F.col("n_stale").cast("bigint"),
        F.col("n_never_seen").cast("bigint"),
        F.col("n_paused").cast("bigint"),
        F.col("heartbeat_age_seconds").cast("bigint"),
        verdict.alias("verdict"),
    )


def resume_points(facts: DataFrame) -> DataFrame:
    """Latest stored window end per (source, model id, user), NULL users as one group."""
    return facts.groupBy("source_system", "model_id", "user_id").agg(F.max("window_end").alias("resume_at"))
