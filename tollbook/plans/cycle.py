"""One collection cycle over all sources, its per-source outcomes, and
user-defined sources.

A cycle covers the last closed hour: its end is ``as_of - lag`` floored to the
hour.  The gateway reads the increase answers of that hour; provider and
daily-report sources read the UTC day holding the hour's start (the open day
is read again every cycle and replaces its earlier version); subscriptions use
the hour's end; manual uploads contribute records dated in that day.  All
records go to the fact table in one merge; a source without a usable payload
contributes nothing and the others go on.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tollbook.functions.columns import MICROS_PER_DAY, add_micros, utc_day
from tollbook.operators import merge as merge_ops
from tollbook.operators import monitoring
from tollbook.operators.store import FactStore
from tollbook.plans import ingest
from tollbook.plans.merge import merge_into_facts
from tollbook.schema import CANONICAL_COLUMNS, DEFAULT_AS_OF, DEFAULT_LAG
from tollbook.session import materialize, new_work_dir, use_utc
from tollbook.sources import payloads as pl
from tollbook.sources.tables import read_table

ORDER = ingest.ORDER
SOURCES = ["litellm", "openai_api", "anthropic_api", "copilot", "subscription", "manual"]


def cycle_window(as_of: dt.datetime, lag: dt.timedelta = DEFAULT_LAG) -> tuple[dt.datetime, dt.datetime]:
    """The last closed hour: ``[end - 1 h, end)`` with ``end = floor_hour(as_of - lag)``."""
    end_s = (int((as_of - lag).timestamp()) // 3600) * 3600
    end = dt.datetime.fromtimestamp(end_s, tz=dt.timezone.utc)
    return end - dt.timedelta(hours=1), end


def _window_payloads(payloads: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    return payloads.filter((F.col("window_start") == F.lit(start)) & (F.col("window_end") == F.lit(end)))


def cycle_inputs(payloads: DataFrame, as_of: dt.datetime, lag: dt.timedelta = DEFAULT_LAG) -> dict[str, DataFrame]:
    """The payloads each source reads in this cycle."""
    start, end = cycle_window(as_of, lag)
    day = dt.datetime.fromtimestamp((int(start.timestamp()) // 86400) * 86400, tz=dt.timezone.utc)
    day_end = day + dt.timedelta(days=1)
    gateway = _window_payloads(payloads.filter(F.col("kind") == "metric_vector"), start, end)
    daily = _window_payloads(payloads, day, day_end)
    report_urls = daily.filter(F.col("kind") == "daily_report").select(
        F.from_json("body", pl.ENVELOPE_SCHEMA)["download_url"].alias("url")
    )
    ndjson = payloads.filter(F.col("kind") == "daily_report_ndjson").join(report_urls, "url", "left_semi")
    return {
        "litellm": gateway,
        "openai_api": daily.filter(F.col("source_system") == "openai_api"),
        "anthropic_api": daily.filter(F.col("source_system") == "anthropic_api"),
        "copilot": daily.filter(F.col("kind") == "daily_report").unionByName(ndjson),
        "manual": payloads.filter(F.col("kind").isin("manual_csv", "manual_json")),
    }


def cycle_payloads(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, lag: dt.timedelta = DEFAULT_LAG) -> DataFrame:
    """The landed payloads that a cycle can use, read once from the whole table and stored for its sources."""
    start, end = cycle_window(as_of, lag)
    day = start.replace(hour=0)
    inside = (F.col("window_start") >= F.lit(day)) & (F.col("window_end") <= F.lit(max(end, day + dt.timedelta(days=1))))
    anytime = F.col("kind").isin("daily_report_ndjson", "manual_csv", "manual_json")
    return materialize(read_table(spark, folder, "landed_payloads").filter(inside | anytime), "cycle-payloads")


def cycle_rows(spark: SparkSession, folder: str, payloads: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, lag: dt.timedelta = DEFAULT_LAG) -> dict[str, DataFrame]:
    """Canonical records each source sends to the merge in this cycle."""
    prices = read_table(spark, folder, "price_list")
    inputs = cycle_inputs(payloads, as_of, lag)
    start, end = cycle_window(as_of, lag)
    day = utc_day(F.lit(start).cast("timestamp"))
    manual = ingest.manual_rows(inputs["manual"])
    manual = manual.filter((F.col("record_time") >= day) & (F.col("record_time") < add_micros(day, MICROS_PER_DAY))).drop("record_time")
    return {
        "litellm": ingest.gateway_increase_rows(inputs["litellm"], prices),
        "openai_api": ingest.openai_usage_rows(inputs["openai_api"]),
        "anthropic_api": ingest.anthropic_usage_rows(inputs["anthropic_api"]),
        "copilot": ingest.daily_report_rows(inputs["copilot"]),
        "subscription": ingest.subscription_rows(read_table(spark, folder, "plans"), end, as_of),
        "manual": manual,
    }


def source_failures(payloads: DataFrame, as_of: dt.datetime, lag: dt.timedelta = DEFAULT_LAG) -> DataFrame:
    """Per payload-driven source: failed when it had no 200 answer for its
    window, or every such answer was unparsable."""
    inputs = cycle_inputs(payloads, as_of, lag)
    parts = []
    for source in ["litellm", "openai_api", "anthropic_api", "copilot"]:
        ok = inputs[source].filter((F.col("http_status") == 200) & (F.col("kind") != "daily_report_ndjson"))
        usable = ok.filter(pl.is_json(F.col("body")))
        parts.append(usable.agg(F.count(F.lit(1)).alias("n")).select(F.lit(source).alias("source_system"), (F.col("n") == 0).alias("failed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _outcomes(spark: SparkSession, sent: dict[str, int], failures: set[str]) -> DataFrame:
    """Per source: rows sent to the merge, whether it failed, and the cycle's exit status."""
    rows = [(s, 0 if s in failures else sent[s], s in failures, 2 if failures else 0) for s in SOURCES]
    return spark.createDataFrame(rows, "source_system string, rows_written bigint, failed boolean, exit_status int")


def run_cycle(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, lag: dt.timedelta = DEFAULT_LAG, store_dir: str | None = None) -> tuple[FactStore, DataFrame, DataFrame]:
    """Run one cycle: returns (store, outcomes, status rows).

    Failed sources are known from a small aggregate over their payloads
    before the merge, so a failed source writes nothing.  The rows of each
    source are counted while the cycle's records are written.  Records that
    break a rule are added, with their reasons, to a folder named like the
    store plus '-rejected'.
    """
    use_utc(spark)
    payloads = cycle_payloads(spark, folder, as_of, lag)
    failures = {r["source_system"] for r in source_failures(payloads, as_of, lag).collect() if r["failed"]}
    # Keys never span sources, so each source collapses its own repeats with its own order.
    records = reduce(DataFrame.unionByName, [merge_ops.conformed(rows, ORDER) for rows in cycle_rows(spark, folder, payloads, as_of, lag).values()])
    valid, sent = F.size("reasons") == 0, Observation("rows sent")
    records = materialize(records.observe(sent, *[F.count_if(valid & (F.col("source_system") == s)).alias(s) for s in SOURCES]), "cycle-records")
    store = FactStore(spark, store_dir or new_work_dir(spark, "usage_facts"))
    records.filter(~valid).write.mode("append").parquet(f"{store.path}-rejected")
    base = read_table(spark, folder, "usage_facts")
    store.merge(merge_ops.cast_canonical(records.filter(valid & ~F.col("source_system").isin(list(failures)))), as_of, base=base)
    status = monitoring.freshness_check(read_table(spark, folder, "source_registry"), store.overlay(base), as_of)
    status_dir = new_work_dir(spark, "watchdog_status")
    monitoring.replace_status_rows(read_table(spark, folder, "watchdog_status"), status).write.mode("overwrite").parquet(status_dir)
    return store, _outcomes(spark, sent.get, failures), spark.read.parquet(status_dir)


def collection_cycle(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, lag: dt.timedelta = DEFAULT_LAG, store_dir: str | None = None) -> DataFrame:
    """The fact table after one collection cycle (freshness stored afterwards)."""
    store, _outcomes, _status = run_cycle(spark, folder, as_of, lag, store_dir)
    table = store.overlay(read_table(spark, folder, "usage_facts"))
    return table.select(*CANONICAL_COLUMNS, "created_at", "updated_at")


def ingest_outcomes(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, lag: dt.timedelta = DEFAULT_LAG) -> DataFrame:
    """Run one cycle and return, per source, rows sent to the merge, failure flag and the exit status."""
    return run_cycle(spark, folder, as_of, lag)[1]


# ---------------------------------------------------------------------------
# User-defined sources
# ---------------------------------------------------------------------------


@dataclasses.dataclass(frozen=True)
class CustomSource:
    """A source that a team adds by two plain DataFrame transformations.

    ``records(payloads, start, end)`` picks the raw records of a time range from
    the landed payloads, or reads them from elsewhere; ``facts(records)`` turns
    them into canonical rows.  An ``_order`` column among these says which of
    two rows of one key is newer.  What the source declares holds for all its
    rows: their granularity and measurement basis, and no cache values unless
    it ``reports_cache``.  A source without ``backfill`` cannot be asked for
    the past, so only the last closed hour is read from it.
    """

    name: str
    records: Callable[[DataFrame, dt.datetime, dt.datetime], DataFrame]
    facts: Callable[[DataFrame], DataFrame]
    granularity: str = "day"
    measurement_basis: str = "exact"
    reports_cache: bool = False
    backfill: bool = True


def run_custom_source(spark: SparkSession, folder: str, source: CustomSource, start: dt.datetime, end: dt.datetime, run_time: dt.datetime = DEFAULT_AS_OF, store_dir: str | None = None) -> DataFrame:
    """Read a window, map it, validate it and merge it; returns written canonical rows."""
    use_utc(spark)
    if not source.backfill:
        start, end = cycle_window(run_time)
    rows = source.facts(source.records(read_table(spark, folder, "landed_payloads"), start, end))
    declared = {"source_system": source.name, "granularity": source.granularity, "measurement_basis": source.measurement_basis}
    rows = rows.withColumns({c: F.lit(v) for c, v in declared.items()})
    if not source.reports_cache:
        rows = rows.withColumns({c: F.lit(None).cast("bigint") for c in ("cached_read_tokens", "cached_write_tokens")})
    if ORDER not in rows.columns:
        rows = rows.withColumn(ORDER, F.lit(0))
    return merge_into_facts(spark, folder, rows, run_time, store_dir, order=ORDER).select(*CANONICAL_COLUMNS)


def _report_file_lines(payloads: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Raw records of landed NDJSON report files whose day lies in [start, end)."""
    files = payloads.filter(
        (F.col("kind") == "daily_report_ndjson") & (F.col("window_start") >= F.lit(start)) & (F.col("window_start") < F.lit(end))
    )
    lines = files.select("window_start", "seq", F.posexplode(F.split("body", "\n")).alias("pos", "line"))
    lines = lines.filter((F.trim("line") != "") & pl.is_json(F.col("line")))
    return lines.withColumn("rec", F.from_json("line", pl.DAILY_RECORD_SCHEMA))


def _report_file_facts(records: DataFrame) -> DataFrame:
    r = F.col("rec")
    inp = F.coalesce(r["total_tokens_prompted"], r["total_prompt_tokens"])
    out = F.coalesce(r["total_tokens_generated"], r["total_completion_tokens"])
    rows = records.filter(inp.isNotNull() & out.isNotNull()).select(
        F.lit("github").alias("provider"),
        F.coalesce(r["model"], r["model_name"], F.lit("unknown")).alias("model"),
        F.coalesce(r["model_id"], r["model_version"], r["model"], r["model_name"], F.lit("unknown")).alias("model_id"),
        utc_day("window_start").alias("window_start"),
        add_micros(utc_day("window_start"), MICROS_PER_DAY).alias("window_end"),
        F.floor(inp + F.lit(0.5)).cast("bigint").alias("input_tokens"),
        F.floor(out + F.lit(0.5)).cast("bigint").alias("output_tokens"),
        F.lit(None).cast("decimal(12,6)").alias("cost_usd"),
        F.lit(None).cast("string").alias("user_id"),
        F.struct("seq", "pos").alias(ORDER),
    )
    return rows


# An example user-defined source: the NDJSON report files, read directly
# with reported totals only (no line estimates), as one team might add.
REPORT_FILES_SOURCE = CustomSource("report_files", _report_file_lines, _report_file_facts, measurement_basis="provider_aggregate")


def custom_source(spark: SparkSession, folder: str, start: dt.datetime | None = None, end: dt.datetime | None = None, run_time: dt.datetime = DEFAULT_AS_OF, store_dir: str | None = None) -> DataFrame:
    """Run the example user-defined source over a window (default: the month before ``run_time``)."""
    end = end or run_time
    start = start or end - dt.timedelta(days=31)
    return run_custom_source(spark, folder, REPORT_FILES_SOURCE, start, end, run_time, store_dir)
