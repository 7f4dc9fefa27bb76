"""Ingest jobs: landed payloads, plans and uploads to canonical usage facts.

Each ``*_rows`` function turns raw input into canonical records (with an
``_order`` column: the higher wins among records of one key) and is shared by
the batch jobs, the collection cycle and the streaming jobs.  The jobs merge
the rows into the fact table and return the written canonical rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.functions.columns import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    add_micros,
    billing_period,
    derive_provider,
    estimate_tokens_from_lines,
    first_non_empty,
    round_half_up_long,
    utc_day,
)
from tollbook.plans.gateway import priced_gateway_rows
from tollbook.plans.merge import merged_canonical
from tollbook.schema import DEFAULT_AS_OF
from tollbook.session import new_work_dir, use_utc
from tollbook.sources import payloads as pl
from tollbook.sources.tables import read_table

ORDER = "_order"


# ---------------------------------------------------------------------------
# Gateway increase answers
# ---------------------------------------------------------------------------


def gateway_increase_rows(payloads: DataFrame, prices: DataFrame) -> DataFrame:
    """Priced hourly gateway rows from landed increase answers.

    Per window, identity and query the newest usable answer counts; a repeated
    (model, model_id) in one answer keeps its later result.
    """
    answers = pl.latest(pl.usable_metric_vectors(payloads), ["identity", "window_start", "window_end", "query"])
    results = pl.metric_vector_results(answers)
    per_model = results.groupBy("identity", "window_start", "window_end", "model", "model_id").agg(
        F.max_by(F.when(F.col("query") == "input", F.col("value")), F.when(F.col("query") == "input", F.col("pos"))).alias("inp"),
        F.max_by(F.when(F.col("query") == "output", F.col("value")), F.when(F.col("query") == "output", F.col("pos"))).alias("out"),
        F.max_by(F.when(F.col("query") == "cached", F.col("value")), F.when(F.col("query") == "cached", F.col("pos"))).alias("cached"),
        F.max("seq").alias("_seq"),
        F.max("pos").alias("_pos"),
    )
    # Models that share a model_id share a key: the newer answer wins, then the later place in it, then the name.
    per_model = per_model.withColumn(ORDER, F.struct("_seq", "_pos", "model"))
    has_io = F.col("inp").isNotNull() | F.col("out").isNotNull()
    inp = round_half_up_long(F.coalesce(F.col("inp"), F.lit(0.0)))
    out = round_half_up_long(F.coalesce(F.col("out"), F.lit(0.0)))
    rows = per_model.filter(has_io & ((inp != 0) | (out != 0))).select(
        F.lit("litellm").alias("source_system"),
        derive_provider("model", "model_id").alias("provider"),
        "model",
        "model_id",
        "window_start",
        "window_end",
        F.lit("hour").alias("granularity"),
        F.lit("exact").alias("measurement_basis"),
        inp.alias("input_tokens"),
        out.alias("output_tokens"),
        round_half_up_long("cached").alias("cached_read_tokens"),
        F.lit(None).cast("bigint").alias("cached_write_tokens"),
        F.lit(None).cast("decimal(12,6)").alias("cost_usd"),
        F.col("identity").alias("user_id"),
        F.col(ORDER),
    )
    return priced_gateway_rows(rows, prices, ORDER)


def skipped_answers(payloads: DataFrame) -> DataFrame:
    """How many gateway increase answers cannot be used, per reason."""
    answers = payloads.filter(F.col("kind") == "metric_vector")
    unanswered = answers.filter(F.col("http_status").isNull()).select(F.lit("no_status").alias("reason"))
    reasons = quarantine_reasons(answers.filter(F.col("http_status").isNotNull())).select("reason")
    return reasons.unionByName(unanswered).groupBy("reason").agg(F.count(F.lit(1)).alias("payloads"))


def ingest_gateway_increases(spark: SparkSession, folder: str, run_time: dt.datetime = DEFAULT_AS_OF, store_dir: str | None = None) -> DataFrame:
    """Landed hourly increase answers to priced hourly facts, merged.

    The counts of skipped answers are added to a folder named like the store plus '-skipped'."""
    use_utc(spark)
    landed = read_table(spark, folder, "landed_payloads")
    store_dir = (store_dir or new_work_dir(spark, "usage_facts")).rstrip("/")
    skipped_answers(landed).withColumn("run_time", F.lit(run_time)).write.mode("append").parquet(f"{store_dir}-skipped")
    rows = gateway_increase_rows(landed, read_table(spark, folder, "price_list"))
    return merged_canonical(spark, folder, rows, run_time, store_dir, order=ORDER)


# ---------------------------------------------------------------------------
# Provider daily reports
# ---------------------------------------------------------------------------


def _with_reported_cost(records: DataFrame, costs: DataFrame) -> DataFrame:
    """Left join of the reported cost of the same identity (NULLs equal), window and model."""
    keys = ["identity", "window_start", "window_end", "model"]
    costs = costs.select(*[F.col(k).alias(f"_cost_{k}") for k in keys], "reported_cost")
    same = [F.col(k).eqNullSafe(F.col(f"_cost_{k}")) for k in keys]
    return records.join(costs, same, "left").drop(*[f"_cost_{k}" for k in keys])


def openai_usage_rows(payloads: DataFrame) -> DataFrame:
    """First-provider daily facts with reported cost; a record without a model finds no cost."""
    answers = pl.latest_reports(payloads, "openai_api", ["usage_buckets", "cost_buckets"])
    recs = pl.usage_bucket_records(answers)
    return openai_facts(_with_reported_cost(recs, pl.reported_costs(answers)))


def openai_facts(records: DataFrame) -> DataFrame:
    """Canonical rows of first-provider usage records with their ``reported_cost``; idle ones are dropped."""
    order = F.struct(F.col("seq"), F.col("bpos"), F.col("rpos"))
    return records.filter((F.col("input_tokens") != 0) | (F.col("output_tokens") != 0)).select(
        F.lit("openai_api").alias("source_system"),
        F.lit("openai").alias("provider"),
        F.col("model"),
        F.col("model").alias("model_id"),
        F.col("bucket_start").alias("window_start"),
        F.col("bucket_end").alias("window_end"),
        F.lit("day").alias("granularity"),
        F.lit("exact").alias("measurement_basis"),
        "input_tokens",
        "output_tokens",
        F.lit(None).cast("bigint").alias("cached_read_tokens"),
        F.lit(None).cast("bigint").alias("cached_write_tokens"),
        F.when(F.col("model_missing"), F.lit(None)).otherwise(F.col("reported_cost")).cast("decimal(12,6)").alias("cost_usd"),
        F.col("identity").alias("user_id"),
        order.alias(ORDER),
    )


def anthropic_usage_rows(payloads: DataFrame) -> DataFrame:
    """Second-provider daily facts with cache reads and writes and reported cost."""
    answers = pl.latest_reports(payloads, "anthropic_api", ["cache_usage_buckets", "cost_buckets"])
    recs = pl.cache_usage_bucket_records(answers)
    return anthropic_facts(_with_reported_cost(recs, pl.reported_costs(answers)))


def anthropic_facts(records: DataFrame) -> DataFrame:
    """Canonical rows of second-provider usage records with their ``reported_cost``; idle ones are dropped."""
    order = F.struct(F.col("seq"), F.col("bpos"), F.col("rpos"))
    return records.filter((F.col("input_tokens") != 0) | (F.col("output_tokens") != 0)).select(
        F.lit("anthropic_api").alias("source_system"),
        F.lit("anthropic").alias("provider"),
        F.col("model"),
        F.col("model").alias("model_id"),
        F.col("bucket_start").alias("window_start"),
        F.col("bucket_end").alias("window_end"),
        F.lit("day").alias("granularity"),
        F.lit("exact").alias("measurement_basis"),
        "input_tokens",
        "output_tokens",
        "cached_read_tokens",
        "cached_write_tokens",
        F.col("reported_cost").cast("decimal(12,6)").alias("cost_usd"),
        F.col("identity").alias("user_id"),
        order.alias(ORDER),
    )


def ingest_openai_usage(spark: SparkSession, folder: str, run_time: dt.datetime = DEFAULT_AS_OF, store_dir: str | None = None) -> DataFrame:
    """First provider's landed usage and cost reports to daily facts, merged."""
    use_utc(spark)
    rows = openai_usage_rows(read_table(spark, folder, "landed_payloads"))
    return merged_canonical(spark, folder, rows, run_time, store_dir, order=ORDER)


def ingest_anthropic_usage(spark: SparkSession, folder: str, run_time: dt.datetime = DEFAULT_AS_OF, store_dir: str | None = None) -> DataFrame:
    """Second provider's landed usage and cost reports to daily facts, merged."""
    use_utc(spark)
    rows = anthropic_usage_rows(read_table(spark, folder, "landed_payloads"))
    return merged_canonical(spark, folder, rows, run_time, store_dir, order=ORDER)


# ---------------------------------------------------------------------------
# Organisation daily reports
# ---------------------------------------------------------------------------


def daily_report_rows(payloads: DataFrame) -> DataFrame:
    """Daily facts from the organisation's daily reports in all four envelopes.

    Tokens come from the first complete pair of reported totals
    (provider_aggregate), else are estimated from lines (derived_estimate);
    a record with neither is dropped, as is one with no activity.
    """
    recs = pl.daily_report_records(payloads)
    r = F.col("rec")
    pair1 = r["total_tokens_prompted"].isNotNull() & r["total_tokens_generated"].isNotNull()
    pair2 = r["total_prompt_tokens"].isNotNull() & r["total_completion_tokens"].isNotNull()
    has_lines = r["lines_accepted"].isNotNull() | r["lines_suggested"].isNotNull()
    est_in, est_out = estimate_tokens_from_lines(r["lines_accepted"], r["lines_suggested"])
    inp = (
        F.when(pair1, round_half_up_long(r["total_tokens_prompted"]))
        .when(pair2, round_half_up_long(r["total_prompt_tokens"]))
        .when(has_lines, est_in)
    )
    out = (
        F.when(pair1, round_half_up_long(r["total_tokens_generated"]))
        .when(pair2, round_half_up_long(r["total_completion_tokens"]))
        .when(has_lines, est_out)
    )
    basis = F.when(pair1 | pair2, F.lit("provider_aggregate")).when(has_lines, F.lit("derived_estimate"))
    day = utc_day("day")
    rows = recs.select(
        F.lit("copilot").alias("source_system"),
        F.lit("github").alias("provider"),
        F.coalesce(first_non_empty(r["model"], r["model_name"]), F.lit("copilot-completions")).alias("model"),
        F.coalesce(first_non_empty(r["model_id"], r["model_version"]), F.lit("github-copilot-org-daily")).alias("model_id"),
        day.alias("window_start"),
        add_micros(day, MICROS_PER_DAY).alias("window_end"),
        F.lit("day").alias("granularity"),
        basis.alias("measurement_basis"),
        inp.alias("input_tokens"),
        out.alias("output_tokens"),
        F.lit(None).cast("bigint").alias("cached_read_tokens"),
        F.lit(None).cast("bigint").alias("cached_write_tokens"),
        F.lit(None).cast("decimal(12,6)").alias("cost_usd"),
        F.lit(None).cast("string").alias("user_id"),
        F.struct(F.col("seq"), F.col("pos")).alias(ORDER),
    )
    return rows.filter(F.col("measurement_basis").isNotNull() & ((F.col("input_tokens") != 0) | (F.col("output_tokens") != 0)))


def ingest_daily_reports(spark: SparkSession, folder: str, run_time: dt.datetime = DEFAULT_AS_OF, store_dir: str | None = None) -> DataFrame:
    """Organisation daily reports to daily facts, merged."""
    use_utc(spark)
    rows = daily_report_rows(read_table(spark, folder, "landed_payloads"))
    return merged_canonical(spark, folder, rows, run_time, store_dir, order=ORDER)


# ---------------------------------------------------------------------------
# Manual uploads
# ---------------------------------------------------------------------------


def parse_record_time(text: Column) -> Column:
    """A date or timestamp text: ten characters or fewer is a UTC date, longer
    is an ISO timestamp (no zone means UTC); NULL when unparsable."""
    return F.when(F.length(text) <= 10, F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))).otherwise(text.try_cast("timestamp"))


def _plain_count(text: Column) -> Column:
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint")).otherwise(F.lit(0)).cast("bigint")


def placed_manual_records(payloads: DataFrame) -> DataFrame:
    """Manual upload records with their date parsed and ``reject`` set to
    'no_date' or 'bad_date' when they cannot be placed in time."""
    recs = pl.manual_records(payloads)
    f = F.col("f")
    date_text = first_non_empty(f["date"], f["window_start"])
    date_ts = parse_record_time(date_text)
    reject = F.when(date_text.isNull(), F.lit("no_date")).when(date_ts.isNull(), F.lit("bad_date"))
    return recs.withColumn("record_time", date_ts).withColumn("reject", reject)


def manual_rows(payloads: DataFrame, placed: DataFrame | None = None, *more: str) -> DataFrame:
    """Canonical records of the placeable manual upload records; ``more`` names further columns of ``placed`` to keep."""
    recs = (placed if placed is not None else placed_manual_records(payloads)).filter(F.col("reject").isNull())
    f = F.col("f")
    gran = F.coalesce(F.nullif(F.lower(F.trim(f["granularity"])), F.lit("")), F.lit("day"))
    ws_text = f["window_start"]
    hour_start = parse_record_time(ws_text)
    explicit_end = parse_record_time(f["window_end"])
    is_hour = (gran == "hour") & ws_text.isNotNull() & hour_start.isNotNull()
    day_start = utc_day("record_time")
    start = F.when(is_hour, hour_start).otherwise(day_start)
    default_end = F.when(is_hour, add_micros(hour_start, MICROS_PER_HOUR)).otherwise(add_micros(day_start, MICROS_PER_DAY))
    model_id = F.coalesce(first_non_empty(f["model_id"], f["model"]), F.lit("unknown"))
    model = F.coalesce(first_non_empty(f["model"]), model_id)
    cost = f["cost_usd"].try_cast("decimal(18,6)")
    return recs.select(
        F.lit("manual").alias("source_system"),
        F.coalesce(first_non_empty(f["provider"]), F.lit("unknown")).alias("provider"),
        model.alias("model"),
        model_id.alias("model_id"),
        start.alias("window_start"),
        F.coalesce(explicit_end, default_end).alias("window_end"),
        gran.alias("granularity"),
        F.lit("derived_estimate").alias("measurement_basis"),
        _plain_count(f["input_tokens"]).alias("input_tokens"),
        _plain_count(f["output_tokens"]).alias("output_tokens"),
        F.lit(None).cast("bigint").alias("cached_read_tokens"),
        F.lit(None).cast("bigint").alias("cached_write_tokens"),
        cost.alias("cost_usd"),
        F.coalesce(first_non_empty(f["user_id"]), F.col("identity")).alias("user_id"),
        F.struct(F.col("seq"), F.col("record_no")).alias(ORDER),
        F.col("record_time"),
        *more,
    )


def ingest_manual_imports(spark: SparkSession, folder: str, run_time: dt.datetime = DEFAULT_AS_OF, store_dir: str | None = None) -> DataFrame:
    """Uploaded CSV and JSON usage files to facts; undatable records and
    non-array JSON files are set aside (see ``manual_import_rejects`` and
    ``payload_quarantine``); the rest is merged."""
    use_utc(spark)
    rows = manual_rows(read_table(spark, folder, "landed_payloads")).drop("record_time")
    return merged_canonical(spark, folder, rows, run_time, store_dir, order=ORDER)


def manual_import_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Upload records that cannot be placed in time, with file and record number."""
    use_utc(spark)
    placed = placed_manual_records(read_table(spark, folder, "landed_payloads"))
    return placed.filter(F.col("reject").isNotNull()).select(
        "payload_id", F.col("record_no").cast("int").alias("record_no"), F.col("reject").alias("reason")
    )


# ---------------------------------------------------------------------------
# Subscriptions
# ---------------------------------------------------------------------------

DEFAULT_WINDOW_END = dt.datetime(2026, 6, 1, 0, 0, tzinfo=dt.timezone.utc)


def subscription_rows(plans: DataFrame, window_end: dt.datetime | Column = DEFAULT_WINDOW_END, now: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One flat-fee fact per enabled plan with a positive fee, for the billing
    period holding ``window_end``; periods starting after ``now`` give nothing."""
    active = plans.filter(F.col("enabled") & (F.col("monthly_cost_usd") > 0))
    reference = window_end if isinstance(window_end, Column) else F.lit(window_end)
    start, end = billing_period(reference.cast("timestamp"), F.col("billing_day"))
    rows = active.select(
        F.lit("subscription").alias("source_system"),
        F.col("provider"),
        F.coalesce(F.col("plan"), F.col("name")).alias("model"),
        F.concat(F.lit("subscription:"), F.col("name")).alias("model_id"),
        start.alias("window_start"),
        end.alias("window_end"),
        F.lit("month").alias("granularity"),
        F.lit("derived_estimate").alias("measurement_basis"),
        F.lit(None).cast("bigint").alias("input_tokens"),
        F.lit(None).cast("bigint").alias("output_tokens"),
        F.lit(None).cast("bigint").alias("cached_read_tokens"),
        F.lit(None).cast("bigint").alias("cached_write_tokens"),
        F.col("monthly_cost_usd").cast("decimal(12,6)").alias("cost_usd"),
        F.lit(None).cast("string").alias("user_id"),
        F.col("name").alias(ORDER),
    )
    return rows.filter(F.col("window_start") <= F.lit(now))


def ingest_subscriptions(spark: SparkSession, folder: str, window_end: dt.datetime = DEFAULT_WINDOW_END, now: dt.datetime = DEFAULT_AS_OF, store_dir: str | None = None) -> DataFrame:
    """Flat-fee subscription facts for the billing period holding the window end, merged."""
    use_utc(spark)
    rows = subscription_rows(read_table(spark, folder, "plans"), window_end, now)
    return merged_canonical(spark, folder, rows, now, store_dir, order=ORDER)


# ---------------------------------------------------------------------------
# Quarantine
# ---------------------------------------------------------------------------


def quarantine_reason() -> Column:
    """The first reason why a payload yields no usable records, NULL for a usable one."""
    body = F.col("body")
    status = F.col("http_status")
    kind = F.col("kind")
    parsable = pl.is_json(body)
    mv_status = F.from_json(body, pl.METRIC_VECTOR_SCHEMA)["status"]
    return (
        F.when(status == 404, F.lit("not_found"))
        .when(status.isNotNull() & (status != 200), F.lit("http_error"))
        .when(~kind.isin("daily_report_ndjson", "manual_csv") & ~parsable, F.lit("unparsable"))
        .when((kind == "metric_vector") & (F.coalesce(mv_status, F.lit("")) != "success"), F.lit("status_error"))
        .when((kind == "daily_report") & (pl.envelope_shape(body) == "unknown"), F.lit("unknown_shape"))
        .when((kind == "manual_json") & (pl.first_char(body) != "["), F.lit("not_array"))
    )


def quarantine_reasons(payloads: DataFrame) -> DataFrame:
    """Every payload that yields no usable records, with the first reason."""
    return payloads.select("payload_id", "source_system", "kind", quarantine_reason().alias("reason")).filter(F.col("reason").isNotNull())


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landed payloads that yield no usable records, with the reason."""
    use_utc(spark)
    return quarantine_reasons(read_table(spark, folder, "landed_payloads"))


PAYLOAD_QUARANTINE_SQL = """
WITH p AS (
  SELECT payload_id, source_system, kind, http_status, body,
         try(json(body)) IS NOT NULL AND json_valid(body) AS parsable,
         ltrim(body, chr(9) || chr(10) || chr(13) || ' ') AS lb
  FROM landed_payloads
), r AS (
  SELECT payload_id, source_system, kind,
    CASE
      WHEN http_status = 404 THEN 'not_found'
      WHEN http_status IS NOT NULL AND http_status <> 200 THEN 'http_error'
      WHEN kind NOT IN ('daily_report_ndjson', 'manual_csv') AND NOT coalesce(parsable, false) THEN 'unparsable'
      WHEN kind = 'metric_vector' AND coalesce(json_extract_string(body, '$.status'), '') <> 'success' THEN 'status_error'
      WHEN kind = 'daily_report' AND left(lb, 1) = '{'
           AND coalesce(json_extract_string(body, '$.download_url'), '') = ''
           AND coalesce(json_type(body, '$.models'), '') <> 'ARRAY'
           AND coalesce(json_type(body, '$.data'), '') <> 'ARRAY' THEN 'unknown_shape'
      WHEN kind = 'manual_json' AND left(lb, 1) <> '[' THEN 'not_array'
    END AS reason
  FROM p
)
SELECT * FROM r WHERE reason IS NOT NULL
"""
