"""Hand-worked cases of the rules, on small rows built here (odd ones included)."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tollbook.functions import columns as C
from tollbook.operators import merge, monitoring, reports
from tollbook.plans import ingest
from tollbook.schema import FACT_SCHEMA

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def naive(*a):
    return dt.datetime(*a)


def test_provider_rules(spark):
    rows = [("llama3", "host1-llama3"), ("Claude-3", "x"), ("o3-mini", "o3-mini"), ("x", "my-openai-proxy"),
            ("gemini-pro", "g"), ("", ""), (None, None), ("bert", "nohyphen")]
    df = spark.createDataFrame(rows, "model string, model_id string")
    got = [r[0] for r in df.select(C.derive_provider("model", "model_id")).collect()]
    assert got == ["host1", "anthropic", "openai", "openai", "google", "local", "local", "nohyphen"]
    inferred = [r[0] for r in df.select(C.infer_provider("model_id")).collect()]
    assert inferred[0] == "unknown" and inferred[2] == "openai"


def test_model_family_strips_date(spark):
    df = spark.createDataFrame([("claude-3-5-sonnet-20241022",), ("gpt-4o",), ("x-2024",)], "m string")
    assert [r[0] for r in df.select(C.model_family("m")).collect()] == ["claude-3-5-sonnet", "gpt-4o", "x-2024"]


def test_cache_hit_counts_only_rows_with_cache(spark):
    facts = spark.createDataFrame([("p", 100, 25), ("p", 900, None)], "provider string, input_tokens long, cached_read_tokens long") \
        .withColumn("window_start", F.lit(ts(2026, 5, 1)).cast("timestamp"))
    row = reports.cache_hit_by_provider(facts).collect()[0]
    assert row["cache_hit_pct"] == decimal.Decimal("25.00")


def test_billing_period_rolls_over(spark):
    df = spark.createDataFrame([(ts(2024, 6, 10), 15), (ts(2024, 1, 31), 31), (ts(2024, 3, 5), None)], "ref timestamp, day int")
    start, end = C.billing_period(F.col("ref"), F.col("day"))
    got = [(r[0], r[1]) for r in df.select(start, end).collect()]
    assert got == [(naive(2024, 5, 15), naive(2024, 6, 15)), (naive(2024, 1, 31), naive(2024, 3, 2)), (naive(2024, 3, 1), naive(2024, 4, 1))]


def test_snap_cursor_up_never_down(spark):
    df = spark.createDataFrame([(ts(2026, 5, 1, 14, 42, 26),), (ts(2026, 5, 1, 14, 45),)], "t timestamp")
    got = [r[0] for r in df.select(C.ceil_to_grid("t", 15 * C.MICROS_PER_MINUTE)).collect()]
    assert got == [naive(2026, 5, 1, 14, 45), naive(2026, 5, 1, 14, 45)]


def test_line_estimates(spark):
    df = spark.createDataFrame([(10.0, None), (None, 50.0), (0.0, 50.0)], "a double, s double")
    inp, out = C.estimate_tokens_from_lines(F.col("a"), F.col("s"))
    assert [(r[0], r[1]) for r in df.select(inp, out).collect()] == [(180, 150), (900, 750), (0, 0)]


def _samples(spark, rows):
    return spark.createDataFrame(
        [("litellm_input_tokens_metric_total", "litellm", "i", "m", "mid", "u", t, v) for t, v in rows],
        "metric string, job string, instance string, model string, model_id string, user string, ts timestamp, value double",
    )


def test_upsert_replaces_and_keeps_created(spark):
    t0 = ts(2026, 5, 1)
    stored = spark.createDataFrame(
        [(7, "s", "p", "m", "k", t0, t0 + dt.timedelta(hours=1), "hour", "exact", 10, 10, 5, None, None, None, t0, t0)],
        FACT_SCHEMA,
    )
    batch = spark.createDataFrame(
        [(1, "s", "p", "m", "k", t0, t0 + dt.timedelta(hours=1), "hour", "exact", 10, 1, None, None, None, None),
         (2, "s", "p", "m", "k", t0, t0 + dt.timedelta(hours=1), "hour", "exact", 7, 0, None, None, None, None),
         (3, "s", "p", "m", "k2", t0, t0, "weekly", "exact", 1, 1, None, None, None, None)],
        "seq long, source_system string, provider string, model string, model_id string, window_start timestamp, "
        "window_end timestamp, granularity string, measurement_basis string, input_tokens long, output_tokens long, "
        "cached_read_tokens long, cached_write_tokens long, cost_usd decimal(18,6), user_id string",
    )
    run = ts(2026, 6, 1)
    written, table, rejected = merge.upsert(stored, batch, run)
    rows = written.collect()
    assert len(rows) == 1
    r = rows[0]
    # The newest record replaces every value, its NULL cache included; nothing is added.
    assert (r["id"], r["input_tokens"], r["output_tokens"], r["cached_read_tokens"]) == (7, 7, 0, None)
    assert r["created_at"] == naive(2026, 5, 1) and r["updated_at"] == naive(2026, 6, 1)
    assert table.count() == 1
    assert [r["reasons"] for r in rejected.collect()] == [["bad_granularity"]]


def test_conform_reasons_in_order(spark):
    df = spark.createDataFrame(
        [(1, None, None, "m", "k", None, None, "Hour", "exact", None, 1, decimal.Decimal("1000000"))],
        "seq long, source_system string, provider string, model string, model_id string, window_start timestamp, "
        "window_end timestamp, granularity string, measurement_basis string, input_tokens long, output_tokens long, cost_usd decimal(18,6)",
    )
    r = merge.conform_usage(df).first()
    assert r["valid"] is False
    assert r["reasons"] == ["null_source_system", "null_provider", "null_window_start", "null_window_end",
                            "bad_granularity", "null_tokens", "cost_out_of_range"]


def test_freshness_statuses(spark):
    now = ts(2026, 6, 1)
    registry = spark.createDataFrame(
        [("a", 1800, None, None), ("b", 1800, None, None), ("c", 1800, None, None), ("d", 1800, "paused", "off"),
         ("__heartbeat__", 1800, None, None)],
        "source_system string, threshold_seconds int, override_status string, override_message string",
    )
    facts = spark.createDataFrame(
        [("a", now - dt.timedelta(seconds=1800)), ("b", now - dt.timedelta(seconds=1801)), ("z", now)],
        "source_system string, updated_at timestamp",
    )
    got = {r["source_system"]: r["status"] for r in monitoring.freshness_check(registry, facts, now).collect()}
    assert got == {"a": "ok", "b": "stale", "c": "never_seen", "d": "paused", "__heartbeat__": "ok"}


def _status(spark, rows):
    return spark.createDataFrame(rows, "source_system string, status string, threshold_seconds int, last_check_at timestamp")


def test_health_verdicts(spark):
    now = ts(2026, 6, 1)
    assert monitoring.health_verdict(_status(spark, [("a", "stale", 10, now)]), now).first()["verdict"] == 1
    assert monitoring.health_verdict(_status(spark, [("a", "ok", 10, now)]), now).first()["verdict"] == 2
    assert monitoring.health_verdict(_status(spark, []), now).first()["verdict"] == 2
    old_hb = [("__heartbeat__", "ok", 60, now - dt.timedelta(seconds=61)), ("a", "ok", 10, now)]
    assert monitoring.health_verdict(_status(spark, old_hb), now).first()["verdict"] == 2
    fine = [("__heartbeat__", "ok", 60, now), ("a", "paused", 10, now)]
    r = monitoring.health_verdict(_status(spark, fine), now).first()
    assert (r["verdict"], r["n_ok"], r["n_paused"]) == (0, 1, 1)


@pytest.mark.parametrize("value,expected", [("12.5", 12.5), ("NaN", None), ("+Inf", None), ("-3", 0.0), ("x", None)])
def test_metric_vector_values(spark, value, expected):
    # A made-up instant-vector answer for one series.
    body = '{"status":"success","data":{"result":[{"metric":{"model":"m"},"value":[1,"%s"]}]}}' % value
    payloads = spark.createDataFrame(
        [(1, "litellm", "metric_vector", None, ts(2026, 5, 1), ts(2026, 5, 1, 1), 200, "q=litellm_input_tokens_metric_total", body, 1)],
        "payload_id long, source_system string, kind string, identity string, window_start timestamp, window_end timestamp, "
        "http_status int, url string, body string, seq long",
    )
    from tollbook.sources import payloads as pl

    vals = [r["value"] for r in pl.metric_vector_results(pl.usable_metric_vectors(payloads)).collect()]
    assert vals == ([] if expected is None else [expected])


def test_cache_bucket_input_sums_all_parts(spark):
    # A made-up second-provider usage answer.
    body = ('{"data":[{"starting_at":"2026-05-01T00:00:00Z","ending_at":"2026-05-02T00:00:00Z","results":'
            '[{"model":"c","uncached_input_tokens":100,"cache_read_input_tokens":40,"output_tokens":5,'
            '"cache_creation":{"ephemeral_5m_input_tokens":7,"ephemeral_1h_input_tokens":3}},{"output_tokens":0}]}]}')
    payloads = spark.createDataFrame(
        [(1, "anthropic_api", "cache_usage_buckets", "me", ts(2026, 5, 1), ts(2026, 5, 2), 200, "u", body, 1)],
        "payload_id long, source_system string, kind string, identity string, window_start timestamp, window_end timestamp, "
        "http_status int, url string, body string, seq long",
    )
    rows = ingest.anthropic_usage_rows(payloads).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["input_tokens"], r["cached_read_tokens"], r["cached_write_tokens"], r["cost_usd"]) == (150, 40, 10, None)


def test_manual_csv_quotes_padding_and_rejects(spark):
    # A made-up upload: quoted comma, doubled quotes, padding, a short row, a blank line, bad dates.
    body = ('date,provider,model,input_tokens,output_tokens,cost_usd,notes\n'
            ' 2026-05-02 , p ,"m, x",10,n/a,free,"say ""hi"""\n'
            '\n'
            '2026-05-03,p,m2\n'
            '31/05/2026,p,m,1,1,1,\n'
            ',p,m,1,1,1,\n')
    payloads = spark.createDataFrame(
        [(5, "manual", "manual_csv", "me", None, None, None, "f", body, 9)],
        "payload_id long, source_system string, kind string, identity string, window_start timestamp, window_end timestamp, "
        "http_status int, url string, body string, seq long",
    )
    rows = ingest.manual_rows(payloads).orderBy("window_start").collect()
    assert [(r["model"], r["input_tokens"], r["output_tokens"], r["cost_usd"], r["user_id"]) for r in rows] == [
        ("m, x", 10, 0, None, "me"), ("m2", 0, 0, None, "me")]
    placed = ingest.placed_manual_records(payloads).filter("reject is not null").select("record_no", "reject").collect()
    assert sorted((r[0], r[1]) for r in placed) == [(3, "bad_date"), (4, "no_date")]


def test_daily_report_envelopes(spark):
    # Made-up daily reports: one per envelope, an unknown shape, a 404, and the NDJSON file
    # a download_url points to (with a blank and a broken line).
    d = [ts(2026, 5, i) for i in range(1, 8)]
    rec = '{"model": "gpt-4o", "model_id": "g", "total_prompt_tokens": 100.4, "total_completion_tokens": 20.5}'
    rows = [
        (1, "copilot", "daily_report", None, d[0], d[1], 200, "r1", '{"download_url": "f1"}', 1),
        (2, "copilot", "daily_report_ndjson", None, d[0], d[1], 200, "f1", rec + '\n\n{"model": "x", "lines_accepted": 10}\n{"broken', 2),
        (3, "copilot", "daily_report", None, d[1], d[2], 200, "r2", "[" + rec + "]", 3),
        (4, "copilot", "daily_report", None, d[2], d[3], 200, "r3", '{"models": [{"lines_accepted": 0, "lines_suggested": 50}]}', 4),
        (5, "copilot", "daily_report", None, d[3], d[4], 200, "r4", '{"data": [{"model_name": "", "lines_suggested": 2}]}', 5),
        (6, "copilot", "daily_report", None, d[4], d[5], 200, "r5", '{"other": []}', 6),
        (7, "copilot", "daily_report", None, d[5], d[6], 404, "r6", "", 7),
    ]
    payloads = spark.createDataFrame(rows, "payload_id long, source_system string, kind string, identity string, "
                                     "window_start timestamp, window_end timestamp, http_status int, url string, body string, seq long")
    got = sorted((r["window_start"].day, r["model"], r["model_id"], r["input_tokens"], r["output_tokens"], r["measurement_basis"])
                 for r in ingest.daily_report_rows(payloads).collect())
    assert got == [
        (1, "gpt-4o", "g", 100, 21, "provider_aggregate"),
        (1, "x", "github-copilot-org-daily", 180, 150, "derived_estimate"),
        (2, "gpt-4o", "g", 100, 21, "provider_aggregate"),
        (4, "copilot-completions", "github-copilot-org-daily", 36, 30, "derived_estimate"),
    ]
    reasons = {r["payload_id"]: r["reason"] for r in ingest.quarantine_reasons(payloads).collect()}
    assert reasons == {6: "unknown_shape", 7: "not_found"}
