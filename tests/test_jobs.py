"""Whole jobs on a small month of made-up inputs, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tollbook.plans import cycle, ingest, merge
from tollbook.schema import CACHED_METRIC, CANONICAL_COLUMNS, FACT_SCHEMA, INPUT_METRIC, OUTPUT_METRIC

UTC = dt.timezone.utc
NOW = dt.datetime(2026, 6, 1, 0, 5, tzinfo=UTC)


def may(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 5, 1, tzinfo=UTC) + dt.timedelta(days=day - 1, hours=hour, minutes=minute)


def vector(*results: tuple[str, str, str]) -> str:
    return json.dumps({"status": "success", "data": {"result": [{"metric": {"model": m, "model_id": i}, "value": [0, v]} for m, i, v in results]}})


def buckets(day: int, **result) -> str:
    return json.dumps({"data": [{"start_time": int(may(day).timestamp()), "end_time": int(may(day + 1).timestamp()), "results": [result]}]})


def iso_buckets(day: int, **result) -> str:
    return json.dumps({"data": [{"starting_at": may(day).isoformat(), "ending_at": may(day + 1).isoformat(), "results": [result]}]})


LAST_HOUR, LAST_DAY, EARLIER = (may(31, 23), may(32)), (may(31), may(32)), (may(31, 22), may(31, 23))
ANSWERS = [
    ("litellm", "metric_vector", *LAST_HOUR, 200, INPUT_METRIC, vector(("gpt-4o", "gpt-4o-x", "999"))),
    ("litellm", "metric_vector", *LAST_HOUR, 200, INPUT_METRIC, vector(("gpt-4o", "gpt-4o-x", "7"), ("gpt-4o", "gpt-4o-x", "12.5"), ("idle", "idle", "-3"))),
    ("litellm", "metric_vector", *LAST_HOUR, 200, OUTPUT_METRIC, vector(("gpt-4o", "gpt-4o-x", "NaN"), ("claude", "c-1", "2"))),
    ("litellm", "metric_vector", *LAST_HOUR, 200, CACHED_METRIC, vector(("claude", "c-1", "0"), ("cache only", "x", "5"))),
    ("litellm", "metric_vector", *EARLIER, 200, INPUT_METRIC, vector(("gpt-4o", "gpt-4o-x", "40"))),
    ("openai_api", "usage_buckets", *LAST_DAY, 200, "u", buckets(31, model="gpt-4o", input_tokens=100, output_tokens=20)),
    ("openai_api", "cost_buckets", *LAST_DAY, 200, "u", buckets(31, model="gpt-4o", cost=0.5)),
    ("anthropic_api", "cache_usage_buckets", *LAST_DAY, 200, "u", iso_buckets(31, model="claude", uncached_input_tokens=10, cache_read_input_tokens=5, output_tokens=7, cache_creation={"ephemeral_5m_input_tokens": 2, "ephemeral_1h_input_tokens": 3})),
    ("copilot", "daily_report", *LAST_DAY, 200, "u", json.dumps([{"model": "m", "lines_accepted": 10}, {"model": "none"}])),
    ("manual", "manual_csv", None, None, None, "f", "date,model,input_tokens,granularity\n2026-05-31,m,5,\n2026-05-30,m,9,\n2026-05-31,bad,1,week\n"),
]
SAMPLES = [
    (INPUT_METRIC, "litellm", [((31, 22, 50), 100.0), ((31, 23, 10), 130.0), ((31, 23, 20), float("nan")), ((31, 23, 40), 20.0), ((32, 0, 0), 50.0)]),
    (OUTPUT_METRIC, "litellm", [((31, 22, 50), 10.0), ((31, 23, 30), 15.0)]),
    (INPUT_METRIC, "litellm-staging", [((31, 22, 50), 1.0), ((31, 23, 50), 900.0)]),
]
STORED = [
    (1, "openai_api", "old", "old", "gpt-4o", *LAST_DAY, "day", "exact", 1, 1, 9, 9, Decimal(9), None, may(31, 5), may(31, 5)),
    (2, "opencode", "p", "m", "m", may(3), may(4), "day", "exact", 1, 2, None, None, None, "u", may(4), may(4)),
]
MONEY = "decimal(12,6)"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("month"))

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")

    landed = [(i, source, kind, None, start, end, status, url, body, NOW, i) for i, (source, kind, start, end, status, url, body) in enumerate(ANSWERS)]
    save("landed_payloads", landed, "payload_id long, source_system string, kind string, identity string, window_start timestamp, window_end timestamp, http_status int, url string, body string, fetched_at timestamp, seq long")
    samples = [(metric, job, "i", "gpt-4o", "gpt-4o-20240806", "u1", may(*at), value, may(*at)) for metric, job, own in SAMPLES for at, value in own]
    save("counter_samples", [*samples, samples[0]], "metric string, job string, instance string, model string, model_id string, user string, ts timestamp, value double, received_at timestamp")
    save("usage_facts", STORED, FACT_SCHEMA)
    save("price_list", [("gpt-4o", Decimal(1), Decimal(10), None)], f"model string, input_per_million {MONEY}, output_per_million {MONEY}, cache_read_per_million {MONEY}")
    save("plans", [("pro", True, "p", "Pro plan", Decimal(20), 15), ("off", False, "p", None, Decimal(20), 1), ("free", True, "p", None, Decimal(0), 1), ("team", True, "p", None, Decimal(5), None)], f"name string, enabled boolean, provider string, plan string, monthly_cost_usd {MONEY}, billing_day int")
    save("source_registry", [("openai_api", 60, None, None), ("opencode", 60, None, None)], "source_system string, threshold_seconds int, override_status string, override_message string")
    save("watchdog_status", [("gone", "stale", 1, 5, None, NOW, "kept", "x"), ("opencode", "ok", 1, 5, None, NOW, "replaced", "x")], "source_system string, status string, threshold_seconds int, stale_seconds long, last_ingest_at timestamp, last_check_at timestamp, message string, checked_by string")
    save("rollup_cursors", [("litellm", None, may(31, 23, 15), NOW, None), ("litellm", "late", may(30, 18), NOW, None)], "source_system string, user_id string, last_processed_end timestamp, updated_at timestamp, notes string")
    return root


def rows_of(df, *columns):
    """The chosen columns of all rows, times as (day of May, hour, minute)."""
    plain = lambda v: ((v.replace(tzinfo=UTC) - may(0)).days, v.hour, v.minute) if isinstance(v, dt.datetime) else str(v) if isinstance(v, Decimal) else v
    return sorted((tuple(plain(v) for v in r) for r in df.select(*columns).collect()), key=str)


USAGE = ["provider", "model", "model_id", "window_start", "input_tokens", "output_tokens", "cached_read_tokens", "cost_usd", "user_id"]
GATEWAY_HOUR = [("anthropic", "claude", "c-1", (31, 23, 0), 0, 2, 0, None, None), ("openai", "gpt-4o", "gpt-4o-x", (31, 23, 0), 13, 0, None, "0.000013", None)]
SUBSCRIPTIONS = [("p", "Pro plan", "subscription:pro", (15, 0, 0), None, None, None, "20.000000", None), ("p", "team", "subscription:team", (32, 0, 0), None, None, None, "5.000000", None)]


def test_gateway_increase_answers(spark, folder):
    earlier = ("openai", "gpt-4o", "gpt-4o-x", (31, 22, 0), 40, 0, None, "0.000040", None)
    assert rows_of(ingest.ingest_gateway_increases(spark, folder), *USAGE) == sorted([*GATEWAY_HOUR, earlier], key=str)


def test_subscriptions_of_the_billing_period(spark, folder):
    assert rows_of(ingest.ingest_subscriptions(spark, folder), *USAGE) == SUBSCRIPTIONS


def test_a_cycle_over_all_sources(spark, folder, tmp_path):
    store, outcomes, status = cycle.run_cycle(spark, folder, store_dir=f"{tmp_path}/facts")
    table = store.overlay(spark.read.parquet(f"{folder}/usage_facts.parquet"))
    day = (31, 0, 0)
    assert rows_of(table, *USAGE) == sorted([
        *GATEWAY_HOUR, *SUBSCRIPTIONS,
        ("openai", "gpt-4o", "gpt-4o", day, 100, 20, None, "0.500000", None),
        ("anthropic", "claude", "claude", day, 20, 7, 5, None, None),
        ("github", "m", "github-copilot-org-daily", day, 180, 150, None, None, None),
        ("unknown", "m", "m", day, 5, 0, None, None, None),
        ("p", "m", "m", (3, 0, 0), 1, 2, None, None, "u"),
    ], key=str)
    assert rows_of(table.filter("id <= 2"), "id", "created_at", "updated_at") == [(1, (31, 5, 0), (32, 0, 5)), (2, (4, 0, 0), (4, 0, 0))]
    assert rows_of(outcomes, "source_system", "rows_written", "failed", "exit_status") == sorted((s, 2 if s in ("litellm", "subscription") else 1, False, 0) for s in cycle.SOURCES)
    assert rows_of(spark.read.parquet(f"{store.path}-rejected"), "model", "reasons") == [("bad", ["bad_granularity"])]
    assert rows_of(status, "source_system", "status") == [("__heartbeat__", "ok"), ("gone", "stale"), ("openai_api", "ok"), ("opencode", "stale")]


def test_a_source_without_answers_fails_alone(spark, folder):
    # An hour later there is no answer for the gateway's hour, nor a report for the new day.
    outcomes = cycle.ingest_outcomes(spark, folder, NOW + dt.timedelta(hours=1))
    failed = {"litellm", "openai_api", "anthropic_api", "copilot"}
    assert rows_of(outcomes, "source_system", "rows_written", "failed", "exit_status") == sorted((s, 2 if s == "subscription" else 0, s in failed, 2) for s in cycle.SOURCES)


def test_replays_are_compared_row_by_row(spark):
    once = spark.createDataFrame(STORED, FACT_SCHEMA)
    touched = once.withColumn("updated_at", F.lit(NOW))
    assert merge.compare_tables(once, touched).filter("NOT equal").count() == 0
    swapped = once.withColumn("output_tokens", 3 - F.col("output_tokens"))
    assert rows_of(merge.compare_tables(once, swapped).filter("NOT equal"), "measure", "after_once") == [("row_count", "2.000000")]


class Invoices(DataSource):
    """A made-up billing system that is read one day at a time."""

    @classmethod
    def name(cls):
        return "invoices"

    def schema(self):
        return "day int, model string, tokens long"

    def reader(self, schema):
        return InvoiceReader(int(self.options["first"]), int(self.options["last"]))


class InvoiceReader(DataSourceReader):
    def __init__(self, first, last):
        self.first, self.last = first, last

    def partitions(self):
        return [InputPartition(day) for day in range(self.first, self.last + 1)]

    def read(self, partition):
        yield partition.value, "m", partition.value * 10
        yield partition.value, None, 1


@pytest.mark.parametrize(("backfill", "days"), [(True, [29, 30]), (False, [31])])
def test_a_source_with_its_own_reader(spark, folder, tmp_path, backfill, days):
    spark.dataSource.register(Invoices)
    last_day = lambda end: (end - dt.timedelta(seconds=1)).day
    read = lambda landed, start, end: landed.sparkSession.read.format("invoices").options(first=start.day, last=last_day(end)).load()
    start = F.make_timestamp(F.lit(2026), F.lit(5), F.col("day"), F.lit(0), F.lit(0), F.lit(0))
    facts = lambda rows: rows.select(
        F.lit("p").alias("provider"), "model", F.col("model").alias("model_id"), start.alias("window_start"), (start + F.expr("INTERVAL 1 DAY")).alias("window_end"),
        F.col("tokens").alias("input_tokens"), F.lit(0).alias("output_tokens"), F.lit(5).alias("cached_read_tokens"), F.lit(None).cast(MONEY).alias("cost_usd"), F.lit(None).cast("string").alias("user_id"),
    )
    source = cycle.CustomSource("invoices", read, facts, measurement_basis="provider_aggregate", backfill=backfill)
    made = cycle.run_custom_source(spark, folder, source, may(29), may(31), store_dir=f"{tmp_path}/facts")
    assert made.columns == CANONICAL_COLUMNS
    assert rows_of(made, "source_system", "measurement_basis", "window_start", "input_tokens", "cached_read_tokens") == [("invoices", "provider_aggregate", (d, 0, 0), d * 10, None) for d in days]
    assert spark.read.parquet(f"{tmp_path}/facts-rejected").count() == len(days)
