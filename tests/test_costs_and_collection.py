"""Fees over days, repaired keys, missing days, chargeback and backfill on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tollbook.operators import collection, costs
from tollbook.operators.store import FactStore
from tollbook.plans import merge
from tollbook.schema import CACHED_METRIC, FACT_SCHEMA, INPUT_METRIC
from tollbook.session import new_work_dir

UTC = dt.timezone.utc
SAMPLES = "metric string, job string, instance string, model string, model_id string, user string, ts timestamp, value double"
PRICES = "model string, input_per_million decimal(12,6), output_per_million decimal(12,6), cache_read_per_million decimal(12,6)"


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 5, day, hour, minute, tzinfo=UTC)


def facts(spark, *rows: dict):
    plain = dict(source_system="a", provider="p", model="m", model_id="m", window_start=at(1), window_end=at(2), granularity="day",
                 measurement_basis="exact", input_tokens=1, output_tokens=1, created_at=at(3), updated_at=at(3))
    return spark.createDataFrame([tuple((plain | {"id": n} | r).get(c) for c in FACT_SCHEMA.names) for n, r in enumerate(rows, 1)], FACT_SCHEMA)


def test_fee_shares_add_up(spark):
    table = facts(
        spark,
        dict(source_system="subscription", window_end=at(4), cost_usd=Decimal("10"), input_tokens=None),
        dict(source_system="subscription", window_end=at(1), provider="q", cost_usd=Decimal("2")),
        dict(cost_usd=None, output_tokens=None, window_start=at(3)),
    )
    got = {(r["provider"], r["day"].day): (r["subscription_cost_usd"], r["usage_tokens"]) for r in costs.subscription_proration(table).collect()}
    third = Decimal("3.333333")
    assert got == {("p", 1): (third, 0), ("p", 2): (third, 0), ("p", 3): (Decimal("3.333334"), 1), ("q", 1): (Decimal("2"), 0)}


def test_first_cost_after_idle_week_is_a_spike(spark):
    table = facts(spark, dict(cost_usd=None), dict(window_start=at(7), cost_usd=Decimal("9")), dict(window_start=at(20), cost_usd=Decimal("1")))
    assert [(r["day"].day, r["baseline_usd"]) for r in costs.cost_spikes(table).collect()] == [(20, 0)]


def test_repair_keeps_latest_values_and_settles(spark):
    folder = new_work_dir(spark, "repair")
    table = facts(spark, dict(input_tokens=5, updated_at=at(4)), dict(input_tokens=None, updated_at=at(5), created_at=at(4)), dict(user_id="me"), dict(window_start=at(2)))
    table.write.parquet(f"{folder}/usage_facts.parquet")
    repaired = merge.repair_duplicate_keys(spark, folder, f"{folder}/store").collect()
    assert [(r["id"], r["input_tokens"], r["created_at"].day, r["updated_at"].day, r["rows_removed"]) for r in repaired] == [(1, None, 3, 5, 1)]
    after = FactStore(spark, f"{folder}/store").overlay(table)
    assert sorted(r["id"] for r in after.collect()) == [1, 3, 4]
    after.write.parquet(f"{folder}/again/usage_facts.parquet")
    assert merge.repair_duplicate_keys(spark, f"{folder}/again").count() == 0
    assert spark.read.parquet(f"{folder}/store-replaced").count() == 2


def test_days_without_complete_answer(spark):
    rows = [(1, "s", None, "daily_report", at(1), at(2), 1), (2, "s", None, "daily_report", at(2), at(2, 9), 2),
            (3, "s", None, "daily_report", at(3), at(5), 3), (4, "s", None, "manual_csv", None, at(5), 4)]
    payloads = spark.createDataFrame(rows, "payload_id long, source_system string, identity string, kind string, window_start timestamp, fetched_at timestamp, seq long")
    rejected = spark.createDataFrame([(3, "not_found")], "payload_id long, reason string")
    got = collection.missing_report_days(payloads, rejected, at(1, 5), at(5, 3)).collect()
    assert sorted((r["day"].day, r["reason"]) for r in got) == [(2, "open_day"), (3, "not_found"), (4, "never_fetched")]


def counters(spark):
    rows = [(INPUT_METRIC, "litellm", "i", model, "x", user, at(1, 0, minute), value)
            for model, user, minute, value in [("b", "u", 0, 10.0), ("b", "u", 10, 14.0), ("b", "u", 20, 3.0), ("a", "v", 0, 1.0), ("a", "v", 10, 2.0)]]
    rows += [(INPUT_METRIC, "other", "i", "b", "x", "u", at(1, 0, m), float(m)) for m in (0, 10)]
    rows += [(CACHED_METRIC, "litellm", "i", "b", "x", "u", at(1, 0, 10), 7.0)]
    return spark.createDataFrame(rows, SAMPLES)
