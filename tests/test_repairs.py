"""Payload parsing, stored partitions, report bounds and restated answers on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tollbook.functions.columns import complete_days
from tollbook.operators import merge, reports
from tollbook.operators.store import FactStore
from tollbook.plans import audits, ingest
from tollbook.schema import FACT_SCHEMA, SERIES_COLUMNS
from tollbook.session import new_work_dir
from tollbook.sources import payloads as pl

UTC = dt.timezone.utc
PAYLOADS = (
    "payload_id long, source_system string, kind string, identity string, window_start timestamp, window_end timestamp, "
    "http_status int, url string, body string, fetched_at timestamp, seq long"
)


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 5, n, tzinfo=UTC)


@pytest.mark.parametrize(
    "body, valid",
    [('{"a":1}', True), ('{"a":1,"a":2}', True), ("[1] [2]", False), ('{"a":1} trailing', False), ('{"a":', False), ("NaN", False), ("", False), (None, False), (" [] ", True)],
)
def test_one_json_document(body, valid):
    assert pl.parses(body) is valid


def test_large_json_document():
    assert pl.parses('["' + "x" * 140_000_000 + '"]')


def upload(spark, kind: str, body: str):
    return spark.createDataFrame([(1, "manual", kind, "me", None, None, None, "f", body, day(9), 1)], PAYLOADS)


def test_csv_with_odd_header_quotes_and_blank_lines(spark):
    body = '\n  \ndate,model,input_tokens,,\n2026-05-01,"a ""b"", c",3,,\n\n2026-05-02,"open, end\n2026-05-03,m,4\n'
    rows = sorted((r["record_no"], r["f"]["date"], r["f"]["model"], r["f"]["input_tokens"]) for r in pl.manual_csv_records(upload(spark, "manual_csv", body)).collect())
    assert rows == [(1, "2026-05-01", 'a "b", c', "3"), (2, "2026-05-02", "open, end", None), (3, "2026-05-03", "m", "4")]


def test_last_of_repeated_csv_columns_counts(spark):
    rows = pl.manual_csv_records(upload(spark, "manual_csv", "model,date,model\na,2026-05-01,b")).collect()
    assert rows[0]["f"]["model"] == "b"


def test_json_element_that_is_no_object_costs_itself_only(spark):
    body = '[{"date":"2026-05-01","model":"a"}, 5, null, {"date":"2026-05-02","model":"b"}]'
    rows = {r["record_no"]: r["f"]["model"] for r in pl.manual_json_records(upload(spark, "manual_json", body)).collect()}
    assert rows == {1: "a", 2: None, 3: None, 4: "b"}


def usage(day_number: int, seq: int, models: dict[str, int], identity: str | None = None):
    bounds = {"start_time": int(day(day_number).timestamp()), "end_time": int(day(day_number + 1).timestamp())}
    body = {"data": [bounds | {"results": [{"model": m, "input_tokens": n, "output_tokens": 1} for m, n in models.items()]}]}
    return (seq, "openai_api", "usage_buckets", identity, day(day_number), day(day_number + 1), 200, "u", json.dumps(body), day(9), seq)


def cost(day_number: int, seq: int, model: str, amount: float, identity: str | None = None):
    body = {"data": [{"results": [{"model": model, "cost": amount}]}]}
    return (seq, "openai_api", "cost_buckets", identity, day(day_number), day(day_number + 1), 200, "c", json.dumps(body), day(9), seq)


def test_reported_cost_of_the_organisation_level(spark):
    landed = spark.createDataFrame([usage(1, 1, {"m": 5}), cost(1, 2, "m", 1.5), usage(1, 3, {"m": 6}, "me"), cost(1, 4, "m", 2.5, "me")], PAYLOADS)
    assert {r["user_id"]: float(r["cost_usd"]) for r in ingest.openai_usage_rows(landed).collect()} == {None: 1.5, "me": 2.5}


def fact(number: int, source: str, start: dt.datetime, **more):
    row = {f.name: None for f in FACT_SCHEMA} | {
        "id": number, "source_system": source, "provider": "p", "model": "m", "model_id": "m", "window_start": start,
        "window_end": start + dt.timedelta(hours=1), "granularity": "hour", "measurement_basis": "exact",
        "input_tokens": 1, "output_tokens": 1, "created_at": start, "updated_at": start,
    }
    return tuple((row | more)[f.name] for f in FACT_SCHEMA)


def test_each_report_bound_has_its_own_default(spark):
    facts = spark.createDataFrame([fact(i, "s", day(i)) for i in range(1, 29)], FACT_SCHEMA)
    of = lambda **bounds: sorted(r["id"] for r in reports.report_rows(facts, as_of=day(15), **bounds).collect())
    assert of() == list(range(8, 15))
    assert of(start=day(3)) == list(range(3, 15))
    assert of(end=day(10)) == [8, 9]


def test_unusable_gateway_answers_are_counted(spark):
    # Made-up answers: one usable, the others each broken in one way.
    answers = [(200, '{"status":"success"}'), (200, '{"status":"error"}'), (200, "{"), (200, None), (500, ""), (404, ""), (None, "{}")]
    landed = spark.createDataFrame(
        [(i, "litellm", "metric_vector", None, day(1), day(2), status, "u", body, day(9), i) for i, (status, body) in enumerate(answers)], PAYLOADS
    )
    counts = {r["reason"]: r["payloads"] for r in ingest.skipped_answers(landed).collect()}
    assert counts == {"status_error": 1, "unparsable": 2, "http_error": 1, "not_found": 1, "no_status": 1}


@pytest.mark.parametrize("repeats, status", [(1, 0), (2, 1)])
def test_verification_stores_its_report_and_fails_on_repeated_keys(spark, repeats, status):
    folder = new_work_dir(spark, "verified")
    spark.createDataFrame([fact(i, "a", day(1)) for i in range(repeats)], FACT_SCHEMA).write.parquet(f"{folder}/usage_facts.parquet")
    assert audits.exit_status(audits.verification_run(spark, folder, report_dir=f"{folder}/report")) == status
    assert spark.read.parquet(f"{folder}/report/coverage").first()["row_count"] == repeats


@pytest.mark.parametrize("from_base", [True, False])
def test_removal_that_empties_a_partition(spark, from_base):
    facts = spark.createDataFrame([fact(1, "a", day(1)), fact(2, "a", day(2)), fact(3, "b", day(1))], FACT_SCHEMA)
    store, base = FactStore(spark, new_work_dir(spark, "facts")), facts if from_base else None
    if not from_base:
        store.create(facts)
    store.remove(facts.where("id IN (1, 3)").select("id", "source_system", "window_start"), base)
    left = store.overlay(facts) if from_base else store.read()
    assert [r["id"] for r in left.collect()] == [2]


def test_complete_days(spark):
    row = spark.range(1).select(
        complete_days(F.lit(day(1) + dt.timedelta(hours=1)), F.lit(day(4) + dt.timedelta(hours=1))).alias("some"),
        complete_days(F.lit(day(1) + dt.timedelta(hours=1)), F.lit(day(2))).alias("none"),
    ).select(F.transform("some", lambda d: F.dayofmonth(d)).alias("some"), "none").first()
    assert (row["some"], row["none"]) == ([2, 3], [])


def long_series(spark):
    labels = [F.lit("a label").alias(c) for c in SERIES_COLUMNS]
    return spark.range(3000).select(*labels, F.timestamp_seconds(F.col("id") * 7200).alias("ts"), F.col("id").cast("double").alias("value"))


def test_no_side_of_a_merge_is_sent_to_every_executor(spark, capsys):
    facts, batch = (spark.range(n).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in FACT_SCHEMA]) for n in (5, 3))
    merge.untouched_rows(facts, batch).explain()
    merge.merge_batch(facts, batch, max_stored_id=5).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 2 and "BroadcastHashJoin" not in plans
    assert merge.untouched_rows(facts, batch).count() == 2
