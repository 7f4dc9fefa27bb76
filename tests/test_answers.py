"""Dropped records and versions of restated usage, on made-up answers."""

from __future__ import annotations

import datetime as dt
import json

from tollbook.plans import answers

UTC = dt.timezone.utc
DAY, NEXT = dt.datetime(2026, 5, 4, tzinfo=UTC), dt.datetime(2026, 5, 5, tzinfo=UTC)
LANDED = "payload_id long, source_system string, kind string, identity string, window_start timestamp, window_end timestamp, http_status int, url string, body string, fetched_at timestamp, seq long"


def landed(spark, rows):
    made = [(100 + seq, source, kind, identity, DAY, NEXT, status, "u", body, DAY + dt.timedelta(hours=seq), seq) for seq, (source, kind, identity, status, body) in enumerate(rows)]
    return spark.createDataFrame(made, LANDED)


def usage(models, start=int(DAY.timestamp())):
    results = [{"model": m, "input_tokens": i, "output_tokens": o} for m, i, o in models]
    return json.dumps({"data": [{"start_time": start, "end_time": int(NEXT.timestamp()), "results": results[:1]}, {"start_time": start, "end_time": int(NEXT.timestamp()), "results": results[1:]}]})


def test_dropped_records_have_a_place_and_a_reason(spark, tmp_path):
    vector = {"status": "success", "data": {"result": [{"metric": {}, "value": [0, v]} for v in ("1", "NaN", "-3", "x", "+Inf")] + [{"metric": {"model": "m"}}]}}
    report = [{"total_tokens_prompted": 1}, {"lines_accepted": 0}, {"model": "m"}, {"total_prompt_tokens": 0, "total_completion_tokens": 0}]
    rows = [
        ("litellm", "metric_vector", None, 200, json.dumps(vector)),
        ("copilot", "daily_report", None, 200, "\n" + json.dumps({"data": report})),
        ("copilot", "daily_report_ndjson", None, 200, '{"lines_suggested": 1}\n\n  \r\nbroken\n[1]\n{"model": "m"}\n'),
        ("manual", "manual_csv", None, None, "date,granularity,cost_usd\n\n2026-05-04,,\n,,\nsoon,,\n2026-05-04,week,\n2026-05-04,day,9999999\n"),
        ("manual", "manual_json", None, None, json.dumps([{"date": "2026-05-04"}, 5, {"window_start": "x"}])),
        ("openai_api", "usage_buckets", None, 200, usage([("a", 1, 1), ("b", 0, 0), ("c", 1, 0)], start=None)),
        ("openai_api", "usage_buckets", None, 500, "oops"),
        ("copilot", "daily_report", None, 404, ""),
    ]
    landed(spark, rows).write.parquet(f"{tmp_path}/landed_payloads.parquet")
    found = answers.skipped_records(spark, str(tmp_path), f"{tmp_path}/report").collect()
    assert sorted((r["payload_id"] - 100, r["record_no"], r["reason"]) for r in found) == [
        (0, 2, "bad_value"), (0, 4, "bad_value"), (0, 5, "bad_value"), (0, 6, "bad_value"),
        (1, 1, "no_usage"), (1, 3, "no_usage"),
        (2, 2, "unparsable"), (2, 3, "unparsable"), (2, 4, "no_usage"),
        (3, 2, "no_date"), (3, 3, "bad_date"), (3, 4, "bad_granularity"), (3, 5, "cost_out_of_range"),
        (4, 2, "no_date"), (4, 3, "bad_date"),
        (5, 1, "null_window_start"), (5, 3, "null_window_start"),
    ]
    assert next(r["record"] for r in found if r["reason"] == "unparsable" and r["record_no"] == 2) == "broken"
    counts = lambda name: {tuple(r) for r in spark.read.parquet(f"{tmp_path}/report/{name}").collect()}
    assert ("copilot", "no_usage", 3) in counts("records") and counts("answers") == {("openai_api", "http_error", 1), ("copilot", "not_found", 1)}


def test_versions_begin_where_tokens_change(spark):
    rows = [("openai_api", "usage_buckets", who, status, body) for who, status, body in (
        (None, 200, usage([("a", 1, 1), ("b", 5, 5)])), (None, 200, usage([("a", 1, 1)])), (None, 500, usage([("a", 7, 7)])), ("x", 200, usage([("a", 3, 3)])),
        (None, 200, usage([("a", 2, 1), ("b", 5, 5)])), (None, 200, usage([("a", 9, 9), ("a", 1, 1)])),
    )]
    found = [(r["user_id"], r["model_id"], r["version"], r["input_tokens"], r["valid_from"].hour, r["valid_to"] and r["valid_to"].hour) for r in answers.usage_versions(landed(spark, rows)).collect()]
    assert sorted(found, key=str) == sorted([(None, "a", 1, 1, 0, 4), (None, "a", 2, 2, 4, 5), (None, "a", 3, 1, 5, None), (None, "b", 1, 5, 0, None), ("x", "a", 1, 3, 3, None)], key=str)
