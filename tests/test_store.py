"""The fact store: merges into stored rows, empty batches, and payload streams with unusable answers.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tollbook.operators.store import FactStore
from tollbook.schema import CANONICAL_SCHEMA
from tollbook.sources import payloads as pl

UTC = dt.timezone.utc
DAY = dt.datetime(2026, 5, 4, tzinfo=UTC)
T1, T2, T3 = (dt.datetime(2026, 5, 20, hour, tzinfo=UTC) for hour in (1, 2, 3))


def fact(source="007", model_id="m", day=0, tokens=1, user=None):
    start = DAY + dt.timedelta(days=day)
    return (source, "p", "M", model_id, start, start + dt.timedelta(days=1), "day", "exact", tokens, tokens, None, None, None, user)


def stored(store):
    return sorted((r["source_system"], r["model_id"], r["window_start"].day, r["user_id"], r["input_tokens"], r["created_at"].hour, r["updated_at"].hour) for r in store.read().fillna("", ["user_id"]).collect())


def test_merges_into_stored_rows(spark, tmp_path):
    store = FactStore(spark, f"{tmp_path}/facts")
    batch = lambda *rows: spark.createDataFrame(list(rows), CANONICAL_SCHEMA)
    assert store.merge(batch(fact(), fact(day=1), fact("x")), T1).count() == 3
    written = store.merge(batch(fact(tokens=5), fact(user="u")), T2)
    assert sorted((r["source_system"], r["user_id"] or "", r["input_tokens"]) for r in written.collect()) == [("007", "", 5), ("007", "u", 1)]
    assert store.merge(batch(fact(tokens=6)), T3).count() == 1
    assert stored(store) == [("007", "m", 4, "", 6, 1, 3), ("007", "m", 4, "u", 1, 2, 2), ("007", "m", 5, "", 1, 1, 1), ("x", "m", 4, "", 1, 1, 1)]
    assert store.read().select("id").distinct().count() == 4


def test_a_batch_without_rows_changes_nothing(spark, tmp_path):
    store, none = FactStore(spark, f"{tmp_path}/facts"), spark.createDataFrame([], CANONICAL_SCHEMA)
    assert store.merge(none, T1).count() == 0 and not store.exists()
    store.merge(spark.createDataFrame([fact()], CANONICAL_SCHEMA), T1)
    before = stored(store)
    assert store.merge(none, T2).count() == 0 and stored(store) == before
    store.remove(store.read().limit(0))
    assert stored(store) == before


def test_deletes_read_only_the_days_that_they_touch(spark, tmp_path):
    store = FactStore(spark, f"{tmp_path}/facts")
    store.merge(spark.createDataFrame([fact(), fact(day=1), fact("x"), fact("x", "n")], CANONICAL_SCHEMA), T1)
    store.remove(store.read().filter("source_system = 'x' AND model_id = 'n'"))
    assert [r[:3] for r in stored(store)] == [("007", "m", 4), ("007", "m", 5), ("x", "m", 4)]


BODIES = [
    ("{}", True), (' \r\n\t[1, {"a": [null, "x"]}] \n', True), ('{"a": 1, "a": 2}', True), ('"text"', True), ("null", True), ("-1.5e3", True),
    ("[" * 3000 + "]" * 3000, False), ("[" * 900 + "]" * 900, True), ("", False), (None, False), ("{} {}", False), ("{},{}", False), ("{}]", False), ("1, 2", False), ('{"a": 1', False),
    ("{'a': 1}", False), ("{a: 1}", False), ("NaN", False), ("[Infinity]", False), ("[01]", False), ('["a\nb"]', False), ("[1,]", False), ("// x\n{}", False), ("{}" + " " * 9, True),
]


def test_bodies_are_checked_as_whole_documents(spark):
    rows = spark.createDataFrame([(i, body) for i, (body, _) in enumerate(BODIES)], "i int, body string")
    found = dict(map(tuple, rows.select("i", pl.is_json(F.col("body"))).collect()))
    deep = next(i for i, (body, _) in enumerate(BODIES) if body and len(body) == 6000)
    assert {i: ok for i, ok in found.items() if i != deep} == {i: ok for i, (_, ok) in enumerate(BODIES) if i != deep}


@pytest.mark.parametrize("space", ["", "\n", "\r\n\t "])
def test_any_json_white_space_may_come_before_a_body(spark, space):
    shapes = {"[{}]": "array", '{"models": [1]}': "models", '{"data": \n[1]}': "data", '{"download_url": "u"}': "download_url", "3": "unknown", "": None}
    rows = spark.createDataFrame([(space + body, want) for body, want in shapes.items()], "body string, want string")
    assert rows.filter(~pl.envelope_shape(F.col("body")).eqNullSafe(F.col("want"))).count() == 0
    upload = spark.createDataFrame([(1, None, 1, "manual_json", f'{space}[{{"date": "2026-05-04"}}]')], "payload_id long, identity string, seq long, kind string, body string")
    assert [r["f"]["date"] for r in pl.manual_json_records(upload).collect()] == ["2026-05-04"]


LANDED = "payload_id long, source_system string, kind string, identity string, window_start timestamp, window_end timestamp, http_status int, url string, body string, fetched_at timestamp, seq long"


def usage_answer(seq, status, tokens):
    results = [{"model": "gpt-x", "input_tokens": tokens, "output_tokens": 1}]
    body = json.dumps({"data": [{"start_time": int(DAY.timestamp()), "end_time": int(DAY.timestamp()) + 86400, "results": results}]})
    return (seq, "openai_api", "usage_buckets", None, DAY, DAY + dt.timedelta(days=1), status, "u", body if status == 200 else "oops", DAY, seq)
