"""Decoders for landed collector payloads: one HTTP answer or uploaded file per row.

Every decoder is a set of column expressions (``from_json`` with a narrow
schema, ``inline``/``posexplode`` of nested arrays), so payloads are decoded
in parallel on the executors, one payload per row.  Positions inside a body
are kept (``pos``) because "the later record wins" rules depend on them.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollbook.schema import CACHED_METRIC, INPUT_METRIC, OUTPUT_METRIC

# ---------------------------------------------------------------------------
# Shared helpers
# ---------------------------------------------------------------------------


def _not_json(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def parses(text: str | None) -> bool:
    """True when ``text`` is one JSON document of any size, repeated names allowed, and nothing else."""
    try:
        json.loads(text, parse_int=str, parse_float=str, parse_constant=_not_json)
    except (TypeError, ValueError, RecursionError):
        return False
    return True


def is_json(body: Column) -> Column:
    """True when ``body`` is one valid JSON document, false for others and for NULL.

    Spark's parser stops at the end of the first document, so the body is
    parsed as the first of two elements, and the second, a hash of the body,
    must follow at once.  Bodies that fail here may still be valid, as Spark
    refuses very deep or long ones; only these are parsed in Python.
    """
    mark = F.xxhash64(body).cast("string")
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    pair = F.from_json(F.concat(F.lit("["), body, F.lit(","), mark, F.lit("]")), T.ArrayType(T.StringType()), strict)
    accepted = F.coalesce((F.size(pair) == 2) & (F.get(pair, F.lit(1)) == mark), F.lit(False))

    @F.pandas_udf("boolean")
    def check(texts: pd.Series) -> pd.Series:
        return texts.map(parses, na_action="ignore").astype("boolean")

    return body.isNotNull() & F.coalesce(check(F.when(~accepted, body)), F.lit(True))


def first_char(body: Column) -> Column:
    """The first character after the white space that JSON allows; '' if there is none."""
    return F.substring(F.ltrim(body, F.lit(" \t\r\n")), 1, 1)


def latest(payloads: DataFrame, keys: list[str], order: str = "seq") -> DataFrame:
    """Per request key (NULLs equal), the payload with the highest ``order``."""
    winner = F.max_by(F.struct(*[F.col(c) for c in payloads.columns]), F.col(order))
    return payloads.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(winner.alias("_p")).select("_p.*")


REQUEST_KEY = ["source_system", "identity", "window_start", "window_end", "kind"]


# ---------------------------------------------------------------------------
# Gateway increase answers (instant vectors)
# ---------------------------------------------------------------------------

METRIC_VECTOR_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField(
                        "result",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("metric", T.MapType(T.StringType(), T.StringType())),
                                    T.StructField("value", T.ArrayType(T.StringType())),
                                ]
                            )
                        ),
                    )
                ]
            ),
        ),
    ]
)


def metric_query(url: Column) -> Column:
    """Which counter an increase query asks for: input, output or cached."""
    return (
        F.when(url.contains(INPUT_METRIC), F.lit("input"))
        .when(url.contains(OUTPUT_METRIC), F.lit("output"))
        .when(url.contains(CACHED_METRIC), F.lit("cached"))
    )


def usable_metric_vectors(payloads: DataFrame) -> DataFrame:
    """metric_vector payloads answered 200 with a parsable body whose status is
    'success', tagged with the counter they ask for (``query``)."""
    mv = payloads.filter((F.col("kind") == "metric_vector") & (F.col("http_status") == 200))
    parsed = mv.withColumn("_doc", F.from_json("body", METRIC_VECTOR_SCHEMA)).filter(
        is_json(F.col("body")) & (F.col("_doc.status") == "success")
    )
    return parsed.withColumn("query", metric_query(F.col("url")))


def metric_vector_results(answers: DataFrame) -> DataFrame:
    """One row per result entry: labels (missing -> ''), the numeric value
    (NaN, infinities and unparsable values dropped, negatives -> 0) and its
    position in the answer."""
    entries = answers.select(
        "payload_id", "identity", "window_start", "window_end", "query", "seq",
        F.posexplode("_doc.data.result").alias("pos", "r"),
    )
    value = F.col("r.value")[1].try_cast("double")
    cleaned = entries.select(
        "payload_id", "identity", "window_start", "window_end", "query", "seq", "pos",
        F.coalesce(F.col("r.metric")["model"], F.lit("")).alias("model"),
        F.coalesce(F.col("r.metric")["model_id"], F.lit("")).alias("model_id"),
        value.alias("value"),
    )
    finite = F.col("value").isNotNull() & ~F.isnan("value") & (F.abs(F.col("value")) < F.lit(float("inf")))
    return cleaned.filter(finite).withColumn("value", F.greatest(F.col("value"), F.lit(0.0)))


# ---------------------------------------------------------------------------
# Provider daily reports
# ---------------------------------------------------------------------------

USAGE_BUCKETS_SCHEMA = T.StructType(
    [
        T.StructField(
            "data",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("start_time", T.LongType()),
                        T.StructField("end_time", T.LongType()),
                        T.StructField(
                            "results",
                            T.ArrayType(
                                T.StructType(
                                    [
                                        T.StructField("model", T.StringType()),
                                        T.StructField("input_tokens", T.LongType()),
                                        T.StructField("output_tokens", T.LongType()),
                                        T.StructField("num_model_requests", T.LongType()),
                                    ]
                                )
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)

CACHE_USAGE_BUCKETS_SCHEMA = T.StructType(
    [
        T.StructField(
            "data",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("start_time", T.StringType()),
                        T.StructField("starting_at", T.StringType()),
                        T.StructField("end_time", T.StringType()),
                        T.StructField("ending_at", T.StringType()),
                        T.StructField(
                            "results",
                            T.ArrayType(
                                T.StructType(
                                    [
                                        T.StructField("model", T.StringType()),
                                        T.StructField("uncached_input_tokens", T.LongType()),
                                        T.StructField("cache_read_input_tokens", T.LongType()),
                                        T.StructField("output_tokens", T.LongType()),
                                        T.StructField(
                                            "cache_creation",
                                            T.StructType(
                                                [
                                                    T.StructField("ephemeral_5m_input_tokens", T.LongType()),
                                                    T.StructField("ephemeral_1h_input_tokens", T.LongType()),
                                                ]
                                            ),
                                        ),
                                    ]
                                )
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)

COST_BUCKETS_SCHEMA = T.StructType(
    [
        T.StructField(
            "data",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "results",
                            T.ArrayType(
                                T.StructType(
                                    [T.StructField("model", T.StringType()), T.StructField("cost", T.DecimalType(38, 12))]
                                )
                            ),
                        )
                    ]
                )
            ),
        )
    ]
)


def latest_reports(payloads: DataFrame, source: str, kinds: list[str]) -> DataFrame:
    """The newest 200 answer per (identity, window, kind) of a provider source."""
    chosen = payloads.filter(
        (F.col("source_system") == source) & F.col("kind").isin(kinds) & (F.col("http_status") == 200)
    )
    return latest(chosen, REQUEST_KEY)


def usage_bucket_records(answers: DataFrame) -> DataFrame:
    """Records of first-provider usage answers: bucket bounds in epoch seconds,
    missing counts 0, missing model 'unknown' (``model_missing`` kept)."""
    parsed = answers.filter((F.col("kind") == "usage_buckets") & is_json(F.col("body"))).withColumn(
        "_doc", F.from_json("body", USAGE_BUCKETS_SCHEMA)
    )
    buckets = parsed.select(
        "identity", "window_start", "window_end", "seq", F.posexplode("_doc.data").alias("bpos", "b")
    )
    recs = buckets.select(
        "identity", "window_start", "window_end", "seq", "bpos",
        F.timestamp_seconds("b.start_time").alias("bucket_start"),
        F.timestamp_seconds("b.end_time").alias("bucket_end"),
        F.posexplode("b.results").alias("rpos", "r"),
    )
    return recs.select(
        "identity", "window_start", "window_end", "seq", "bpos", "rpos", "bucket_start", "bucket_end",
        F.col("r.model").isNull().alias("model_missing"),
        F.coalesce(F.col("r.model"), F.lit("unknown")).alias("model"),
        F.coalesce(F.col("r.input_tokens"), F.lit(0)).alias("input_tokens"),
        F.coalesce(F.col("r.output_tokens"), F.lit(0)).alias("output_tokens"),
    )


def _iso_ts(text: Column) -> Column:
    return F.try_to_timestamp(text)


def cache_usage_bucket_records(answers: DataFrame) -> DataFrame:
    """Records of second-provider usage answers, with cache reads and writes."""
    parsed = answers.filter((F.col("kind") == "cache_usage_buckets") & is_json(F.col("body"))).withColumn(
        "_doc", F.from_json("body", CACHE_USAGE_BUCKETS_SCHEMA)
    )
    buckets = parsed.select(
        "identity", "window_start", "window_end", "seq", F.posexplode("_doc.data").alias("bpos", "b")
    )
    recs = buckets.select(
        "identity", "window_start", "window_end", "seq", "bpos",
        _iso_ts(F.coalesce(F.col("b.start_time"), F.col("b.starting_at"))).alias("bucket_start"),
        _iso_ts(F.coalesce(F.col("b.end_time"), F.col("b.ending_at"))).alias("bucket_end"),
        F.posexplode("b.results").alias("rpos", "r"),
    )
    zero = F.lit(0).cast("bigint")
    uncached = F.coalesce(F.col("r.uncached_input_tokens"), zero)
    read = F.coalesce(F.col("r.cache_read_input_tokens"), zero)
    w5 = F.coalesce(F.col("r.cache_creation.ephemeral_5m_input_tokens"), zero)
    w1 = F.coalesce(F.col("r.cache_creation.ephemeral_1h_input_tokens"), zero)
    return recs.select(
        "identity", "window_start", "window_end", "seq", "bpos", "rpos", "bucket_start", "bucket_end",
        F.coalesce(F.col("r.model"), F.lit("unknown")).alias("model"),
        (uncached + read + w5 + w1).alias("input_tokens"),
        F.coalesce(F.col("r.output_tokens"), zero).alias("output_tokens"),
        read.alias("cached_read_tokens"),
        (w5 + w1).alias("cached_write_tokens"),
    )


def reported_costs(answers: DataFrame) -> DataFrame:
    """Reported cost per (identity, window, model), entries without a model
    counted as 'unknown', summed and rounded to 6 places; NULL when 0."""
    parsed = answers.filter((F.col("kind") == "cost_buckets") & is_json(F.col("body"))).withColumn(
        "_doc", F.from_json("body", COST_BUCKETS_SCHEMA)
    )
    entries = parsed.select("identity", "window_start", "window_end", F.explode("_doc.data").alias("b")).select(
        "identity", "window_start", "window_end", F.explode("b.results").alias("r")
    )
    summed = entries.groupBy(
        "identity", "window_start", "window_end", F.coalesce(F.col("r.model"), F.lit("unknown")).alias("model")
    ).agg(F.sum("r.cost").alias("_cost"))
    cost = F.round(F.col("_cost"), 6).cast("decimal(12,6)")
    return summed.select(
        "identity", "window_start", "window_end", "model", F.when(cost == 0, F.lit(None)).otherwise(cost).alias("reported_cost")
    )


# ---------------------------------------------------------------------------
# Organisation daily reports
# ---------------------------------------------------------------------------

DAILY_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("model_id", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("total_tokens_prompted", T.DoubleType()),
        T.StructField("total_tokens_generated", T.DoubleType()),
        T.StructField("total_prompt_tokens", T.DoubleType()),
        T.StructField("total_completion_tokens", T.DoubleType()),
        T.StructField("lines_accepted", T.DoubleType()),
        T.StructField("lines_suggested", T.DoubleType()),
    ]
)

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("download_url", T.StringType()),
        T.StructField("models", T.StringType()),
        T.StructField("data", T.StringType()),
    ]
)


def envelope_shape(body: Column) -> Column:
    """Which daily-report envelope a body is: download_url, array, models,
    data, or 'unknown'; NULL for an empty or unparsable body."""
    env = F.from_json(body, ENVELOPE_SCHEMA)
    is_obj = first_char(body) == "{"
    return (
        F.when(first_char(F.coalesce(body, F.lit(""))) == "", F.lit(None))
        .when(~is_json(body), F.lit(None))
        .when(first_char(body) == "[", F.lit("array"))
        .when(is_obj & (F.coalesce(env["download_url"], F.lit("")) != ""), F.lit("download_url"))
        .when(is_obj & (first_char(env["models"]) == "["), F.lit("models"))
        .when(is_obj & (first_char(env["data"]) == "["), F.lit("data"))
        .otherwise(F.lit("unknown"))
    )


def daily_report_records(payloads: DataFrame) -> DataFrame:
    """Records of the newest daily report per day, inline or from the NDJSON
    file its ``download_url`` names; with ``day``, ``seq`` and position."""
    reports = payloads.filter((F.col("kind") == "daily_report") & (F.col("source_system") == "copilot"))
    newest = latest(reports, ["source_system", "window_start"]).filter(F.col("http_status") == 200)
    shaped = newest.withColumn("shape", envelope_shape(F.col("body"))).filter(F.col("shape").isNotNull())
    env = F.from_json("body", ENVELOPE_SCHEMA)
    inline_json = (
        F.when(F.col("shape") == "array", F.col("body"))
        .when(F.col("shape") == "models", env["models"])
        .when(F.col("shape") == "data", env["data"])
    )
    inline = shaped.filter(F.col("shape").isin("array", "models", "data")).select(
        F.col("window_start").alias("day"), "seq",
        F.posexplode(F.from_json(inline_json, T.ArrayType(T.StringType()))).alias("pos", "rec_json"),
    )
    # NDJSON files: the newest landed file per url, one record per parsable line.
    files = latest(payloads.filter(F.col("kind") == "daily_report_ndjson"), ["url"]).filter(
        F.coalesce(F.col("http_status"), F.lit(200)) == 200
    )
    wanted = shaped.filter(F.col("shape") == "download_url").select(
        F.col("window_start").alias("day"), "seq", env["download_url"].alias("url")
    )
    lines = wanted.join(files.select("url", F.col("body").alias("file_body")), "url").select(
        "day", "seq", F.posexplode(F.split(F.col("file_body"), "\n")).alias("pos", "rec_json")
    )
    lines = lines.withColumn("rec_json", F.trim("rec_json")).filter(
        (F.col("rec_json") != "") & is_json(F.col("rec_json")) & (first_char(F.col("rec_json")) == "{")
    )
    recs = inline.unionByName(lines)
    return recs.withColumn("rec", F.from_json("rec_json", DAILY_RECORD_SCHEMA)).filter(F.col("rec").isNotNull())


# ---------------------------------------------------------------------------
# Manual uploads
# ---------------------------------------------------------------------------

MANUAL_FIELDS = [
    "date", "provider", "model", "model_id", "input_tokens", "output_tokens", "cost_usd",
    "notes", "user_id", "granularity", "window_start", "window_end", "measurement_basis",
]

# One cell up to its comma: plain text and quoted parts, of which the last may lack its end.
_CSV_CELL = '((?:[^",]++|"(?:[^"]++|"")*+(?:"|$))*+)(?:,|$)'


def _csv_cells(line: Column) -> Column:
    """The trimmed cells of a line without their quotes, doubled quotes as one; '' -> NULL."""

    def clean(cell: Column) -> Column:
        opened = F.regexp_replace(F.trim(cell), '^"', "")
        return F.nullif(F.trim(F.regexp_replace(opened, '"("?)', "$1")), F.lit(""))

    return F.transform(F.regexp_extract_all(line, F.lit(_CSV_CELL), F.lit(1)), clean)


def manual_csv_records(payloads: DataFrame) -> DataFrame:
    """One row per CSV record with its known fields by name; blank lines, also
    before the header, are skipped, missing cells are NULL, and of a repeated
    name the last column counts.  ``record_no`` counts from 1."""
    files = payloads.filter(F.col("kind") == "manual_csv")
    lines = F.filter(F.split(F.regexp_replace("body", "\r\n?", "\n"), "\n"), lambda line: F.trim(line) != "")
    records = files.select("payload_id", "identity", "seq", lines.alias("lines")).filter(F.size("lines") > 1)
    records = records.select(
        "payload_id", "identity", "seq",
        F.reverse(F.transform(_csv_cells(F.col("lines")[0]), lambda c: F.lower(F.coalesce(c, F.lit(""))))).alias("names"),
        F.posexplode(F.slice("lines", F.lit(2), F.size("lines") - 1)).alias("pos", "line"),
    ).withColumn("cells", _csv_cells(F.col("line")))
    fields = []
    for name in MANUAL_FIELDS:
        place = F.array_position("names", name)
        fields += [F.lit(name), F.when(place > 0, F.get("cells", (F.size("names") - place).cast("int")))]
    return records.select("payload_id", "identity", "seq", (F.col("pos") + 1).alias("record_no"), F.create_map(*fields).alias("f"))


def manual_json_files(payloads: DataFrame) -> DataFrame:
    """JSON uploads with ``is_array``: only a top-level array is accepted."""
    files = payloads.filter(F.col("kind") == "manual_json")
    return files.withColumn("is_array", is_json(F.col("body")) & (first_char(F.col("body")) == "["))


def manual_json_records(payloads: DataFrame) -> DataFrame:
    """One row per element of accepted JSON uploads, values as trimmed text; an
    element that is not an object has no values."""
    files = manual_json_files(payloads).filter("is_array")
    recs = files.select(
        "payload_id", "identity", "seq",
        F.posexplode(F.from_json("body", T.ArrayType(T.StringType()))).alias("pos", "element"),
    )
    known = T.StructType([T.StructField(name, T.StringType()) for name in MANUAL_FIELDS])
    element = F.from_json("element", known)
    recs = recs.withColumn("m", F.create_map(*[x for name in MANUAL_FIELDS for x in (F.lit(name), element[name])]))
    trimmed = F.transform_values("m", lambda _k, v: F.nullif(F.trim(v), F.lit("")))
    return recs.select("payload_id", "identity", "seq", (F.col("pos") + 1).cast("int").alias("record_no"), trimmed.alias("f"))


def manual_records(payloads: DataFrame) -> DataFrame:
    """CSV and accepted JSON upload records: (payload_id, identity, seq, record_no, f)."""
    return manual_csv_records(payloads).select("payload_id", "identity", "seq", F.col("record_no").cast("int"), "f").unionByName(
        manual_json_records(payloads)
    )
