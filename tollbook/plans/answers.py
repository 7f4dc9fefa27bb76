"""What became of landed answers: records that ingestion dropped, and earlier versions of restated usage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollbook.operators import merge as merge_ops
from tollbook.plans import ingest
from tollbook.schema import KEY
from tollbook.session import materialize, new_work_dir, use_utc
from tollbook.sources import payloads as pl
from tollbook.sources.tables import read_table

TOKENS = ["input_tokens", "output_tokens", "cached_read_tokens", "cached_write_tokens"]


def _first_broken_rule(facts: DataFrame) -> Column:
    return F.get(merge_ops.conform_reasons(facts), F.lit(0))


def _bad_results(payloads: DataFrame) -> DataFrame:
    """Gateway results whose value is missing, no number or not finite."""
    doc = F.from_json("body", pl.METRIC_VECTOR_SCHEMA)
    results = payloads.filter("kind = 'metric_vector'").select("payload_id", F.posexplode(doc["data"]["result"]).alias("pos", "r"))
    value = F.get(F.col("r.value"), F.lit(1)).try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))
    return results.select("payload_id", F.col("pos") + 1, F.when(~F.coalesce(finite, F.lit(False)), "bad_value"), F.to_json("r"))


def _bad_report_records(payloads: DataFrame) -> DataFrame:
    """Records of daily reports, inline or one per line, that are no JSON object or tell no usage."""
    body, shape = F.col("body"), pl.envelope_shape(F.col("body"))
    env = F.from_json(body, pl.ENVELOPE_SCHEMA)
    inline = F.when(shape == "array", body).when(shape == "models", env["models"]).when(shape == "data", env["data"])
    elements = payloads.filter("kind = 'daily_report'").select("payload_id", F.posexplode(F.from_json(inline, T.ArrayType(T.StringType()))).alias("pos", "text"), F.lit(True).alias("parsed"))
    lines = F.filter(F.split("body", "\n"), lambda line: pl.first_char(line) != "")
    lines = payloads.filter("kind = 'daily_report_ndjson'").select("payload_id", F.posexplode(lines).alias("pos", "text"))
    lines = lines.withColumn("parsed", pl.is_json(F.col("text")) & (pl.first_char(F.col("text")) == "{"))
    rec = F.from_json("text", pl.DAILY_RECORD_SCHEMA)
    known = lambda *names: reduce(lambda a, b: a & b, [rec[n].isNotNull() for n in names])
    tells = known("total_tokens_prompted", "total_tokens_generated") | known("total_prompt_tokens", "total_completion_tokens") | known("lines_accepted") | known("lines_suggested")
    reason = F.when(~F.col("parsed"), "unparsable").when(~F.coalesce(tells, F.lit(False)), "no_usage")
    return elements.unionByName(lines).select("payload_id", F.col("pos") + 1, reason, "text")


def _bad_upload_records(payloads: DataFrame) -> DataFrame:
    """Records of uploads that have no date or break a rule of the fact table."""
    placed = ingest.placed_manual_records(payloads)
    undated = placed.filter("reject IS NOT NULL").select("payload_id", "record_no", "reject", F.to_json("f"))
    facts = ingest.manual_rows(payloads, placed, "payload_id", "record_no", "f")
    return undated.union(facts.select("payload_id", "record_no", _first_broken_rule(facts), F.to_json("f")))


def _bad_bucket_records(payloads: DataFrame) -> DataFrame:
    """Records of provider reports that break a rule of the fact table."""
    in_body = Window.partitionBy("seq").orderBy("bpos", "rpos")
    parts = []
    for records, facts in ((pl.usage_bucket_records, ingest.openai_facts), (pl.cache_usage_bucket_records, ingest.anthropic_facts)):
        # The records of one answer are few, and its place in the landing order names it.
        numbered = records(payloads).withColumns({"record_no": F.row_number().over(in_body), "reported_cost": F.lit(None).cast("decimal(12,6)")})
        rows = facts(numbered)
        made = rows.select(F.col(f"{ingest.ORDER}.*"), _first_broken_rule(rows).alias("reason")).filter("reason IS NOT NULL")
        text = F.to_json(F.struct(*[c for c in numbered.columns if c not in ("seq", "bpos", "rpos", "record_no", "reported_cost")]))
        parts.append(made.join(numbered.withColumn("text", text), ["seq", "bpos", "rpos"]).select("seq", "record_no", "reason", "text"))
    return parts[0].union(parts[1]).join(payloads.select("seq", "payload_id"), "seq").select("payload_id", "record_no", "reason", "text")


def skipped_records(spark: SparkSession, folder: str, report_dir: str | None = None) -> DataFrame:
    """Every record that ingestion drops from an otherwise usable answer, with its text and the reason.

    Two tables with the numbers per source and reason are written to
    ``report_dir``: ``records`` for these records and ``answers`` for answers
    that are unusable as a whole.
    """
    use_utc(spark)
    report_dir = report_dir or new_work_dir(spark, "skipped")
    landed = materialize(read_table(spark, folder, "landed_payloads").withColumn("unusable", ingest.quarantine_reason()), "answers")
    usable = landed.filter("unusable IS NULL")
    parts = [find(usable).toDF("payload_id", "record_no", "reason", "record") for find in (_bad_results, _bad_report_records, _bad_upload_records, _bad_bucket_records)]
    dropped = reduce(DataFrame.unionByName, parts).filter("reason IS NOT NULL").join(usable.select("payload_id", "source_system", "kind"), "payload_id")
    dropped = materialize(dropped.select("payload_id", F.col("record_no").cast("int").alias("record_no"), "source_system", "kind", "reason", "record"), "skipped-records")
    dropped.groupBy("source_system", "reason").count().write.parquet(f"{report_dir}/records")
    landed.filter("unusable IS NOT NULL").groupBy("source_system", F.col("unusable").alias("reason")).count().write.parquet(f"{report_dir}/answers")
    return dropped


def usage_versions(payloads: DataFrame) -> DataFrame:
    """Every version of the providers' daily usage, with the time from which and up to which it was current.

    A version begins where an answer gives a key other tokens than the answer
    before it that had the key.  A key has one row per time that its day was
    fetched, so its versions are found together.
    """
    answers = payloads.filter(F.col("http_status") == 200)
    uncosted = lambda records: records.withColumn("reported_cost", F.lit(None).cast("decimal(12,6)"))
    facts = ingest.openai_facts(uncosted(pl.usage_bucket_records(answers.filter("source_system = 'openai_api'"))))
    facts = facts.unionByName(ingest.anthropic_facts(uncosted(pl.cache_usage_bucket_records(answers.filter("source_system = 'anthropic_api'")))))
    valid, _ = merge_ops.split_conformed(facts)
    stated = merge_ops.last_write_wins(valid.withColumn("seq", F.col(f"{ingest.ORDER}.seq")), ingest.ORDER, [*KEY, "seq"])
    stated = stated.join(answers.select("seq", F.col("fetched_at").alias("valid_from")), "seq")
    by_answer = Window.partitionBy(*KEY).orderBy("seq")
    before, now = F.lag(F.struct(*TOKENS)).over(by_answer), F.struct(*TOKENS)
    versions = stated.withColumn("_new", before.isNull() | ~before.eqNullSafe(now)).filter("_new")
    return versions.select(*KEY, F.row_number().over(by_answer).alias("version"), "valid_from", F.lead("valid_from").over(by_answer).alias("valid_to"), *TOKENS)


def restatement_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of the providers' daily usage, so that figures in earlier reports can be explained."""
    use_utc(spark)
    return usage_versions(read_table(spark, folder, "landed_payloads"))
