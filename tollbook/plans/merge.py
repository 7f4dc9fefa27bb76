"""Merge jobs: validation, in-batch collapsing, the replacement upsert, the replay
audit and the purge of off-grid rows.

Jobs that write the fact table write a new store folder (under the checkpoint
root unless ``store_dir`` is given) seeded from the folder's ``usage_facts``;
the folder itself is only read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.functions.columns import MICROS_PER_MINUTE
from tollbook.operators import merge as ops
from tollbook.operators.store import FactStore
from tollbook.schema import CANONICAL_COLUMNS, DEFAULT_AS_OF, FACT_COLUMNS
from tollbook.session import materialize, new_work_dir, use_utc
from tollbook.sources.tables import read_table


def open_store(spark: SparkSession, store_dir: str | None = None) -> FactStore:
    """The store a job writes its rewritten fact partitions to (a new folder by default)."""
    return FactStore(spark, store_dir or new_work_dir(spark, "usage_facts"))


def merge_into_facts(spark: SparkSession, folder: str, records: DataFrame, run_time: dt.datetime, store_dir: str | None = None, order="seq") -> DataFrame:
    """Validate, collapse and upsert canonical ``records`` against the folder's
    ``usage_facts``; the rewritten partitions go to the store.  Returns the
    rows written for the batch keys.  ``order`` names the column(s) whose
    highest value wins among records of one key.  Records that break a rule are
    added, with their reasons, to a folder named like the store plus '-rejected'."""
    valid, rejected = ops.split_conformed(records)
    if order is None:
        valid, order = valid.withColumn("_order", F.lit(0)), "_order"
    latest = ops.cast_canonical(ops.last_write_wins(valid, order))
    store = open_store(spark, store_dir)
    rejected.select(*CANONICAL_COLUMNS, "reasons").write.mode("append").parquet(f"{store.path}-rejected")
    return store.merge(latest, run_time, base=read_table(spark, folder, "usage_facts")).select(*FACT_COLUMNS)


def conform_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged record with its validity and the rules it breaks."""
    use_utc(spark)
    return ops.conform_usage(read_table(spark, folder, "staged_usage"))


CONFORM_USAGE_SQL = """
SELECT seq, len(reasons) = 0 AS valid, reasons FROM (
  SELECT seq, list_filter([
      CASE WHEN source_system IS NULL THEN 'null_source_system' END,
      CASE WHEN provider IS NULL THEN 'null_provider' END,
      CASE WHEN model IS NULL THEN 'null_model' END,
      CASE WHEN model_id IS NULL THEN 'null_model_id' END,
      CASE WHEN window_start IS NULL THEN 'null_window_start' END,
      CASE WHEN window_end IS NULL THEN 'null_window_end' END,
      CASE WHEN granularity IS NULL OR granularity NOT IN ('hour', 'day', '15min', 'month') THEN 'bad_granularity' END,
      CASE WHEN measurement_basis IS NULL OR measurement_basis NOT IN ('exact', 'provider_aggregate', 'derived_estimate')
           THEN 'bad_measurement_basis' END,
      CASE WHEN (input_tokens IS NULL OR output_tokens IS NULL) AND source_system IS DISTINCT FROM 'subscription'
           THEN 'null_tokens' END,
      CASE WHEN abs(cost_usd) > 999999.999999 THEN 'cost_out_of_range' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM staged_usage)
"""


def last_write_wins(spark: SparkSession, folder: str) -> DataFrame:
    """One whole staged record per key: the highest seq."""
    use_utc(spark)
    staged = read_table(spark, folder, "staged_usage")
    cols = ["seq", "source_system", "provider", "model", "model_id", "window_start", "window_end", "granularity",
            "measurement_basis", "input_tokens", "output_tokens", "cached_read_tokens", "cached_write_tokens",
            "user_id", "cost_usd"]
    return ops.last_write_wins(staged, "seq").select(*cols)


LAST_WRITE_WINS_SQL = """
SELECT seq, source_system, provider, model, model_id,
       make_timestamp(epoch_us(window_start)) AS window_start, make_timestamp(epoch_us(window_end)) AS window_end,
       granularity, measurement_basis, input_tokens, output_tokens, cached_read_tokens, cached_write_tokens,
       user_id, cost_usd
FROM (SELECT *, row_number() OVER (PARTITION BY source_system, model_id, window_start, window_end, user_id
                                   ORDER BY seq DESC) AS rn FROM staged_usage)
WHERE rn = 1
"""


def upsert_usage(spark: SparkSession, folder: str, run_time: dt.datetime = DEFAULT_AS_OF, store_dir: str | None = None) -> DataFrame:
    """Merge the staged batch into the fact table; return the rows of the batch keys."""
    use_utc(spark)
    return merge_into_facts(spark, folder, read_table(spark, folder, "staged_usage"), run_time, store_dir)


REPLAY_MEASURES = ["row_count", "input_tokens", "output_tokens", "cached_read_tokens", "cost_usd"]


def _measures(table: DataFrame) -> DataFrame:
    """The measures of a table and a fingerprint of its rows, which ignores their order and ``updated_at``."""
    d = "decimal(38,6)"
    row = F.xxhash64(*[c for c in FACT_COLUMNS if c != "updated_at"])
    return table.agg(
        F.sum(row.cast("decimal(20,0)")).alias("rows"),
        F.count(F.lit(1)).cast(d).alias("row_count"),
        F.sum("input_tokens").cast(d).alias("input_tokens"),
        F.sum("output_tokens").cast(d).alias("output_tokens"),
        F.sum("cached_read_tokens").cast(d).alias("cached_read_tokens"),
        F.sum("cost_usd").cast(d).alias("cost_usd"),
    )


def _unpivot(m: DataFrame, name: str) -> DataFrame:
    return m.unpivot("rows", REPLAY_MEASURES, "measure", name).withColumnRenamed("rows", f"{name}_rows")


def replay_tables(spark: SparkSession, folder: str, run_time: dt.datetime = DEFAULT_AS_OF, second_run_time: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """The whole fact table after merging the staged batch once (A) and twice (B).

    A is checkpointed so that B is merged from the stored state, not recomputed.
    """
    use_utc(spark)
    stored = read_table(spark, folder, "usage_facts")
    staged = read_table(spark, folder, "staged_usage")
    _, once, _ = ops.upsert(stored, staged, run_time)
    once = materialize(once, "replay-once")
    _, twice, _ = ops.upsert(once, staged, second_run_time or run_time)
    return once, twice


def audit_replay(spark: SparkSession, folder: str, run_time: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Table totals after one and after two merges of the same batch, per measure."""
    return compare_tables(*replay_tables(spark, folder, run_time))


def compare_tables(once: DataFrame, twice: DataFrame) -> DataFrame:
    """Totals of both tables per measure, and whether they are equal.

    The row counts are equal only if the rows are, apart from ``updated_at``:
    a value that moved from one row to another leaves all totals as they were.
    """
    a = _unpivot(_measures(once), "after_once")
    b = _unpivot(_measures(twice), "after_twice")
    return a.join(b, "measure").select(
        "measure",
        F.col("after_once").cast("decimal(38,6)").alias("after_once"),
        F.col("after_twice").cast("decimal(38,6)").alias("after_twice"),
        (F.col("after_once").eqNullSafe(F.col("after_twice")) & ((F.col("measure") != "row_count") | F.col("after_once_rows").eqNullSafe(F.col("after_twice_rows")))).alias("equal"),
    )


def off_grid_recent_rows(facts: DataFrame, source: str, since: dt.datetime) -> DataFrame:
    """Rows of ``source`` written at or after ``since`` whose start minute is not 0, 15, 30 or 45."""
    minute = F.pmod(F.floor(F.unix_micros("window_start") / F.lit(MICROS_PER_MINUTE)), F.lit(60))
    return facts.filter(
        (F.col("source_system") == source)
        & (F.col("created_at") >= F.lit(since))
        & ~minute.isin(0, 15, 30, 45)
    )


def purge_off_grid_rows(spark: SparkSession, folder: str, source: str = "opencode", now: dt.datetime = DEFAULT_AS_OF, since: dt.datetime | None = None, store_dir: str | None = None) -> DataFrame:
    """Delete one source's recent off-grid rows and return what was deleted.

    The partitions that held them are rewritten without them into the store
    (``store_dir``, a new folder by default); the deleted rows are returned as
    (id, window_start, model_id).
    """
    use_utc(spark)
    since = since or now - dt.timedelta(minutes=5)
    facts = read_table(spark, folder, "usage_facts")
    doomed = off_grid_recent_rows(facts, source, since).select("id", "source_system", "window_start", "model_id")
    doomed_dir = new_work_dir(spark, "purged_rows")
    doomed.write.mode("overwrite").parquet(doomed_dir)
    removed = spark.read.parquet(doomed_dir)
    open_store(spark, store_dir).remove(removed, base=facts)
    return removed.select("id", "window_start", "model_id")


PURGE_OFF_GRID_ROWS_SQL = """
SELECT id, make_timestamp(epoch_us(window_start)) AS window_start, model_id
FROM usage_facts
WHERE source_system = 'opencode'
  AND epoch_us(created_at) >= 1780272000000000
  AND ((epoch_us(window_start) // 60000000) % 60) NOT IN (0, 15, 30, 45)
"""


def repair_duplicate_keys(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Store one row for each key that the fact table repeats, and return these rows.

    The replaced rows are kept as they were in a folder named like the store
    plus '-replaced'.
    """
    use_utc(spark)
    facts = read_table(spark, folder, "usage_facts")
    store = open_store(spark, store_dir)
    replaced_dir = f"{store.path}-replaced"
    ops.repeated_key_rows(facts).write.parquet(replaced_dir)
    replaced = spark.read.schema(facts.schema).parquet(replaced_dir)
    repaired = materialize(ops.collapse_repeated_keys(replaced), "repaired-keys")
    store.remove(replaced, base=facts, instead=repaired)
    return repaired


def merged_canonical(spark: SparkSession, folder: str, records: DataFrame, run_time: dt.datetime = DEFAULT_AS_OF, store_dir: str | None = None, order="seq") -> DataFrame:
    """Merge ``records`` like :func:`merge_into_facts` and return the written
    rows as canonical records."""
    return merge_into_facts(spark, folder, records, run_time, store_dir, order).select(*CANONICAL_COLUMNS)
