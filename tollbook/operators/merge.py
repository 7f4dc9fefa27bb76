"""Validation, in-batch collapsing and the replacement upsert of usage facts.

The upsert replaces every value of an existing key, NULLs included, and never
adds to stored values.  It keeps the earliest ``created_at`` and the smallest
stored ``id`` of a key and stamps ``updated_at`` with the run time, so loading
the same batch twice changes nothing but ``updated_at``.

Keys are compared with NULL users equal: grouping already treats NULLs as one
group, and joins use null-safe equality.  Stored keys take many times their
file size in memory, so joins with those of a batch sort both sides and never
send one side to every executor.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.schema import CANONICAL_COLUMNS, DEFAULT_AS_OF, FACT_COLUMNS, GRANULARITIES, KEY, MEASUREMENT_BASES, VALUE_COLUMNS

# Largest magnitude a NUMERIC(12,6) cost can hold.
MAX_COST = "999999.999999"

# Rules in the order their reasons are listed.
_NOT_NULL_RULES = ["source_system", "provider", "model", "model_id", "window_start", "window_end"]


def null_safe_key_match(left: DataFrame, right: DataFrame, key=KEY) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in key])


def conform_reasons(df: DataFrame) -> Column:
    """Array of the fact rules a record breaks, in rule order (empty when valid)."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in _NOT_NULL_RULES]
    checks.append(F.when(~F.coalesce(F.col("granularity").isin(GRANULARITIES), F.lit(False)), F.lit("bad_granularity")))
    checks.append(
        F.when(~F.coalesce(F.col("measurement_basis").isin(MEASUREMENT_BASES), F.lit(False)), F.lit("bad_measurement_basis"))
    )
    not_subscription = F.coalesce(F.col("source_system") != "subscription", F.lit(True))
    checks.append(
        F.when((F.col("input_tokens").isNull() | F.col("output_tokens").isNull()) & not_subscription, F.lit("null_tokens"))
    )
    checks.append(
        F.when(F.abs(F.col("cost_usd").cast("decimal(38,6)")) > F.lit(MAX_COST).cast("decimal(38,6)"), F.lit("cost_out_of_range"))
    )
    return F.array_compact(F.array(*checks))


def conform_usage(records: DataFrame, id_col: str = "seq") -> DataFrame:
    """One row per record: ``id_col``, ``valid`` and the list of ``reasons``."""
    return (
        records.withColumn("reasons", conform_reasons(records))
        .select(F.col(id_col), (F.size("reasons") == 0).alias("valid"), "reasons")
    )


def split_conformed(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid records, rejected records with a ``reasons`` column)."""
    checked = records.withColumn("reasons", conform_reasons(records))
    valid = checked.filter(F.size("reasons") == 0).drop("reasons")
    rejected = checked.filter(F.size("reasons") > 0)
    return valid, rejected


def conformed(records: DataFrame, order: str | list[str]) -> DataFrame:
    """The latest valid record of each key and all rejected records, in canonical
    columns and told apart by ``reasons``, which is empty for valid ones."""
    valid, rejected = split_conformed(records)
    latest = cast_canonical(last_write_wins(valid, order)).withColumn("reasons", F.array().cast("array<string>"))
    return latest.unionByName(rejected.select(*CANONICAL_COLUMNS, "reasons"))


def last_write_wins(records: DataFrame, order: str | list[str] = "seq", key=KEY) -> DataFrame:
    """One whole record per key: the one highest in ``order``.

    ``max_by`` over a struct of the whole row is a hash aggregate with a
    map-side partial step, so a key repeated very often is reduced inside each
    input partition before the shuffle; no task sees all copies of a hot key.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    cols = records.columns
    winner = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(o) for o in order_cols]))
    return records.groupBy(*[F.col(k).alias(f"_k_{k}") for k in key]).agg(winner.alias("_row")).select("_row.*")


def repeated_key_rows(facts: DataFrame) -> DataFrame:
    """All stored rows of keys that are stored more than once."""
    counted = facts.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > 1)
    f, c = facts.alias("f"), counted.alias("c")
    return f.join(c, null_safe_key_match(f, c), "left_semi")


def collapse_repeated_keys(repeated: DataFrame) -> DataFrame:
    """One row per key with the values of its latest write, the smallest ``id``,
    the earliest ``created_at`` and ``rows_removed``."""
    values = F.max_by(F.struct(*VALUE_COLUMNS), F.struct("updated_at", "created_at", "id"))
    return repeated.groupBy(*KEY).agg(
        values.alias("_values"),
        F.min("id").alias("id"),
        F.min("created_at").alias("created_at"),
        F.max("updated_at").alias("updated_at"),
        (F.count(F.lit(1)) - 1).alias("rows_removed"),
    ).select("*", "_values.*").select(*FACT_COLUMNS, "rows_removed")


def cast_canonical(df: DataFrame) -> DataFrame:
    """Cast to the canonical record types, in canonical column order."""
    from tollbook.schema import CANONICAL_TYPES

    return df.select(*[F.col(c).cast(CANONICAL_TYPES[c]).alias(c) for c in CANONICAL_COLUMNS])


def merge_batch(stored: DataFrame, batch: DataFrame, run_time: dt.datetime = DEFAULT_AS_OF, max_stored_id: int | None = None) -> DataFrame:
    """Rows the upsert writes for the batch keys.

    ``batch`` holds canonical records that already passed validation and hold
    one record per key.  Stored rows of those keys are summarised per key
    (smallest id, earliest ``created_at``) with a partial aggregation, then
    joined null-safely to the batch.  New keys get ids above every stored id.
    """
    stored_keys = stored.groupBy(*KEY).agg(F.min("id").alias("_old_id"), F.min("created_at").alias("_old_created"))
    b = cast_canonical(batch).alias("b")
    s = stored_keys.hint("merge").alias("s")
    joined = b.join(s, null_safe_key_match(b, s), "left").select(
        "b.*", F.col("s._old_id").alias("_old_id"), F.col("s._old_created").alias("_old_created")
    )
    if max_stored_id is None:
        max_stored_id = stored.agg(F.max("id")).first()[0] or 0
    new_id = F.lit(max_stored_id + 1) + F.monotonically_increasing_id()
    run_ts = F.lit(run_time).cast("timestamp")
    return joined.select(
        F.coalesce(F.col("_old_id"), new_id).cast("bigint").alias("id"),
        *CANONICAL_COLUMNS,
        F.coalesce(F.col("_old_created"), run_ts).alias("created_at"),
        run_ts.alias("updated_at"),
    )


def untouched_rows(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows whose key the batch does not hold (null-safe anti join)."""
    keys = batch.select(*KEY).hint("merge").alias("k")
    s = stored.alias("s")
    return s.join(keys, null_safe_key_match(s, keys), "left_anti").select(*[F.col(f"s.{c}") for c in FACT_COLUMNS])


def upsert(stored: DataFrame, records: DataFrame, run_time: dt.datetime = DEFAULT_AS_OF, order: str | list[str] = "seq") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validate, collapse and merge ``records`` into ``stored``.

    Returns (written rows of the batch keys, the whole table after the merge,
    rejected records with reasons).
    """
    valid, rejected = split_conformed(records)
    latest = last_write_wins(valid, order)
    written = merge_batch(stored, latest, run_time)
    table = untouched_rows(stored.select(*FACT_COLUMNS), latest).unionByName(written)
    return written, table, rejected
