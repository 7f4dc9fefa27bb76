"""Stable assignment of rows to shards by jump consistent hashing.

The shard of a row depends on its key and the number of shards alone, so it
needs no table of ring positions.  When shards are appended, a row either stays
where it is or moves into one of the new shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollbook.session import materialize
from tollbook.sources.tables import read_table

SHARDS = 16


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly over all 64-bit integers (one to one)."""
    x = values.astype(np.uint64, copy=True)
    x += np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to ``shards`` - 1) of each 64-bit key."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    state = mix64(keys)
    shard = np.zeros(len(state), dtype=np.int64)
    jumping = np.arange(len(state))
    reach = np.zeros(len(state), dtype=np.int64)
    while len(jumping):
        shard[jumping] = reach
        state = state * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((state >> np.uint64(33)).astype(np.float64) + 1.0)
        reach = ((reach + 1) * step).astype(np.int64)
        going = reach < shards
        jumping, state, reach = jumping[going], state[going], reach[going]
    return shard.astype(np.int32)


def assign_shards(rows: DataFrame, key: str, shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard``, ``slot`` and ``grown_shard`` in front of nothing else changed.

    ``key`` names an integer column; rows with a null key share the shard of
    key 0.  ``slot`` numbers the rows of a shard from 0 without gaps, in the
    order of the input's partitions; repeated keys get slots of their own.
    ``grown_shard`` is the shard with one more shard.  Columns of ``rows`` that
    have one of these names are replaced.

    Only per-partition counts are shuffled: each task numbers its own rows and
    the numbers are then moved on by what earlier partitions hold.
    """
    rows = rows.drop("shard", "slot", "grown_shard", "_part", "_local")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, seen = TaskContext.get().partitionId(), np.zeros(shards, dtype=np.int64)
        for batch in batches:
            keys = batch[key].fillna(0).to_numpy(dtype=np.int64)
            shard = jump_hash(keys, shards)
            order = np.argsort(shard, kind="stable")
            counts = np.bincount(shard, minlength=shards)
            local = np.empty(len(shard), dtype=np.int64)
            local[order] = np.arange(len(shard)) - np.repeat(np.cumsum(counts) - counts, counts)
            local += seen[shard]
            seen += counts
            yield batch.assign(shard=shard, grown_shard=jump_hash(keys, shards + 1), _part=part, _local=local)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    placed = materialize(rows.mapInPandas(place, f"{fields}, shard int, grown_shard int, _part int, _local long"), "shards")
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("shard", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    )
    return placed.join(offsets, ["shard", "_part"]).select(
        *[f"`{c}`" for c in rows.columns], "shard", (F.col("_before") + F.col("_local")).alias("slot"), "grown_shard"
    )


def shard_documents(spark: SparkSession, folder: str, shards: int = SHARDS) -> DataFrame:
    """The shard and slot of every document, with its size (UTF-8 bytes plus 1) and the crc32 of its text.

    A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    placed = assign_shards(docs, "doc_id", shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
