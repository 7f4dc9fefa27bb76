"""The fact table as a partitioned Parquet dataset with a partition-level merge.

Layout: ``<path>/source_system=<s>/window_date=<yyyy-mm-dd>/part-*.parquet``.
Both partition columns derive from the natural key, so an upsert never moves
a row between partitions.  A merge reads the partitions the batch touches (and
of all others only ``id``, to number new rows), writes the merged partitions
to a staging folder (which cuts the lineage back to the store it is about to
replace), then overwrites exactly those partitions with dynamic partition
overwrite.  Partitions the batch does not touch are never rewritten.  Writes
are rebalanced by partition so each partition lands in few files, while
adaptive execution splits a partition that is too large for one task.

A merge is single-writer and not atomic across partitions; re-running a
failed merge with the same batch repairs it, because the upsert is idempotent
apart from ``updated_at``.

A partition that loses its last row keeps one row without an ``id``.  It marks
the partition as held by this store and is never returned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.functions.columns import MICROS_PER_DAY, floor_to_grid
from tollbook.operators.merge import merge_batch, null_safe_key_match, untouched_rows
from pyspark.sql import types as T

from tollbook.schema import DEFAULT_AS_OF, FACT_COLUMNS, FACT_SCHEMA
from tollbook.session import materialize, new_work_dir

PARTITION_COLUMNS = ["source_system", "window_date"]

# Stored layout: the fact columns plus the derived partition date.
STORE_SCHEMA = T.StructType(list(FACT_SCHEMA.fields) + [T.StructField("window_date", T.DateType())])


def _with_partition_columns(df: DataFrame) -> DataFrame:
    return df.withColumn("window_date", F.to_date(floor_to_grid("window_start", MICROS_PER_DAY)))


def _near(rows: DataFrame, batch: DataFrame) -> DataFrame:
    """The ``rows`` of the batch's sources within its range of days.

    The bounds are literals, so they reach the scan: they prune the folders of
    a partitioned table and the row groups of any other.
    """
    micros = F.unix_micros("window_start")
    low, high, sources = batch.agg(F.min(micros), F.max(micros), F.collect_set("source_system")).first()
    if low is None:
        return rows.limit(0)
    first, last = low // MICROS_PER_DAY, high // MICROS_PER_DAY
    return rows.filter(
        F.col("source_system").isin(sources)
        & F.col("window_date").between(F.date_from_unix_date(F.lit(first).cast("int")), F.date_from_unix_date(F.lit(last).cast("int")))
        & (F.col("window_start") >= F.timestamp_micros(F.lit(first * MICROS_PER_DAY)))
        & (F.col("window_start") < F.timestamp_micros(F.lit((last + 1) * MICROS_PER_DAY)))
    )


class FactStore:
    """A fact table stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        """The stored facts in fact column order (partition columns dropped)."""
        return self._rows().select(*FACT_COLUMNS)

    def exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def _read_partitions(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], STORE_SCHEMA)
        return self.spark.read.schema(STORE_SCHEMA).parquet(self.path)

    def _rows(self) -> DataFrame:
        return self._read_partitions().filter(F.col("id").isNotNull())

    def create(self, facts: DataFrame) -> FactStore:
        """Write ``facts`` as the whole table (used to seed a new store)."""
        (
            _with_partition_columns(facts.select(*FACT_COLUMNS))
            .hint("rebalance", *PARTITION_COLUMNS)
            .write.mode("overwrite")
            .partitionBy(*PARTITION_COLUMNS)
            .parquet(self.path)
        )
        return self

    def merge(self, batch: DataFrame, run_time: dt.datetime = DEFAULT_AS_OF, base: DataFrame | None = None) -> DataFrame:
        """Upsert ``batch`` (valid canonical records, one per key) and return the
        rows written for the batch keys, read back from the store.

        ``base`` names a read-only table to merge from instead of the store's
        own rows: the partitions the batch touches are read from it and
        written, merged, into this store, which then holds exactly the
        rewritten partitions.  ``overlay`` gives the whole table after such a
        merge.  A batch without rows changes nothing.
        """
        spark = self.spark
        # The batch is read several times below; cut its lineage once.
        batch = materialize(batch, "merge-batch")
        if batch.isEmpty():
            return spark.createDataFrame([], FACT_SCHEMA)
        batch_p = _with_partition_columns(batch)
        touched = batch_p.select(*PARTITION_COLUMNS).distinct()
        layered = base is not None and self.exists()
        if base is None:
            stored_all = self._rows()
        elif layered:
            # Partitions rewritten by earlier merges come from this store.
            stored_all = _with_partition_columns(self.overlay(base))
        else:
            stored_all = _with_partition_columns(base.select(*FACT_COLUMNS))
        max_id = stored_all.agg(F.max("id")).first()[0] or 0
        # The touched set has one row per (source, day), bounded by the
        # calendar rather than by data volume, so it is broadcast to prune.
        stored = _near(stored_all, batch).join(F.broadcast(touched), PARTITION_COLUMNS, "left_semi").select(*FACT_COLUMNS)
        written = merge_batch(stored, batch, run_time, max_stored_id=max_id)
        kept = untouched_rows(stored, batch)
        merged = _with_partition_columns(kept.unionByName(written)).hint("rebalance", *PARTITION_COLUMNS)
        if base is None or layered:
            # Reading and overwriting the same partitions: stage first.
            source = new_work_dir(spark, "merge-staging")
            merged.write.mode("overwrite").partitionBy(*PARTITION_COLUMNS).parquet(source)
            merged = spark.read.schema(STORE_SCHEMA).parquet(source)
        self._overwrite_partitions(merged)
        keys = batch.select("source_system", "model_id", "window_start", "window_end", "user_id").hint("merge").alias("k")
        touched_rows = _near(self._rows(), batch).join(F.broadcast(touched), PARTITION_COLUMNS, "left_semi")
        staged = touched_rows.select(*FACT_COLUMNS).alias("t")
        return staged.join(keys, null_safe_key_match(staged, keys), "left_semi")

    def _overwrite_partitions(self, rows: DataFrame) -> None:
        """Replace the partitions present in ``rows`` (dynamic partition overwrite)."""
        writer = rows.select(*FACT_COLUMNS, "window_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*PARTITION_COLUMNS).parquet(self.path)

    def overlay(self, base: DataFrame) -> DataFrame:
        """The whole table after merges from ``base``: base rows of the partitions
        this store does not hold, plus this store's rows."""
        mine = self._read_partitions()
        held = mine.select(*PARTITION_COLUMNS).distinct()
        rest = _with_partition_columns(base.select(*FACT_COLUMNS)).join(F.broadcast(held), PARTITION_COLUMNS, "left_anti")
        return rest.select(*FACT_COLUMNS).unionByName(self.read())

    def remove(self, ids: DataFrame, base: DataFrame | None = None, instead: DataFrame | None = None) -> None:
        """Delete the rows whose ``id`` is in ``ids`` (with their source and
        window start), rewriting only the partitions that held them.  The rows
        of ``instead``, which belong to the same partitions, take their place.
        Without such rows nothing changes."""
        spark = self.spark
        if ids.isEmpty():
            return
        doomed = _with_partition_columns(ids.select("id", "source_system", "window_start"))
        touched = doomed.select(*PARTITION_COLUMNS).distinct()
        if base is None:
            stored_all = self._rows()
        else:
            stored_all = _with_partition_columns(self.overlay(base) if self.exists() else base.select(*FACT_COLUMNS))
        kept = _near(stored_all, ids).join(F.broadcast(touched), PARTITION_COLUMNS, "left_semi").join(doomed.select("id"), "id", "left_anti")
        kept = kept.select(*FACT_COLUMNS, "window_date")
        if instead is not None:
            kept = kept.unionByName(_with_partition_columns(instead.select(*FACT_COLUMNS)))
        emptied = touched.join(kept.select(*PARTITION_COLUMNS).distinct(), PARTITION_COLUMNS, "left_anti")
        marks = [F.col(f.name) if f.name in PARTITION_COLUMNS else F.lit(None).cast(f.dataType).alias(f.name) for f in kept.schema]
        # Reading and overwriting the same partitions: stage first.
        source = new_work_dir(spark, "delete-staging")
        kept.unionByName(emptied.select(*marks)).write.partitionBy(*PARTITION_COLUMNS).parquet(source)
        self._overwrite_partitions(spark.read.schema(STORE_SCHEMA).parquet(source))
