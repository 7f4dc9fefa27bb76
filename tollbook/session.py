"""Session settings and shared work folders.

All jobs compute in UTC.  Work that must survive executor loss (merge staging,
lineage cuts, stream checkpoints) is written below ``spark.checkpoint.dir``,
which a cluster points at shared storage.  Only a local-mode session without
that setting gets a private folder, created here.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = dt.timezone.utc


def build_session(app_name: str = "tollbook", cores: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, no UI.

    It runs on the cluster that ``spark-submit`` or Spark's settings name, or
    without one on all local cores; ``cores`` asks for that many local ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if cores:
        builder = builder.master(f"local[{cores}]").config("spark.sql.shuffle.partitions", str(cores))
    spark = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session to UTC: every day, hour and month in the jobs is a UTC one."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing and the session runs in local mode, a private
    folder is created and registered; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tollbook jobs")
        root = tempfile.mkdtemp(prefix="tollbook-")
        spark.conf.set("spark.checkpoint.dir", root)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def utc(ts: str | dt.datetime | None) -> dt.datetime | None:
    """Parse a parameter into an aware UTC datetime ('2026-06-01 00:05' style or ISO)."""
    if ts is None:
        return None
    if isinstance(ts, dt.datetime):
        return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)
    text = ts.strip().replace("T", " ").replace("Z", "")
    parsed = dt.datetime.fromisoformat(text)
    return parsed.replace(tzinfo=UTC) if parsed.tzinfo is None else parsed.astimezone(UTC)


def materialize(df, purpose: str):
    """Write ``df`` once to a new folder under the checkpoint root and read it back.

    This cuts the lineage like a reliable checkpoint but computes the input
    only once, and the copy survives the loss of any executor.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
