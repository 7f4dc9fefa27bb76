"""Audit jobs over a folder's fact table, and the verification gate.

``verification_run`` computes the informing audits too; ``main`` runs the gate
from the command line and exits 1 when it fails.
"""

from __future__ import annotations

import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession

from tollbook.operators import audits as ops
from tollbook.schema import DEFAULT_AS_OF
from tollbook.session import new_work_dir, use_utc
from tollbook.sources.tables import read_table


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "usage_facts")


def audit_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and time span of the fact table."""
    return ops.audit_coverage(_facts(spark, folder))


AUDIT_COVERAGE_SQL = """
SELECT COUNT(*) AS row_count,
       make_timestamp(MIN(epoch_us(window_start))) AS earliest_window,
       make_timestamp(MAX(epoch_us(window_end))) AS latest_window
FROM usage_facts
"""


def audit_ingest_recency(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows, last window and hours since the last first-write, per source."""
    return ops.audit_ingest_recency(_facts(spark, folder), now)


AUDIT_INGEST_RECENCY_SQL = """
WITH s AS (
  SELECT source_system, COUNT(*) AS total_rows,
         MAX(epoch_us(window_end)) AS we, MAX(epoch_us(created_at)) AS ca
  FROM usage_facts GROUP BY source_system
)
SELECT source_system, total_rows,
       make_timestamp(we) AS last_window_end,
       make_timestamp(ca) AS last_ingested_at,
       CAST(CAST((2 * (1780272300000000 - ca) + 360000000) // 720000000 AS DECIMAL(18,0)) * 0.1 AS DECIMAL(10,1)) AS hours_since_last_ingest
FROM s
ORDER BY hours_since_last_ingest NULLS LAST, source_system
"""


def audit_cache_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Daily-report rows that carry cache values."""
    return ops.audit_cache_nulls(_facts(spark, folder))


AUDIT_CACHE_NULLS_SQL = """
SELECT id, make_timestamp(epoch_us(window_start)) AS window_start, cached_read_tokens, cached_write_tokens
FROM usage_facts
WHERE source_system = 'copilot' AND (cached_read_tokens IS NOT NULL OR cached_write_tokens IS NOT NULL)
"""


def audit_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Natural keys stored more than once."""
    return ops.audit_duplicate_keys(_facts(spark, folder))


AUDIT_DUPLICATE_KEYS_SQL = """
SELECT source_system, model_id, make_timestamp(epoch_us(window_start)) AS window_start,
       make_timestamp(epoch_us(window_end)) AS window_end, user_id, COUNT(*) AS duplicate_count
FROM usage_facts
GROUP BY source_system, model_id, window_start, window_end, user_id
HAVING COUNT(*) > 1
"""


def audit_null_user_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Organisation-level keys stored more than once."""
    return ops.audit_null_user_duplicates(_facts(spark, folder))


AUDIT_NULL_USER_DUPLICATES_SQL = """
SELECT source_system, model_id, make_timestamp(epoch_us(window_start)) AS window_start,
       make_timestamp(epoch_us(window_end)) AS window_end, COUNT(*) AS duplicate_count
FROM usage_facts
WHERE user_id IS NULL
GROUP BY source_system, model_id, window_start, window_end
HAVING COUNT(*) > 1
"""


def audit_basis_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per source and measurement basis."""
    return ops.audit_basis_distribution(_facts(spark, folder))


AUDIT_BASIS_DISTRIBUTION_SQL = """
SELECT source_system, measurement_basis, COUNT(*) AS row_count
FROM usage_facts GROUP BY 1, 2 ORDER BY 1, 2
"""


def audit_last_24h(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Tokens, cache reads and cost per source and provider over the last 24 hours."""
    return ops.audit_last_24h(_facts(spark, folder), now)


AUDIT_LAST_24H_SQL = """
SELECT source_system, provider,
       SUM(input_tokens) AS input_tokens_24h,
       SUM(output_tokens) AS output_tokens_24h,
       SUM(COALESCE(cached_read_tokens, 0)) AS cached_read_24h,
       CAST(ROUND(SUM(COALESCE(cost_usd, 0)), 4) AS DECIMAL(22,4)) AS cost_usd_24h
FROM usage_facts
WHERE epoch_us(window_start) >= 1780185900000000
GROUP BY 1, 2
ORDER BY cost_usd_24h DESC NULLS FIRST, 1, 2
"""


def audit_window_tiling(spark: SparkSession, folder: str) -> DataFrame:
    """Rows overlapping an earlier window of their series, or off their grid."""
    return ops.audit_window_tiling(_facts(spark, folder))


AUDIT_WINDOW_TILING_SQL = """
WITH w AS (
  SELECT id, source_system, model_id, user_id, window_start, granularity,
         epoch_us(window_start) AS s_us,
         MAX(epoch_us(window_end)) OVER (
           PARTITION BY source_system, model_id, user_id
           ORDER BY window_start, window_end, id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_end
  FROM usage_facts
), f AS (
  SELECT id, source_system, model_id, user_id, make_timestamp(s_us) AS window_start,
         COALESCE(s_us < prior_end, FALSE) AS "overlaps",
         CASE granularity WHEN '15min' THEN s_us % 900000000 <> 0
                          WHEN 'hour' THEN s_us % 3600000000 <> 0
                          WHEN 'day' THEN s_us % 86400000000 <> 0
                          ELSE FALSE END AS off_grid
  FROM w
)
SELECT * FROM f WHERE "overlaps" OR off_grid
"""


def verification_run(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_AS_OF, report_dir: str | None = None) -> DataFrame:
    """The data-quality gate: cache violations, duplicate keys and overall.

    The informing audits (coverage, recency, basis mix, last 24 h) run first and
    are stored below ``report_dir``, one table each; they never fail the gate.
    """
    report = verification_report(spark, folder, now)
    gate = report.pop("gate")
    report_dir = report_dir or new_work_dir(spark, "verification")
    for name, audit in report.items():
        audit.write.mode("append").parquet(f"{report_dir}/{name}")
    return gate


def exit_status(gate: DataFrame) -> int:
    """0 when the gate passes overall, else 1."""
    return 0 if gate.filter("check_name = 'overall'").first()["passed"] else 1


def verification_report(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """All audits of a verification run, by name; only 'gate' can fail."""
    facts = _facts(spark, folder)
    return {
        "coverage": ops.audit_coverage(facts),
        "ingest_recency": ops.audit_ingest_recency(facts, now),
        "basis_distribution": ops.audit_basis_distribution(facts),
        "last_24h": ops.audit_last_24h(facts, now),
        "gate": ops.verification_gate(facts),
    }


VERIFICATION_RUN_SQL = """
WITH c AS (
  SELECT COUNT(*) AS n FROM usage_facts
  WHERE source_system = 'copilot' AND (cached_read_tokens IS NOT NULL OR cached_write_tokens IS NOT NULL)
), d AS (
  SELECT COUNT(*) AS n FROM (
    SELECT 1 FROM usage_facts GROUP BY source_system, model_id, window_start, window_end, user_id HAVING COUNT(*) > 1)
), r AS (
  SELECT 'cache_nulls' AS check_name, n FROM c
  UNION ALL SELECT 'duplicate_keys', n FROM d
  UNION ALL SELECT 'overall', (SELECT n FROM c) + (SELECT n FROM d)
)
SELECT check_name, CAST(n AS BIGINT) AS failures, n = 0 AS passed FROM r
"""


def main(argv: list[str] | None = None) -> int:
    """``python -m tollbook.plans.audits FOLDER``: print every audit; exit 1 when the gate fails."""
    from tollbook.session import build_session

    args = sys.argv[1:] if argv is None else argv
    spark = build_session("tollbook-verify")
    report = verification_report(spark, args[0])
    for name, df in report.items():
        print(f"== {name}")
        df.show(100, truncate=False)
    return exit_status(report["gate"])


if __name__ == "__main__":
    sys.exit(main())
