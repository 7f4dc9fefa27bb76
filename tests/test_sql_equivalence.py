"""Each report, audit and merge job equals its plain-SQL statement on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from tollbook.plans import audits, collection, costs, merge, monitoring, reports

CASES = [
    (reports.cost_by_provider, reports.COST_BY_PROVIDER_SQL),
    (reports.usage_over_time, reports.USAGE_OVER_TIME_SQL),
    (reports.cache_hit_by_provider, reports.CACHE_HIT_BY_PROVIDER_SQL),
    (reports.cost_burn_trend, reports.COST_BURN_TREND_SQL),
    (reports.cache_efficiency_by_source, reports.CACHE_EFFICIENCY_BY_SOURCE_SQL),
    (reports.tokens_by_source, reports.TOKENS_BY_SOURCE_SQL),
    (reports.usage_report_by_provider, reports.USAGE_REPORT_BY_PROVIDER_SQL),
    (reports.usage_report_by_source, reports.USAGE_REPORT_BY_SOURCE_SQL),
    (reports.usage_report_by_model, reports.USAGE_REPORT_BY_MODEL_SQL),
    (reports.usage_report_by_day, reports.USAGE_REPORT_BY_DAY_SQL),
    (reports.usage_report_by_user, reports.USAGE_REPORT_BY_USER_SQL),
    (costs.cache_savings, costs.CACHE_SAVINGS_SQL),
    (costs.cost_spikes, costs.COST_SPIKES_SQL),
    (costs.spend_statement, costs.SPEND_STATEMENT_SQL),
    (costs.allocate_provider_cost, costs.ALLOCATE_PROVIDER_COST_SQL),
    (collection.collection_plan, collection.COLLECTION_PLAN_SQL),
    (collection.scrape_health, collection.SCRAPE_HEALTH_SQL),
    (reports.usage_summary, reports.USAGE_SUMMARY_SQL),
    (reports.cost_reconciliation, reports.COST_RECONCILIATION_SQL),
    (audits.audit_coverage, audits.AUDIT_COVERAGE_SQL),
    (audits.audit_ingest_recency, audits.AUDIT_INGEST_RECENCY_SQL),
    (audits.audit_cache_nulls, audits.AUDIT_CACHE_NULLS_SQL),
    (audits.audit_duplicate_keys, audits.AUDIT_DUPLICATE_KEYS_SQL),
    (audits.audit_null_user_duplicates, audits.AUDIT_NULL_USER_DUPLICATES_SQL),
    (audits.audit_basis_distribution, audits.AUDIT_BASIS_DISTRIBUTION_SQL),
    (audits.audit_last_24h, audits.AUDIT_LAST_24H_SQL),
    (audits.audit_window_tiling, audits.AUDIT_WINDOW_TILING_SQL),
    (audits.verification_run, audits.VERIFICATION_RUN_SQL),
    (monitoring.health_verdict, monitoring.HEALTH_VERDICT_SQL),
    (monitoring.status_board, monitoring.STATUS_BOARD_SQL),
    (monitoring.resume_points, monitoring.RESUME_POINTS_SQL),
    (monitoring.derive_provider, monitoring.DERIVE_PROVIDER_SQL),
    (monitoring.price_usage, monitoring.PRICE_USAGE_SQL),
    (merge.conform_usage, merge.CONFORM_USAGE_SQL),
    (merge.last_write_wins, merge.LAST_WRITE_WINS_SQL),
    (merge.purge_off_grid_rows, merge.PURGE_OFF_GRID_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


def test_payload_quarantine_matches_sql(spark, sf001):
    from tollbook.plans import ingest

    assert_same_rows(ingest.payload_quarantine(spark, sf001), sf001, ingest.PAYLOAD_QUARANTINE_SQL)


def test_payload_quarantine_on_odd_rows(spark):
    import os

    from tests.conftest import data_root
    from tollbook.plans import ingest

    odd = os.path.join(data_root(), "odd")
    assert_same_rows(ingest.payload_quarantine(spark, odd), odd, ingest.PAYLOAD_QUARANTINE_SQL)
