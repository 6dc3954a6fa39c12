"""Transaction jobs and reports against their reference SQL, on the landed tables."""

from __future__ import annotations

import pytest

from reference import assert_same_rows
from sluice.plans import transactions as T
from sluice.plans import transactions_sql as Q

CASES = [
    ("cleaned_transactions", T.cleaned_transactions, Q.CLEANED_TRANSACTIONS),
    ("pairs", T.pair_frequency_table, Q.NAME_COMPANY_PAIRS),
    ("mapping", T.mapping_table, Q.NAME_COMPANY_MAPPING),
    ("daily_stats", T.brand_daily_stats_table, Q.BRAND_DAILY_STATS),
    ("row_audit", T.transactions_row_audit, Q.ROW_AUDIT),
    ("top_days", T.top_brand_days_report, Q.TOP_BRAND_DAYS),
    ("top_days_published", T.top_brand_days_published_report, Q.TOP_BRAND_DAYS_PUBLISHED),
    ("master", T.transactions_master_table, Q.MASTER_TABLE),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, name, job, sql):
    assert_same_rows(job(spark, sf), sql, sf)


from sluice.plans import transaction_jobs as J

MORE = [
    ("status_distribution", J.status_distribution_table, Q.STATUS_DISTRIBUTION),
    ("null_amount_count", J.null_amount_count_table, Q.NULL_AMOUNT_COUNT),
    ("date_order_violations", J.date_order_violations_table, Q.DATE_ORDER_VIOLATIONS),
    ("duplicate_ids", J.duplicate_ids_table, Q.DUPLICATE_IDS),
    ("column_validity", J.column_validity_table, Q.COLUMN_VALIDITY),
    ("key_uniqueness", J.key_uniqueness_table, Q.KEY_UNIQUENESS),
    ("dependency", J.name_company_dependency_table, Q.NAME_COMPANY_DEPENDENCY),
    ("amount_distribution", J.amount_distribution_table, Q.AMOUNT_DISTRIBUTION),
    ("status_domain", J.status_domain_table, Q.STATUS_DOMAIN),
    ("date_formats", J.date_formats_table, Q.DATE_FORMATS),
    ("paid_at_by_status", J.paid_at_by_status_table, Q.PAID_AT_BY_STATUS),
    ("quarantine", J.quarantine_table, Q.QUARANTINE),
]


@pytest.mark.parametrize("name,job,sql", MORE, ids=[c[0] for c in MORE])
def test_reports_match_reference_sql(spark, sf, name, job, sql):
    assert_same_rows(job(spark, sf), sql, sf)


@pytest.mark.parametrize("name,job,sql", CASES[:2] + MORE[-4:], ids=[c[0] for c in CASES[:2] + MORE[-4:]])
def test_odd_tables_match_reference_sql(spark, name, job, sql):
    from reference import data_dir

    odd = data_dir("odd")
    assert_same_rows(job(spark, odd), sql, odd)


def test_brand_day_anomalies_match_reference_sql(spark, sf):
    assert_same_rows(J.brand_day_anomalies_table(spark, sf), Q.BRAND_DAY_ANOMALIES, sf)
