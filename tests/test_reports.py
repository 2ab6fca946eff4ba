from __future__ import annotations

import pytest
from table_checks import check_against_sql

from retailscope.plans import reports as r
from retailscope.plans import validation as v

CASES = [
    (r.executive_kpis, r.EXECUTIVE_KPIS_SQL),
    (r.revenue_by_customer, r.REVENUE_BY_CUSTOMER_SQL),
    (r.customer_revenue, r.CUSTOMER_REVENUE_SQL),
    (r.segment_revenue, r.SEGMENT_REVENUE_SQL),
    (r.segment_risk, r.SEGMENT_RISK_SQL),
    (r.segment_points, r.SEGMENT_POINTS_SQL),
    (r.regional_profile, r.REGIONAL_PROFILE_SQL),
    (r.regional_burden, r.REGIONAL_BURDEN_SQL),
    (r.dataset_summary, r.DATASET_SUMMARY_SQL),
    (v.check_profile_id_not_null, v.CHECK_PROFILE_ID_NOT_NULL_SQL),
    (v.check_unique_keys, v.CHECK_UNIQUE_KEYS_SQL),
    (v.check_event_customer_exists, v.CHECK_EVENT_CUSTOMER_EXISTS_SQL),
    (v.check_amount_non_negative, v.CHECK_AMOUNT_NON_NEGATIVE_SQL),
    (v.check_accepted_values, v.CHECK_ACCEPTED_VALUES_SQL),
    (v.validate_customer_dataset, v.VALIDATE_CUSTOMER_DATASET_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    check_against_sql(query(spark, odd), odd, sql)


@pytest.mark.parametrize("query,sql", CASES[:4], ids=[q.__name__ for q, _ in CASES[:4]])
def test_matches_sql_sf001(spark, sf001, query, sql):
    check_against_sql(query(spark, sf001), sf001, sql)
