"""Business reports of the insights analysis, one function per report.

Each takes ``(spark, root)``, reads ``customer_profiles`` and/or
``customer_events`` under ``root`` and returns the report as a DataFrame.
The SQL constants state the same reports for checking against another engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailscope.functions.columns import (sql_finite_mean, sql_finite_sum,
                                           sql_long_mean)
from retailscope.operators import insights as ins
from retailscope.sources import tables


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One row of headline figures over profiles and events."""
    return ins.executive_kpis(tables.profiles(spark, root), tables.events(spark, root))


def revenue_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Purchase revenue per customer with purchase rows."""
    return ins.revenue_by_customer(tables.events(spark, root))


def customer_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Every profile row with its customer's purchase revenue (0.0 if none)."""
    return ins.customer_revenue(tables.profiles(spark, root), tables.events(spark, root))


def segment_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue concentration and service figures per segment, ranked by revenue."""
    return ins.segment_revenue(tables.profiles(spark, root), tables.events(spark, root))


def segment_risk(spark: SparkSession, root: str) -> DataFrame:
    """Churn, engagement, support and returns per segment, ranked by churn."""
    return ins.segment_risk(tables.profiles(spark, root))


def segment_points(spark: SparkSession, root: str) -> DataFrame:
    """Engagement and support calls per profile row, by segment."""
    return ins.segment_points(tables.profiles(spark, root))


def regional_profile(spark: SparkSession, root: str) -> DataFrame:
    """Customers, churn, support, returns and engagement per home region."""
    return ins.regional_profile(tables.profiles(spark, root))


def regional_burden(spark: SparkSession, root: str) -> DataFrame:
    """The regional profile with purchase revenue by the events' region."""
    return ins.regional_burden(tables.profiles(spark, root), tables.events(spark, root))


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of both tables, purchase revenue and churn rate."""
    return ins.dataset_summary(tables.profiles(spark, root), tables.events(spark, root))


_PURCHASE_REVENUE = sql_finite_sum("amount")

# Executive KPIs: one row over both tables.
EXECUTIVE_KPIS_SQL = f"""
SELECT p.customers, e.events, e.purchase_revenue, e.purchase_conversion_rate,
       p.customer_churn_rate, p.average_engagement
FROM (SELECT count(*) AS customers, {sql_long_mean("churned")} AS customer_churn_rate,
             {sql_finite_mean("engagement_score")} AS average_engagement
      FROM customer_profiles) p,
     (SELECT count(*) AS events,
             coalesce(({sql_finite_sum("CASE WHEN event_type = 'purchase' THEN amount END")}), 0.0)
               AS purchase_revenue,
             CAST(count(*) FILTER (WHERE event_type = 'purchase') AS DOUBLE) / NULLIF(count(*), 0)
               AS purchase_conversion_rate
      FROM customer_events) e
"""

# Purchase revenue per customer with purchase rows.
REVENUE_BY_CUSTOMER_SQL = f"""
SELECT customer_id, coalesce(({_PURCHASE_REVENUE}), 0.0) AS revenue
FROM customer_events
WHERE event_type = 'purchase' AND customer_id IS NOT NULL
GROUP BY customer_id
"""

# Every profile row with its customer's purchase revenue.
CUSTOMER_REVENUE_SQL = f"""
WITH rev AS ({REVENUE_BY_CUSTOMER_SQL})
SELECT p.customer_id, p.seed_segment, coalesce(r.revenue, 0.0) AS revenue
FROM customer_profiles p LEFT JOIN rev r ON p.customer_id = r.customer_id
"""

# Revenue concentration per segment, ranked by revenue.
SEGMENT_REVENUE_SQL = f"""
WITH rev AS ({REVENUE_BY_CUSTOMER_SQL}),
a AS (SELECT p.*, coalesce(r.revenue, 0.0) AS revenue
      FROM customer_profiles p LEFT JOIN rev r ON p.customer_id = r.customer_id),
s AS (SELECT seed_segment, count(customer_id) AS customers,
             coalesce(({sql_finite_sum("revenue")}), 0.0) AS revenue,
             {sql_finite_mean("engagement_score")} AS avg_engagement,
             {sql_long_mean("churned")} AS churn_rate,
             {sql_long_mean("support_calls_90d")} AS avg_support_calls
      FROM a WHERE seed_segment IS NOT NULL GROUP BY seed_segment)
SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, seed_segment ASC) AS INTEGER) AS rank
FROM s
"""

# Churn and engagement risk per segment, ranked by churn.
SEGMENT_RISK_SQL = f"""
WITH s AS (SELECT seed_segment, {sql_long_mean("churned")} AS churn_rate,
                  {sql_finite_mean("engagement_score")} AS avg_engagement,
                  {sql_long_mean("support_calls_90d")} AS avg_support_calls,
                  {sql_long_mean("returns_90d")} AS avg_returns
           FROM customer_profiles WHERE seed_segment IS NOT NULL GROUP BY seed_segment)
SELECT *, CAST(row_number() OVER (ORDER BY churn_rate DESC NULLS LAST, seed_segment ASC) AS INTEGER)
       AS rank
FROM s
"""

# Per-customer engagement and support points.
SEGMENT_POINTS_SQL = """
SELECT customer_id, seed_segment, engagement_score, support_calls_90d FROM customer_profiles
"""

_REGIONAL = f"""
SELECT region, count(customer_id) AS customers, {sql_long_mean("churned")} AS churn_rate,
       {sql_long_mean("support_calls_90d")} AS avg_support_calls,
       {sql_long_mean("returns_90d")} AS avg_returns,
       {sql_finite_mean("engagement_score")} AS avg_engagement
FROM customer_profiles WHERE region IS NOT NULL GROUP BY region
"""

# Customers, churn, support, returns and engagement per home region.
REGIONAL_PROFILE_SQL = _REGIONAL

# Regional profile with purchase revenue by the event's region.
REGIONAL_BURDEN_SQL = f"""
WITH r AS ({_REGIONAL}),
rev AS (SELECT region, coalesce(({_PURCHASE_REVENUE}), 0.0) AS revenue
        FROM customer_events WHERE event_type = 'purchase' AND region IS NOT NULL
        GROUP BY region)
SELECT r.*, rev.revenue FROM r LEFT JOIN rev ON r.region = rev.region
"""

# Shape and headline figures of both tables.
DATASET_SUMMARY_SQL = f"""
SELECT p.profile_rows, CAST(12 AS INTEGER) AS profile_columns, e.event_rows,
       CAST(7 AS INTEGER) AS event_columns, e.purchase_revenue, p.churn_rate
FROM (SELECT count(*) AS profile_rows, {sql_long_mean("churned")} AS churn_rate
      FROM customer_profiles) p,
     (SELECT count(*) AS event_rows,
             coalesce(({sql_finite_sum("CASE WHEN event_type = 'purchase' THEN amount END")}), 0.0)
               AS purchase_revenue
      FROM customer_events) e
"""
