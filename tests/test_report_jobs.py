"""Report-period jobs against their reference SQL, on generated and odd tables."""

from __future__ import annotations

import pytest

from tillroll.plans import report_jobs, report_sql
from tests.conftest import assert_same_rows, data_dir, duck

JOBS = [
    "co_purchase_pairs",
    "top_sellers_weekly", "top_sellers_monthly", "holiday_sales_weekly", "holiday_sales_monthly",
    "weather_impact_weekly", "weather_impact_monthly", "weekly_trend_weekly", "weekly_trend_monthly",
    "discount_impact_weekly", "discount_impact_monthly", "sales_by_city_weekly", "sales_by_city_monthly",
    "store_day_reach_weekly", "store_day_reach_monthly", "sales_date_range", "valid_sales_days",
    "weekly_periods", "monthly_periods", "skipped_periods", "late_rows_by_period",
    "period_comparison", "report_rerun_plan",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, name, folder):
    root = data_dir(folder)
    df = getattr(report_jobs, name)(spark, root)
    assert_same_rows(df, duck(root), getattr(report_sql, name.upper()))
