"""Reference SQL (DuckDB dialect) for the bundle and narration jobs."""

from tillroll.plans import report_sql as _r


def _bundle(mode: str) -> str:
    up = mode.upper()
    parts = {
        "ts": (getattr(_r, f"TOP_SELLERS_{up}"), "top_sellers",
               "{'rank': rank, 'product_id': product_id, 'total_sales': total_sales}", "rank"),
        "hs": (getattr(_r, f"HOLIDAY_SALES_{up}"), "holiday_sales",
               "{'day_type': day_type, 'avg_sales': avg_sales}", "day_type"),
        "wi": (getattr(_r, f"WEATHER_IMPACT_{up}"), "weather_impact",
               "{'weather': weather, 'temp_range': temp_range, 'avg_sales': avg_sales}", "weather, temp_range"),
        "wt": (getattr(_r, f"WEEKLY_TREND_{up}"), "weekly_trend",
               "{'week': week, 'total_sales': total_sales, 'days_covered': days_covered}", "week"),
        "di": (getattr(_r, f"DISCOUNT_IMPACT_{up}"), "discount_impact",
               "{'discount_level': discount_level, 'avg_sales': avg_sales}", "discount_level"),
        "sc": (getattr(_r, f"SALES_BY_CITY_{up}"), "sales_by_city",
               "{'rank': rank, 'city_id': city_id, 'total_sales': total_sales}", "rank"),
        "sd": (getattr(_r, f"STORE_DAY_REACH_{up}"), "store_day_reach",
               "{'rank': rank, 'product_id': product_id, 'product_days': product_days}", "rank"),
    }
    ctes = ",\n".join(f"{a} AS ({sql})" for a, (sql, _, _, _) in parts.items())
    cal = getattr(_r, f"{up}_PERIODS")
    cols = ",\n  ".join(
        f"coalesce((SELECT list({struct} ORDER BY {order}) FROM {a} "
        f"WHERE {a}.report_type = c.report_type AND {a}.report_date = c.report_date), []) AS {name}"
        for a, (_, name, struct, order) in parts.items())
    return (f"WITH cal AS ({cal}),\n{ctes}\nSELECT c.report_type, c.report_date, c.period_start, c.period_end,\n  "
            f"{cols}\nFROM cal c WHERE c.valid_rows > 0")


PERIOD_BUNDLE_WEEKLY = _bundle("weekly")
PERIOD_BUNDLE_MONTHLY = _bundle("monthly")

CHOOSE_MODEL_REPLY = r"""
WITH d AS (SELECT DISTINCT * FROM model_replies),
ok AS (SELECT report_type, report_date, min(model_rank) AS r FROM d WHERE status = 'ok' GROUP BY ALL),
keys AS (SELECT report_type, report_date, count(DISTINCT model_rank) AS ranks FROM d GROUP BY ALL)
SELECT k.report_type, k.report_date, d.model, d.reply AS llm_summary,
       CASE WHEN ok.r IS NULL THEN 'all models failed' END AS error,
       CAST(coalesce(ok.r, k.ranks) AS INTEGER) AS attempts
FROM keys k
LEFT JOIN ok ON ok.report_type = k.report_type AND ok.report_date = k.report_date
LEFT JOIN (SELECT DISTINCT report_type, report_date, model_rank, model, reply FROM d WHERE status = 'ok') d
  ON d.report_type = k.report_type AND d.report_date = k.report_date AND d.model_rank = ok.r"""
