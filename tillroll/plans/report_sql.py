"""Reference SQL (DuckDB dialect) for the report-period jobs.

Each constant states what the job of the same name in ``report_jobs``
returns, over a view named ``cleaned_sales``.  The tests run both and
compare.  Money is handled as DECIMAL here, and rounding half away from
zero is decided from the tenths-of-a-cent digit, independently of the
integer formula the Spark jobs use.
"""

_VALID = r"""
valid AS (
  SELECT *, CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) AS day
  FROM cleaned_sales
  WHERE regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(dt, '%Y-%m-%d') IS NOT NULL
),
bounds AS (SELECT min(day) AS lo, max(day) AS hi, count(*) AS n FROM valid)"""

_WEEKLY_ROWS = _VALID + r""",
started AS (
  SELECT v.*, b.hi, CAST(b.lo + CAST(7 * floor(date_diff('day', b.lo, v.day) / 7) AS INTEGER) AS DATE) AS period_start
  FROM valid v CROSS JOIN bounds b
),
prow AS (
  SELECT *, 'weekly' AS report_type, least(CAST(period_start + 6 AS DATE), hi) AS period_end,
         strftime(least(CAST(period_start + 6 AS DATE), hi), '%Y-%m-%d') AS report_date
  FROM started
)"""

_MONTHLY_ROWS = _VALID + r""",
prow AS (
  SELECT v.*, 'monthly' AS report_type, CAST(date_trunc('month', v.day) AS DATE) AS period_start,
         least(CAST(last_day(v.day) AS DATE), b.hi) AS period_end, strftime(v.day, '%Y-%m') AS report_date
  FROM valid v CROSS JOIN bounds b
)"""

# Exact mean rounded half away from zero: decimal sum s over count n; the
# tenths-of-a-cent digit of |s|/n decides whether to round the cents up.
_ROUNDED_AVG = r"""CAST(sign(sum(sale_amount::DECIMAL(38,2))) *
       ((abs(sum(sale_amount::DECIMAL(38,2))) * 100)::HUGEINT // count(sale_amount)
        + CASE WHEN (((abs(sum(sale_amount::DECIMAL(38,2))) * 1000)::HUGEINT // count(sale_amount)) % 10) >= 5
               THEN 1 ELSE 0 END) AS DOUBLE) / 100"""


def _top_products(rows: str) -> str:
    return "WITH " + rows + r""",
g AS (SELECT report_type, report_date, product_id, sum(sale_amount::DECIMAL(38,2)) AS s FROM prow GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY report_type, report_date
                                  ORDER BY s DESC NULLS LAST, product_id ASC NULLS LAST) AS rn FROM g)
SELECT report_type, report_date, CAST(rn AS INTEGER) AS rank, product_id, CAST(s AS DOUBLE) AS total_sales
FROM r WHERE rn <= 10"""


def _band_avg(rows: str, band_cols: str, band_exprs: str) -> str:
    return "WITH " + rows + f""",
b AS (SELECT *, {band_exprs} FROM prow)
SELECT report_type, report_date, {band_cols}, CASE WHEN count(sale_amount) > 0 THEN {_ROUNDED_AVG} END AS avg_sales
FROM b GROUP BY report_type, report_date, {band_cols}"""


_DAY_TYPE = "CASE WHEN holiday_flag >= 0.9 THEN 'Holiday' ELSE 'Non-Holiday' END AS day_type"
_WEATHER = ("CASE WHEN precpt > 5 THEN 'Rainy' ELSE 'Dry' END AS weather, "
            "CASE WHEN avg_temperature < 15 THEN 'Cold' WHEN avg_temperature BETWEEN 15 AND 30 THEN 'Moderate' "
            "ELSE 'Hot' END AS temp_range")
_DISCOUNT = ("CASE WHEN discount = 0 THEN 'No Discount' WHEN discount < 0.5 THEN 'Low Discount' "
             "ELSE 'High Discount' END AS discount_level")


def _trend(rows: str) -> str:
    return "WITH " + rows + r""",
w AS (SELECT *, CAST(date_trunc('week', day) AS DATE) AS week FROM prow)
SELECT report_type, report_date, week, CAST(sum(sale_amount::DECIMAL(38,2)) AS DOUBLE) AS total_sales,
       CAST(date_diff('day', greatest(week, period_start), least(CAST(week + 6 AS DATE), period_end)) + 1 AS INTEGER)
         AS days_covered
FROM w GROUP BY report_type, report_date, week, period_start, period_end"""


def _top_cities(rows: str) -> str:
    return "WITH " + rows + r""",
g AS (SELECT report_type, report_date, city_id, round(sum(sale_amount::DECIMAL(38,2)), 2) AS s FROM prow GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY report_type, report_date
                                  ORDER BY s DESC NULLS LAST, city_id ASC NULLS LAST) AS rn FROM g)
SELECT report_type, report_date, CAST(rn AS INTEGER) AS rank, city_id, CAST(s AS DOUBLE) AS total_sales
FROM r WHERE rn <= 10"""


def _store_days(rows: str) -> str:
    return "WITH " + rows + r""",
g AS (SELECT report_type, report_date, product_id,
             count(DISTINCT CASE WHEN store_id IS NOT NULL THEN store_id::VARCHAR || '|' || day::VARCHAR END)
               AS product_days
      FROM prow WHERE sale_amount > 0 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY report_type, report_date
                                  ORDER BY product_days DESC, product_id ASC NULLS LAST) AS rn FROM g)
SELECT report_type, report_date, CAST(rn AS INTEGER) AS rank, product_id, CAST(product_days AS BIGINT) AS product_days
FROM r WHERE rn <= 10"""


TOP_SELLERS_WEEKLY = _top_products(_WEEKLY_ROWS)
TOP_SELLERS_MONTHLY = _top_products(_MONTHLY_ROWS)
HOLIDAY_SALES_WEEKLY = _band_avg(_WEEKLY_ROWS, "day_type", _DAY_TYPE)
HOLIDAY_SALES_MONTHLY = _band_avg(_MONTHLY_ROWS, "day_type", _DAY_TYPE)
WEATHER_IMPACT_WEEKLY = _band_avg(_WEEKLY_ROWS, "weather, temp_range", _WEATHER)
WEATHER_IMPACT_MONTHLY = _band_avg(_MONTHLY_ROWS, "weather, temp_range", _WEATHER)
DISCOUNT_IMPACT_WEEKLY = _band_avg(_WEEKLY_ROWS, "discount_level", _DISCOUNT)
DISCOUNT_IMPACT_MONTHLY = _band_avg(_MONTHLY_ROWS, "discount_level", _DISCOUNT)
WEEKLY_TREND_WEEKLY = _trend(_WEEKLY_ROWS)
WEEKLY_TREND_MONTHLY = _trend(_MONTHLY_ROWS)
SALES_BY_CITY_WEEKLY = _top_cities(_WEEKLY_ROWS)
SALES_BY_CITY_MONTHLY = _top_cities(_MONTHLY_ROWS)
STORE_DAY_REACH_WEEKLY = _store_days(_WEEKLY_ROWS)
STORE_DAY_REACH_MONTHLY = _store_days(_MONTHLY_ROWS)

SALES_DATE_RANGE = "WITH " + _VALID + "\nSELECT lo, hi, CAST(n AS BIGINT) AS valid_rows FROM bounds"

VALID_SALES_DAYS = r"""
SELECT dt, CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END AS day,
       CAST(count(*) AS BIGINT) AS rows
FROM cleaned_sales GROUP BY dt"""


def _calendar(rows: str, mode: str) -> str:
    if mode == "weekly":
        cal = r"""cal AS (
  SELECT 'weekly' AS report_type, CAST(s AS DATE) AS period_start,
         least(CAST(s + INTERVAL 6 DAY AS DATE), hi) AS period_end
  FROM bounds, unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 7 DAY)) AS t(s)
)"""
        label = "strftime(period_end, '%Y-%m-%d')"
    else:
        cal = r"""cal AS (
  SELECT 'monthly' AS report_type, CAST(s AS DATE) AS period_start,
         least(CAST(last_day(s) AS DATE), hi) AS period_end
  FROM bounds, unnest(generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                      INTERVAL 1 MONTH)) AS t(s)
)"""
        label = "strftime(period_start, '%Y-%m')"
    return "WITH " + rows + ",\n" + cal + f""",
counts AS (SELECT report_type, report_date, count(*) AS n FROM prow GROUP BY ALL)
SELECT c.report_type, {label} AS report_date, c.period_start, c.period_end,
       CAST(date_diff('day', c.period_start, c.period_end) + 1 AS INTEGER) AS days,
       CAST(coalesce(n, 0) AS BIGINT) AS valid_rows
FROM cal c LEFT JOIN counts k ON k.report_type = c.report_type AND k.report_date = {label}"""


WEEKLY_PERIODS = _calendar(_WEEKLY_ROWS, "weekly")
MONTHLY_PERIODS = _calendar(_MONTHLY_ROWS, "monthly")

SKIPPED_PERIODS = (
    "SELECT report_type, report_date, period_start, period_end FROM (" + WEEKLY_PERIODS + ") WHERE valid_rows = 0\n"
    "UNION ALL\n"
    "SELECT report_type, report_date, period_start, period_end FROM (" + MONTHLY_PERIODS + ") WHERE valid_rows = 0"
)

LATE_ROWS_BY_PERIOD = "WITH " + _WEEKLY_ROWS + r"""
SELECT report_type, report_date, CAST(count(*) AS BIGINT) AS late_rows, max(cleaned_at) AS last_cleaned_at
FROM prow WHERE CAST(cleaned_at AS DATE) > period_end GROUP BY report_type, report_date"""

_BOTH_MODES = _VALID + r""",
started AS (
  SELECT v.*, b.lo, b.hi, unnest(['weekly', 'monthly']) AS report_type FROM valid v CROSS JOIN bounds b
),
numbered AS (
  SELECT *, CASE report_type WHEN 'weekly' THEN date_diff('day', lo, day) // 7
                 ELSE date_diff('month', lo, day) END AS no
  FROM started
)"""

# Periods are numbered from the first one, so the period before is one number less, empty or not.
PERIOD_COMPARISON = "WITH " + _BOTH_MODES + r""",
calendar AS (
  SELECT report_type, no,
         CASE report_type WHEN 'weekly' THEN CAST(lo + CAST(7 * no AS INTEGER) AS DATE)
              ELSE greatest(lo, CAST(date_trunc('month', lo) + to_months(CAST(no AS INTEGER)) AS DATE)) END AS a,
         CASE report_type WHEN 'weekly' THEN least(hi, CAST(lo + CAST(7 * no + 6 AS INTEGER) AS DATE))
              ELSE least(hi, CAST(last_day(date_trunc('month', lo) + to_months(CAST(no AS INTEGER))) AS DATE)) END AS z
  FROM (SELECT 'weekly' AS report_type, unnest(range(date_diff('day', lo, hi) // 7 + 1)) AS no, lo, hi FROM bounds
        UNION ALL SELECT 'monthly', unnest(range(date_diff('month', lo, hi) + 1)), lo, hi FROM bounds)
),
totals AS (
  SELECT report_type, no, CAST(sum(sale_amount::DECIMAL(38,2)) AS DOUBLE) AS s, count(*) AS n FROM numbered GROUP BY ALL
),
p AS (
  SELECT c.report_type, no, n, CASE c.report_type WHEN 'weekly' THEN strftime(z, '%Y-%m-%d') ELSE strftime(a, '%Y-%m') END AS d,
         CAST(date_diff('day', a, z) + 1 AS INTEGER) AS days, s, s / (date_diff('day', a, z) + 1) AS r
  FROM calendar c LEFT JOIN totals t USING (report_type, no)
)
SELECT p.report_type, p.d, p.days, p.s, p.r, q.d, q.s, q.r, 100 * (p.r - q.r) / nullif(abs(q.r), 0)
FROM p LEFT JOIN p q ON q.report_type = p.report_type AND q.no = p.no - 1
WHERE p.n > 0"""


def _newest(rows: str) -> str:
    return "WITH " + rows + " SELECT report_type, report_date, max(cleaned_at) AS newest FROM prow GROUP BY ALL"


REPORT_RERUN_PLAN = f"WITH n AS (({_newest(_WEEKLY_ROWS)}) UNION ALL ({_newest(_MONTHLY_ROWS)}))," + r"""
e AS (
  SELECT *, unnest(['export', 'insight', 'document']) AS name,
         unnest(['actual-sales/' || report_type || '/actual_' || report_date || '.csv',
                 'llm-insights/' || report_type || '/report_' || report_date || '.json',
                 'pdf-reports/' || report_type || '/Sales_' || upper(report_type[1]) || report_type[2:] || '_' || report_date || '.pdf']) AS k
  FROM n
),
j AS (SELECT e.*, l.last_modified AS written FROM e LEFT JOIN bucket_listing l ON l.object_key = e.k),
g AS (
  SELECT report_type, report_date,
         coalesce(list(name ORDER BY list_position(['export', 'insight', 'document'], name)) FILTER (WHERE written IS NULL), []) AS missing,
         coalesce(list(name ORDER BY list_position(['export', 'insight', 'document'], name)) FILTER (WHERE written < newest), []) AS outdated,
         any_value(newest) AS newest
  FROM j GROUP BY ALL
)
SELECT report_type, report_date, missing, outdated, newest FROM g
WHERE len(missing) > 0 OR len(outdated) > 0"""

CO_PURCHASE_PAIRS = """
WITH valid AS (
    SELECT try_cast(dt AS DATE) AS day, store_id, product_id, sale_amount FROM cleaned_sales
    WHERE regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(dt AS DATE) IS NOT NULL
), bounds AS (SELECT min(day) AS lo, max(day) AS hi FROM valid
), items AS (
    SELECT DISTINCT day, store_id, product_id FROM valid
    WHERE sale_amount > 0 AND store_id IS NOT NULL AND product_id IS NOT NULL
), placed AS (
    SELECT 'weekly' AS report_type, strftime(least(lo + CAST(7 * ((day - lo) // 7) + 6 AS INTEGER), hi), '%Y-%m-%d') AS report_date, items.*
    FROM items, bounds
    UNION ALL SELECT 'monthly', strftime(day, '%Y-%m'), items.* FROM items
), product_days AS (
    SELECT report_type, report_date, product_id, count(*) AS days FROM placed GROUP BY ALL
), baskets AS (
    SELECT report_type, report_date, count(DISTINCT (store_id, day)) AS n FROM placed GROUP BY ALL
), pairs AS (
    SELECT a.report_type, a.report_date, a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_days
    FROM placed a JOIN placed b USING (report_type, report_date, store_id, day) WHERE a.product_id < b.product_id GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY report_type, report_date ORDER BY shared_days DESC, product_a, product_b) AS rank FROM pairs
)
SELECT report_type, report_date, CAST(rank AS INTEGER) AS rank, product_a, product_b, shared_days, a.days AS days_a, b.days AS days_b,
       shared_days * n / (a.days * b.days) AS lift
FROM ranked JOIN baskets USING (report_type, report_date)
JOIN product_days a USING (report_type, report_date) JOIN product_days b USING (report_type, report_date)
WHERE rank <= 10 AND a.product_id = product_a AND b.product_id = product_b
"""
