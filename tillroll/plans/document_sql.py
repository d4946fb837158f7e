"""Reference SQL (DuckDB dialect) for bucket, catalog, insight and upload-bookkeeping jobs."""

from tillroll.plans import report_sql as _r

REPORT_CATALOG = r"""
WITH d AS (
  SELECT object_key, CASE WHEN contains(object_key, 'weekly') THEN 'Weekly' ELSE 'Monthly' END AS report_type,
         replace(string_split(object_key, '_')[-1], '.pdf', '') AS report_date, last_modified,
         CASE WHEN starts_with(object_key, 'pdf-reports/weekly/') THEN 0 ELSE 1 END AS g
  FROM bucket_listing
  WHERE (starts_with(object_key, 'pdf-reports/weekly/') OR starts_with(object_key, 'pdf-reports/monthly/'))
    AND ends_with(object_key, '.pdf'))
SELECT CAST(row_number() OVER (ORDER BY g, object_key COLLATE "C") AS INTEGER) AS position,
       object_key, report_type, report_date, last_modified
FROM d"""

SEND_REPORT_DIGEST = r"""
WITH c AS (""" + REPORT_CATALOG + r""")
SELECT 'Sales Report Digest' AS subject,
       'Hi,' || chr(10) || chr(10) || 'Here are the latest reports:' || chr(10) || chr(10)
       || string_agg('📄 ' || report_type || ' Report – ' || report_date || ':' || chr(10)
                     || 'https://reports.example.invalid/' || object_key || chr(10) || chr(10), '' ORDER BY position)
       || 'Best,' || chr(10) || 'Report Bot' AS body,
       CAST(count(*) AS BIGINT) AS report_count
FROM c HAVING count(*) > 0"""

LATEST_UPLOAD_PER_FILE = r"""
SELECT source_file, arg_max(upload_id, (received_at, upload_id)) AS kept_upload_id,
       CAST(count(DISTINCT upload_id) AS BIGINT) AS uploads,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM raw_upload_lines GROUP BY source_file"""

REPLACE_RECLEANED_FILES = r"""
SELECT s.* FROM cleaned_sales s
JOIN (SELECT source_file, max(cleaned_at) AS m FROM cleaned_sales GROUP BY source_file) l
  ON s.source_file = l.source_file AND s.cleaned_at = l.m"""

UPLOAD_HEADER_VARIANTS = r"""
WITH h AS (
  SELECT upload_id, line FROM raw_upload_lines WHERE line_no = 0),
n AS (
  SELECT upload_id, string_agg(CASE WHEN nm = 'dt' THEN 'date' ELSE nm END, ',' ORDER BY pos) AS header
  FROM (SELECT upload_id, generate_subscripts(string_split(line, ','), 1) AS pos,
               replace(lower(trim(unnest(string_split(line, ',')))), ' ', '_') AS nm FROM h)
  GROUP BY upload_id)
SELECT header, CAST(count(DISTINCT upload_id) AS BIGINT) AS uploads FROM n GROUP BY header"""

DEDUPE_STORAGE_EVENTS = r"""
SELECT DISTINCT event_id, event_time, event_name, bucket, object_key, object_size, sequencer FROM storage_events"""

REGISTER_CLEANED_PARTITIONS = r"""
WITH e AS (SELECT DISTINCT * FROM storage_events WHERE starts_with(event_name, 'ObjectCreated:')),
k AS (SELECT event_time, url_decode(replace(object_key, '+', ' ')) AS key FROM e),
d AS (SELECT event_time, key, regexp_extract(key, '(^|/)dt=([^/]*)(/|$)', 2) AS seg FROM k
      WHERE starts_with(key, 'retail-cleaned-data/'))
SELECT CAST(try_strptime(seg, '%Y-%m-%d') AS DATE) AS dt, min(event_time) AS first_seen,
       CAST(count(DISTINCT key) AS BIGINT) AS files
FROM d WHERE regexp_full_match(seg, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(seg, '%Y-%m-%d') IS NOT NULL
GROUP BY 1"""

READ_INSIGHT_FILES = r"""
SELECT object_key, json_extract_string(body, '$.report_type') AS report_type,
       json_extract_string(body, '$.report_date') AS report_date,
       json_extract_string(body, '$.generated_on') AS generated_on,
       coalesce(json_extract_string(body, '$.llm_summary'), '') AS llm_summary
FROM insight_files
WHERE ends_with(object_key, '.json') AND json_valid(body) AND json_type(body) = 'OBJECT'"""

INSIGHT_REPORT_IDENTITY = r"""
WITH k AS (
  SELECT DISTINCT url_decode(replace(object_key, '+', ' ')) AS object_key
  FROM (SELECT DISTINCT * FROM storage_events) WHERE starts_with(event_name, 'ObjectCreated:')),
i AS (
  SELECT object_key, split_part(object_key, '/', 2) AS report_type,
         replace(replace(split_part(object_key, '/', 3), 'report_', ''), '.json', '') AS report_date
  FROM k WHERE starts_with(object_key, 'llm-insights/') AND ends_with(object_key, '.json'))
SELECT object_key, report_type, report_date,
       upper(left(report_type, 1)) || lower(substr(report_type, 2)) || ' Report · ' || report_date AS title,
       'pdf-reports/' || report_type || '/Sales_' || upper(left(report_type, 1)) || lower(substr(report_type, 2))
         || '_' || report_date || '.pdf' AS output_key
FROM i"""

SUPERSEDED_WEEKLY_LABELS = "WITH cal AS (" + _r.WEEKLY_PERIODS + r"""),
o AS (
  SELECT object_key, coalesce(
           nullif(regexp_extract(object_key, '^actual-sales/weekly/actual_([^/]*)\.csv$', 1), ''),
           nullif(regexp_extract(object_key, '^llm-insights/weekly/report_([^/]*)\.json$', 1), ''),
           nullif(regexp_extract(object_key, '^pdf-reports/weekly/Sales_Weekly_([^/]*)\.pdf$', 1), '')) AS label
  FROM bucket_listing),
d AS (
  SELECT object_key, label, CAST(try_strptime(label, '%Y-%m-%d') AS DATE) AS day FROM o
  WHERE regexp_full_match(label, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(label, '%Y-%m-%d') IS NOT NULL)
SELECT d.object_key, d.label, c.report_date AS current_label
FROM d LEFT JOIN cal c ON d.day BETWEEN c.period_start AND c.period_end
WHERE c.report_date IS NULL OR c.report_date <> d.label"""

REPAIR_SALES_TABLE = """
SELECT source_file, cleaned_at, strftime(date, '%Y-%m-%d') AS dt, date, product_id, store_id, city_id, city,
       sale_amount, quantity, discount, holiday_flag, precpt, avg_temperature
FROM cleaned_sales
QUALIFY cleaned_at = max(cleaned_at) OVER (PARTITION BY source_file)
"""
