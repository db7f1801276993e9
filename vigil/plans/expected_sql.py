"""Expected results of many jobs, stated as DuckDB SQL.

Each constant is a complete query over the project tables registered as views
under their own names (``raw_reports``, ``name_rules``, ...). The tests run
them next to the Spark jobs and compare results. They restate the rules in
plain SQL (first matching rule by a join and ``min``, latest version by
``row_number``) so that a slip in the Spark expressions shows up as a
difference.
"""

# Staging: JSON objects only, first device and patient, rule-based names.
_STAGING = r"""
objs AS (
  SELECT raw_data, loaded_at, source_file, row_number() OVER () AS rid
  FROM raw_reports
  WHERE json_valid(raw_data) AND json_type(raw_data) = 'OBJECT'
),
flat AS (
  SELECT rid, raw_data, loaded_at, source_file,
    json_extract_string(raw_data, '$.mdr_report_key') AS mdr_report_key,
    json_extract_string(raw_data, '$.date_received') AS date_text,
    json_extract_string(raw_data, '$.event_type') AS event_type,
    json_extract_string(raw_data, '$.health_professional') AS health_professional,
    json_extract_string(raw_data, '$.device[0].brand_name') AS brand_raw,
    json_extract_string(raw_data, '$.device[0].manufacturer_d_name') AS maker_raw,
    json_extract_string(raw_data, '$.device[0].device_operator') AS device_operator,
    json_extract_string(raw_data, '$.device[0].device_report_product_code') AS product_code,
    json_extract_string(raw_data, '$.device[0].generic_name') AS generic_name,
    json_extract_string(raw_data, '$.device[0].openfda.device_class') AS device_class,
    json_extract_string(raw_data, '$.device[0].openfda.device_name') AS device_name,
    CASE WHEN json_type(raw_data, '$.patient[0].patient_problems') = 'ARRAY'
         THEN array_to_string(CAST(json_extract(raw_data, '$.patient[0].patient_problems') AS VARCHAR[]), ', ')
    END AS patient_problems,
    CASE WHEN json_type(raw_data, '$.product_problems') = 'ARRAY'
         THEN array_to_string(CAST(json_extract(raw_data, '$.product_problems') AS VARCHAR[]), ', ')
    END AS product_problems
  FROM objs
),
brand_hit AS (
  SELECT f.rid, min(r.rule_order::BIGINT * 1000000000 + r.rule_id) AS pick
  FROM flat f JOIN name_rules r
    ON r.field = 'brand'
   AND ((r.match_kind = 'like' AND f.brand_raw ILIKE r.pattern)
        OR (r.match_kind = 'exact' AND f.brand_raw = r.pattern))
  GROUP BY f.rid
),
maker_hit AS (
  SELECT f.rid, min(r.rule_order::BIGINT * 1000000000 + r.rule_id) AS pick
  FROM flat f JOIN name_rules r
    ON r.field = 'manufacturer'
   AND ((r.match_kind = 'like' AND f.maker_raw ILIKE r.pattern)
        OR (r.match_kind = 'exact' AND f.maker_raw = r.pattern))
  GROUP BY f.rid
),
stg_raw AS (
  SELECT f.raw_data, f.source_file,
    f.mdr_report_key,
    CASE WHEN regexp_full_match(f.date_text, '[0-9]{8}')
         THEN CAST(try_strptime(f.date_text, '%Y%m%d') AS DATE) END AS date_received,
    CASE WHEN f.brand_raw IS NULL OR trim(f.brand_raw, ' ') = '' THEN 'Unknown'
         WHEN bh.pick IS NOT NULL THEN br.canonical
         ELSE array_to_string(list_transform(
                regexp_extract_all(trim(f.brand_raw, ' '), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
                lambda x: CASE WHEN regexp_matches(x, '^[\p{L}\p{N}]')
                          THEN upper(substring(x, 1, 1)) || lower(substring(x, 2)) ELSE x END), '')
    END AS brand_name,
    CASE WHEN bh.pick IS NOT NULL AND NOT (f.brand_raw IS NULL OR trim(f.brand_raw, ' ') = '')
         THEN br.rule_id END AS brand_rule_id,
    f.brand_raw,
    coalesce(f.device_operator, 'Unknown') AS device_operator,
    coalesce(f.product_code, 'Unknown') AS product_code,
    coalesce(f.generic_name, 'Unknown') AS generic_name,
    coalesce(f.device_class, 'Unknown') AS device_class,
    coalesce(f.device_name, 'Unknown') AS device_name,
    CASE WHEN f.maker_raw IS NULL THEN NULL
         WHEN mh.pick IS NOT NULL THEN mr.canonical
         ELSE trim(f.maker_raw, ' ') END AS manufacturer_name,
    f.maker_raw,
    f.event_type, f.health_professional, f.patient_problems, f.product_problems, f.loaded_at
  FROM flat f
  LEFT JOIN brand_hit bh ON bh.rid = f.rid
  LEFT JOIN name_rules br ON br.field = 'brand' AND br.rule_order::BIGINT * 1000000000 + br.rule_id = bh.pick
  LEFT JOIN maker_hit mh ON mh.rid = f.rid
  LEFT JOIN name_rules mr ON mr.field = 'manufacturer' AND mr.rule_order::BIGINT * 1000000000 + mr.rule_id = mh.pick
),
stg AS (
  SELECT mdr_report_key, date_received, brand_name, device_operator, product_code, generic_name,
         device_class, device_name, manufacturer_name, event_type, health_professional,
         patient_problems, product_problems, loaded_at
  FROM stg_raw
)"""

# The fact with the attributes its keys are made of (latest row per key).
_FACT = _STAGING + r""",
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY mdr_report_key ORDER BY loaded_at DESC, raw_data DESC) AS rn
    FROM stg_raw WHERE mdr_report_key IS NOT NULL) WHERE rn = 1
),
star AS (
  SELECT mdr_report_key AS event_key,
    CASE WHEN date_received BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
         THEN CAST(year(date_received) * 10000 + month(date_received) * 100 + day(date_received) AS INTEGER)
    END AS date_key,
    md5(coalesce(manufacturer_name, 'Unknown') || '-' || brand_name || '-' || product_code) AS device_key,
    md5(coalesce(manufacturer_name, 'Unknown')) AS manufacturer_key,
    md5(coalesce(event_type, 'Unknown')) AS event_type_key,
    patient_problems, product_problems, loaded_at,
    date_received, coalesce(manufacturer_name, 'Unknown') AS manufacturer_name, brand_name, product_code,
    coalesce(event_type, 'Unknown') AS event_type,
    CASE WHEN lower(coalesce(event_type, 'Unknown')) LIKE '%death%' THEN 1
         WHEN lower(coalesce(event_type, 'Unknown')) LIKE '%injury%' THEN 2
         WHEN lower(coalesce(event_type, 'Unknown')) LIKE '%malfunction%' THEN 3 ELSE 4 END AS severity_rank
  FROM latest
),
fct AS (
  SELECT event_key, date_key, device_key, manufacturer_key, event_type_key,
         patient_problems, product_problems, loaded_at
  FROM star
)"""

# Problem terms, their categories and the primary category per report.
_MARTS = _FACT + r""",
lists AS (
  SELECT CASE event_type WHEN 'Death' THEN 'death' WHEN 'Injury' THEN 'injury' END AS cohort,
         event_key, 'patient' AS kind, patient_problems AS list FROM star
  UNION ALL
  SELECT CASE event_type WHEN 'Death' THEN 'death' WHEN 'Injury' THEN 'injury' END AS cohort,
         event_key, 'product' AS kind, product_problems AS list FROM star
),
terms AS (
  SELECT cohort, kind, event_key, CAST(t.i AS INTEGER) AS term_index, trim(t.piece, ' ') AS problem_term
  FROM lists, LATERAL (SELECT unnest(string_split(list, ',')) AS piece,
                              generate_subscripts(string_split(list, ','), 1) AS i) t
  WHERE cohort IS NOT NULL AND list IS NOT NULL
),
term_hit AS (
  SELECT t.cohort, t.kind, t.event_key, t.term_index, min(r.rule_order::BIGINT * 1000000000 + r.rule_id) AS pick
  FROM terms t JOIN problem_rules r
    ON r.rule_set = t.cohort || '_' || t.kind
   AND ((r.exact AND t.problem_term = r.term) OR (NOT r.exact AND contains(t.problem_term, r.term)))
  GROUP BY ALL
),
categorized AS (
  SELECT t.*, coalesce(r.category, d.category) AS problem_category, r.rule_id
  FROM terms t
  LEFT JOIN term_hit h USING (cohort, kind, event_key, term_index)
  LEFT JOIN problem_rules r ON r.rule_set = t.cohort || '_' || t.kind
        AND r.rule_order::BIGINT * 1000000000 + r.rule_id = h.pick
  LEFT JOIN (SELECT DISTINCT rule_set, category FROM problem_priorities WHERE is_default) d
        ON d.rule_set = t.cohort || '_' || t.kind
),
ranked AS (
  SELECT c.*, coalesce(p.priority, 10) AS priority
  FROM categorized c
  LEFT JOIN (SELECT DISTINCT rule_set, category, priority FROM problem_priorities) p
    ON p.rule_set = c.cohort || '_' || c.kind AND p.category = c.problem_category
),
primary_cat AS (
  SELECT cohort, kind, event_key,
         min_by(problem_category, (priority, problem_category)) AS problem_category
  FROM ranked GROUP BY cohort, kind, event_key
)"""

STAGED_REPORTS_SQL = "WITH " + _STAGING + "\nSELECT * FROM stg"

DEVICE_DIMENSION_SQL = "WITH " + _STAGING + r"""
SELECT md5(m || '-' || brand_name || '-' || product_code) AS device_key, m AS manufacturer_name,
       brand_name, product_code, max(device_name) AS device_name, max(generic_name) AS generic_name,
       max(device_class) AS device_class
FROM (SELECT *, coalesce(manufacturer_name, 'Unknown') AS m FROM stg)
GROUP BY m, brand_name, product_code"""

MANUFACTURER_DIMENSION_SQL = "WITH " + _STAGING + r"""
SELECT DISTINCT md5(coalesce(manufacturer_name, 'Unknown')) AS manufacturer_key,
       coalesce(manufacturer_name, 'Unknown') AS manufacturer_name
FROM stg"""

EVENT_TYPE_DIMENSION_SQL = "WITH " + _STAGING + r"""
SELECT DISTINCT md5(e) AS event_type_key, e AS event_type,
       CAST(CASE WHEN lower(e) LIKE '%death%' THEN 1 WHEN lower(e) LIKE '%injury%' THEN 2
            WHEN lower(e) LIKE '%malfunction%' THEN 3 ELSE 4 END AS INTEGER) AS severity_rank
FROM (SELECT coalesce(event_type, 'Unknown') AS e FROM stg)"""

FACT_SQL = "WITH " + _FACT + "\nSELECT * FROM fct"

PROBLEM_TERMS_SQL = "WITH " + _MARTS + "\nSELECT * FROM terms"

PROBLEM_TERM_CATEGORIES_SQL = "WITH " + _MARTS + r"""
SELECT cohort, kind, event_key, term_index, problem_term, problem_category FROM categorized"""

PRIMARY_PROBLEM_CATEGORY_SQL = "WITH " + _MARTS + "\nSELECT * FROM primary_cat"

UNMATCHED_PROBLEM_TERMS_SQL = "WITH " + _MARTS + r"""
SELECT cohort, kind, problem_term, count(*) AS n_terms, count(DISTINCT event_key) AS n_events
FROM categorized WHERE rule_id IS NULL GROUP BY ALL"""

OVERVIEW_KPIS_SQL = "WITH " + _FACT + r"""
SELECT count(*) AS n_events,
  count(DISTINCT CASE WHEN manufacturer_name <> 'Unknown' THEN manufacturer_name END) AS n_manufacturers,
  count(DISTINCT CASE WHEN brand_name <> 'Unknown' THEN brand_name END) AS n_brands,
  count(DISTINCT device_key) AS n_devices,
  CAST(sum(CASE WHEN severity_rank = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_deaths,
  CAST(sum(CASE WHEN severity_rank = 2 THEN 1 ELSE 0 END) AS BIGINT) AS n_injuries,
  CAST(sum(CASE WHEN severity_rank = 3 THEN 1 ELSE 0 END) AS BIGINT) AS n_malfunctions,
  min(date_received) AS first_date, max(date_received) AS last_date
FROM star"""

EVENT_TREND_SQL = "WITH " + _FACT + r""",
dated AS (SELECT date_received AS d FROM star WHERE date_key IS NOT NULL)
SELECT 'week' AS grain, CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE) AS period_start, count(*) AS n_events FROM dated GROUP BY 1, 2
UNION ALL SELECT 'month', CAST(date_trunc('month', d) AS DATE), count(*) FROM dated GROUP BY 1, 2
UNION ALL SELECT 'quarter', CAST(date_trunc('quarter', d) AS DATE), count(*) FROM dated GROUP BY 1, 2
UNION ALL SELECT 'year', CAST(date_trunc('year', d) AS DATE), count(*) FROM dated GROUP BY 1, 2"""

_WEEKLY = _FACT + r""",
dated AS (SELECT *, CAST(date_received - CAST(dayofweek(date_received) AS INTEGER) AS DATE) AS wk
          FROM star WHERE date_key IS NOT NULL),
series AS (
  SELECT CAST(w AS DATE) AS week_start,
         CAST(row_number() OVER (ORDER BY w) AS INTEGER) AS week_index
  FROM (SELECT unnest(generate_series(min(wk), max(wk), INTERVAL 7 DAY)) AS w FROM dated)
)"""

EVENT_TREND_GAP_FILLED_SQL = "WITH " + _WEEKLY + r"""
SELECT c.product_code, s.week_start, s.week_index,
       CAST(coalesce((SELECT count(*) FROM dated x WHERE x.product_code = c.product_code AND x.wk = s.week_start), 0) AS BIGINT) AS n_events
FROM (SELECT DISTINCT product_code FROM dated) c, series s"""

SEVERITY_BREAKDOWN_SQL = "WITH " + _FACT + r"""
SELECT event_type, severity_rank, count(*) AS n_events,
       count(*) / sum(count(*)) OVER () AS share
FROM star GROUP BY event_type, severity_rank"""

_BY_SEVERITY = r"""count(*) AS n_events,
  CAST(sum(CASE WHEN severity_rank = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_death,
  CAST(sum(CASE WHEN severity_rank = 2 THEN 1 ELSE 0 END) AS BIGINT) AS n_injury,
  CAST(sum(CASE WHEN severity_rank = 3 THEN 1 ELSE 0 END) AS BIGINT) AS n_malfunction,
  CAST(sum(CASE WHEN severity_rank = 4 THEN 1 ELSE 0 END) AS BIGINT) AS n_other"""

MANUFACTURER_COMPARISON_SQL = "WITH " + _FACT + "\nSELECT manufacturer_name, " + _BY_SEVERITY + \
    "\nFROM star GROUP BY manufacturer_name"

BRAND_DISTRIBUTION_SQL = "WITH " + _FACT + r"""
SELECT cohort, brand_name, count(*) AS n_events,
       count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS share
FROM (SELECT CASE event_type WHEN 'Death' THEN 'death' WHEN 'Injury' THEN 'injury' END AS cohort, brand_name FROM star)
WHERE cohort IS NOT NULL GROUP BY cohort, brand_name"""

BRAND_SEVERITY_PROFILE_SQL = "WITH " + _FACT + r"""
SELECT brand_name, severity_rank, count(*) AS n_events,
       count(*) / sum(count(*)) OVER (PARTITION BY brand_name) AS brand_share
FROM star GROUP BY brand_name, severity_rank"""

_TOP_TERMS = r"""
SELECT cohort, CAST(rank AS INTEGER) AS rank, problem_term, n_events FROM (
  SELECT cohort, problem_term, n_events,
         row_number() OVER (PARTITION BY cohort ORDER BY n_events DESC, problem_term ASC) AS rank
  FROM (SELECT cohort, problem_term, count(DISTINCT event_key) AS n_events FROM terms
        WHERE kind = '{kind}' AND problem_term <> '' GROUP BY cohort, problem_term))
WHERE rank <= 10"""

TOP_PRODUCT_PROBLEMS_SQL = "WITH " + _MARTS + _TOP_TERMS.format(kind="product")
TOP_PATIENT_PROBLEMS_SQL = "WITH " + _MARTS + _TOP_TERMS.format(kind="patient")

FAILURE_MODES_SQL = "WITH " + _MARTS + r"""
SELECT p.cohort, s.manufacturer_name, p.problem_category, count(*) AS n_events
FROM primary_cat p JOIN star s USING (event_key)
WHERE p.kind = 'product' GROUP BY ALL"""

PATIENT_OUTCOMES_SQL = "WITH " + _MARTS + r"""
SELECT cohort, problem_category, count(*) AS n_events,
       count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS share
FROM primary_cat WHERE kind = 'patient' GROUP BY cohort, problem_category"""

FAILURE_OUTCOME_CROSSTAB_SQL = "WITH " + _MARTS + r"""
SELECT a.cohort, a.problem_category AS product_category, b.problem_category AS patient_category,
       count(*) AS n_events, count(*) / sum(count(*)) OVER (PARTITION BY a.cohort) AS share
FROM primary_cat a JOIN primary_cat b
  ON a.cohort = b.cohort AND a.event_key = b.event_key AND a.kind = 'product' AND b.kind = 'patient'
GROUP BY a.cohort, a.problem_category, b.problem_category"""

DRILLDOWN_SQL = "WITH " + _FACT + r""",
dev AS (
  SELECT md5(m || '-' || brand_name || '-' || product_code) AS device_key,
         max(generic_name) AS generic_name, max(device_class) AS device_class
  FROM (SELECT *, coalesce(manufacturer_name, 'Unknown') AS m FROM stg)
  GROUP BY m, brand_name, product_code
)
SELECT manufacturer_name, """ + _BY_SEVERITY + r"""
FROM star WHERE device_key IN (SELECT device_key FROM dev
  WHERE device_class = '3' AND generic_name = 'VALVE, HEART, REPLACEMENT, TISSUE')
GROUP BY manufacturer_name"""

MANUFACTURER_BRAND_LIST_SQL = "WITH " + _STAGING + r""",
pairs AS (SELECT DISTINCT coalesce(manufacturer_name, 'Unknown') AS manufacturer_name, brand_name FROM stg)
SELECT manufacturer_name, count(*) AS n_brands,
       array_to_string(list_slice(list_sort(list(brand_name)), 1, 5), '; ') AS brands
FROM pairs GROUP BY manufacturer_name"""

MANUFACTURER_FLAGS_SQL = "WITH " + _STAGING + r"""
SELECT coalesce(manufacturer_name, 'Unknown') AS manufacturer_name, count(*) AS n_rows,
  bool_or(lower(coalesce(event_type, 'Unknown')) LIKE '%death%') AS any_death,
  bool_or(brand_name = 'Unknown') AS any_unknown_brand,
  bool_or(device_operator = 'LAY USER/PATIENT') AS any_lay_user
FROM stg GROUP BY 1"""

MANUFACTURER_SEVERITY_TREND_SQL = "WITH " + _FACT + r"""
SELECT manufacturer_name, CAST(date_trunc('month', date_received) AS DATE) AS month, count(*) AS n_events,
  CAST(sum(CASE WHEN severity_rank = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_deaths,
  sum(CASE WHEN severity_rank = 1 THEN 1 ELSE 0 END) / count(*) AS death_share
FROM star WHERE date_key IS NOT NULL GROUP BY 1, 2"""

WEEKLY_SIGNAL_SPIKES_SQL = "WITH " + _WEEKLY + r""",
filled AS (
  SELECT m.manufacturer_name, s.week_start, s.week_index,
         (SELECT count(*) FROM dated x WHERE x.manufacturer_name = m.manufacturer_name AND x.wk = s.week_start) AS n_events
  FROM (SELECT DISTINCT manufacturer_name FROM dated) m, series s
),
based AS (
  SELECT *, avg(n_events) OVER (PARTITION BY manufacturer_name ORDER BY week_index
                                ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS baseline
  FROM filled
)
SELECT manufacturer_name, week_start, CAST(n_events AS BIGINT) AS n_events, CAST(baseline AS DOUBLE) AS baseline
FROM based WHERE week_index > 8 AND n_events >= 10 AND n_events > 3 * baseline"""

REPORT_PROBLEM_ARRAYS_SQL = "WITH " + _FACT + r""",
arr AS (
  SELECT event_key,
    CASE WHEN patient_problems IS NOT NULL THEN list_transform(string_split(patient_problems, ','), lambda t: trim(t, ' ')) END AS patient_terms,
    CASE WHEN product_problems IS NOT NULL THEN list_transform(string_split(product_problems, ','), lambda t: trim(t, ' ')) END AS product_terms
  FROM fct
)
SELECT event_key, patient_terms, product_terms,
  CASE WHEN patient_terms IS NULL AND product_terms IS NULL THEN NULL
       ELSE list_concat(coalesce(patient_terms, []), coalesce(product_terms, [])) END AS all_terms,
  CAST(CASE WHEN patient_terms IS NULL AND product_terms IS NULL THEN 0
       ELSE len(list_concat(coalesce(patient_terms, []), coalesce(product_terms, []))) END AS INTEGER) AS n_terms
FROM arr"""

DEVICE_KEY_COLLISIONS_SQL = "WITH " + _STAGING + r""",
dev AS (
  SELECT md5(m || '-' || brand_name || '-' || product_code) AS device_key, m AS manufacturer_name, brand_name, product_code
  FROM (SELECT DISTINCT coalesce(manufacturer_name, 'Unknown') AS m, brand_name, product_code FROM stg)
)
SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY device_key) AS n_sharing FROM dev) WHERE n_sharing > 1"""

# ---- raw-table audits --------------------------------------------------------

_RAW_OBJECTS = r"""
robj AS (
  SELECT raw_data, loaded_at, source_file,
         json_extract_string(raw_data, '$.mdr_report_key') AS k,
         CASE WHEN regexp_full_match(json_extract_string(raw_data, '$.date_received'), '[0-9]{8}')
              THEN CAST(try_strptime(json_extract_string(raw_data, '$.date_received'), '%Y%m%d') AS DATE) END AS d
  FROM raw_reports WHERE json_valid(raw_data) AND json_type(raw_data) = 'OBJECT'
),
parts AS (
  SELECT source_file,
         regexp_extract(source_file, '^(.*)/', 1) AS folder,
         regexp_extract(source_file, '[^/]*$') AS file_name
  FROM (SELECT DISTINCT source_file FROM raw_reports)
),
windows AS (
  SELECT source_file, folder, file_name, split_part(file_name, '_', 1) AS product_code,
         CAST(try_strptime(split_part(file_name, '_', 2), '%Y%m%d') AS DATE) AS window_start,
         CAST(try_strptime(replace(split_part(file_name, '_', 3), '.json', ''), '%Y%m%d') AS DATE) AS window_last
  FROM parts
)"""

SOURCE_FILE_PARTS_SQL = "WITH " + _RAW_OBJECTS + r"""
SELECT w.source_file, w.folder, w.file_name, w.product_code, w.window_start, w.window_last,
       CAST(date_diff('day', w.window_start, w.window_last) + 1 AS INTEGER) AS days,
       (SELECT count(*) FROM raw_reports r WHERE r.source_file = w.source_file) AS n_rows
FROM windows w"""

LATE_REPORT_AUDIT_SQL = "WITH " + _RAW_OBJECTS + r"""
SELECT o.source_file, o.loaded_at, count(*) AS n_rows,
       CAST(sum(CASE WHEN o.d < w.window_start THEN 1 ELSE 0 END) AS BIGINT) AS n_before,
       CAST(sum(CASE WHEN o.d > w.window_last THEN 1 ELSE 0 END) AS BIGINT) AS n_after,
       CAST(sum(CASE WHEN o.d IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_no_date,
       CAST(date_diff('day', any_value(w.window_last), CAST(o.loaded_at AS DATE)) AS INTEGER) AS load_delay_days
FROM robj o JOIN windows w USING (source_file)
GROUP BY o.source_file, o.loaded_at"""

DUPLICATE_REPORTS_SQL = "WITH " + _RAW_OBJECTS + r"""
SELECT k AS mdr_report_key, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
       count(DISTINCT (source_file, loaded_at)) AS n_loads, count(DISTINCT raw_data) AS n_contents,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM robj WHERE k IS NOT NULL GROUP BY k HAVING count(*) >= 2"""

LATEST_REPORT_VERSION_SQL = "WITH " + _RAW_OBJECTS + r"""
SELECT k AS mdr_report_key, raw_data, loaded_at, source_file, n_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY loaded_at DESC, raw_data DESC) AS rn,
         count(*) OVER (PARTITION BY k) AS n_rows
  FROM robj WHERE k IS NOT NULL) WHERE rn = 1"""

RAW_QUARANTINE_SQL = r"""
WITH v AS (SELECT source_file, CASE WHEN json_valid(raw_data) THEN raw_data END AS j FROM raw_reports),
o AS (SELECT source_file, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS obj FROM v),
f AS (SELECT source_file, obj, json_extract_string(obj, '$.mdr_report_key') AS k,
             json_extract_string(obj, '$.date_received') AS dt FROM o),
checked AS (
  SELECT source_file,
    CASE WHEN obj IS NULL THEN 'not_object'
         WHEN k IS NULL OR trim(k, ' ') = '' THEN 'no_key'
         WHEN NOT coalesce(regexp_full_match(dt, '[0-9]{8}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL, false)
              THEN 'bad_date' END AS reason
  FROM f
)
SELECT source_file, reason, count(*) AS n_rows FROM checked WHERE reason IS NOT NULL GROUP BY 1, 2"""

REPORT_SEARCH_SQL = r"""
SELECT json_extract_string(raw_data, '$.mdr_report_key') AS mdr_report_key, d AS date_received, source_file, loaded_at
FROM (SELECT *, CASE WHEN regexp_full_match(json_extract_string(raw_data, '$.date_received'), '[0-9]{8}')
                     THEN CAST(try_strptime(json_extract_string(raw_data, '$.date_received'), '%Y%m%d') AS DATE) END AS d
      FROM raw_reports WHERE json_valid(raw_data) AND json_type(raw_data) = 'OBJECT')
WHERE d BETWEEN DATE '2024-03-03' AND DATE '2024-03-30'
  AND json_type(raw_data, '$.device') = 'ARRAY'
  AND list_contains(list_transform(CAST(json_extract(raw_data, '$.device') AS JSON[]),
                                   lambda x: json_extract_string(x, '$.device_report_product_code')), 'ZAA')"""

EXTRACT_WINDOWS_SQL = r"""
SELECT product_code, CAST(ws AS DATE) AS window_start, CAST(ws + INTERVAL 6 DAY AS DATE) AS window_last,
       folder || '/' || product_code || '_' || strftime(ws, '%Y%m%d') || '_' || strftime(ws + INTERVAL 6 DAY, '%Y%m%d') || '.json' AS file_key
FROM product_codes, (SELECT unnest(generate_series(DATE '2025-09-28', DATE '2025-11-08', INTERVAL 7 DAY)) AS ws)"""

REPORTING_LAG_COLUMNS_SQL = "WITH " + _STAGING + r"""
SELECT mdr_report_key, date_received, CAST(loaded_at AS DATE) AS load_date,
       CAST(date_diff('day', date_received, CAST(loaded_at AS DATE)) AS INTEGER) AS lag_days,
       CAST(date_trunc('month', date_received) AS DATE) AS received_month,
       last_day(date_received) AS received_month_end,
       CAST(date_diff('month', date_received, CAST(loaded_at AS DATE)) AS INTEGER) AS lag_months
FROM stg WHERE mdr_report_key IS NOT NULL AND date_received IS NOT NULL"""

RAW_TYPE_COERCION_SQL = r"""
SELECT k AS key_text,
       CASE WHEN regexp_full_match(k, '[0-9]+') THEN TRY_CAST(k AS BIGINT) END AS key_number,
       dt AS date_text,
       CASE WHEN regexp_full_match(dt, '[0-9]{8}') THEN CAST(try_strptime(dt, '%Y%m%d') AS DATE) END AS date_value,
       CASE hp WHEN 'Y' THEN true WHEN 'N' THEN false END AS hp_flag,
       CASE hp WHEN 'Y' THEN 'true' WHEN 'N' THEN 'false' END AS hp_text,
       CASE WHEN json_type(raw_data, '$.product_problems') = 'ARRAY'
            THEN CAST(json_array_length(raw_data, '$.product_problems') AS INTEGER) END AS n_product_problems
FROM (SELECT raw_data, json_extract_string(raw_data, '$.mdr_report_key') AS k,
             json_extract_string(raw_data, '$.date_received') AS dt,
             json_extract_string(raw_data, '$.health_professional') AS hp
      FROM raw_reports WHERE json_valid(raw_data) AND json_type(raw_data) = 'OBJECT')"""

MANUFACTURER_ALIAS_AUDIT_SQL = "WITH " + _STAGING + r"""
SELECT coalesce(manufacturer_name, 'Unknown') AS manufacturer_name, maker_raw AS raw_value,
       count(*) AS n_rows, count(DISTINCT mdr_report_key) AS n_reports
FROM stg_raw GROUP BY 1, 2"""

BRAND_ALIAS_AUDIT_SQL = "WITH " + _STAGING + r"""
SELECT brand_name, brand_raw AS raw_value, brand_rule_id AS rule_id,
       count(*) AS n_rows, count(DISTINCT mdr_report_key) AS n_reports
FROM stg_raw GROUP BY 1, 2, 3"""

REPORT_SET_COMPARE_SQL = "WITH " + _STAGING + r""",
old AS (SELECT DISTINCT mdr_report_key k FROM stg WHERE mdr_report_key IS NOT NULL AND loaded_at < TIMESTAMP '2025-01-01'),
new AS (SELECT DISTINCT mdr_report_key k FROM stg WHERE mdr_report_key IS NOT NULL AND loaded_at >= TIMESTAMP '2025-01-01')
SELECT 'both' AS set_name, (SELECT count(*) FROM (SELECT k FROM old INTERSECT SELECT k FROM new)) AS n_keys
UNION ALL SELECT 'old_only', (SELECT count(*) FROM (SELECT k FROM old EXCEPT SELECT k FROM new))
UNION ALL SELECT 'new_only', (SELECT count(*) FROM (SELECT k FROM new EXCEPT SELECT k FROM old))"""

RAW_FRESHNESS_SQL = r"""
SELECT product_code, max_loaded_at,
       CAST(floor(date_diff('microsecond', max_loaded_at, TIMESTAMP '2025-12-31 00:00:00') / 3600000000.0) AS BIGINT) AS age_hours,
       CASE WHEN floor(date_diff('microsecond', max_loaded_at, TIMESTAMP '2025-12-31 00:00:00') / 3600000000.0) > 336 THEN 'error'
            WHEN floor(date_diff('microsecond', max_loaded_at, TIMESTAMP '2025-12-31 00:00:00') / 3600000000.0) > 168 THEN 'warn'
            ELSE 'pass' END AS status
FROM (SELECT split_part(regexp_extract(source_file, '[^/]*$'), '_', 1) AS product_code, max(loaded_at) AS max_loaded_at
      FROM raw_reports GROUP BY 1)"""

# ---- fact maintenance ----------------------------------------------------------

_FACT_OLD_NEW = _STAGING + r""",
fact_rows AS (
  SELECT mdr_report_key AS event_key,
    CASE WHEN date_received BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
         THEN CAST(year(date_received) * 10000 + month(date_received) * 100 + day(date_received) AS INTEGER) END AS date_key,
    md5(coalesce(manufacturer_name, 'Unknown') || '-' || brand_name || '-' || product_code) AS device_key,
    md5(coalesce(manufacturer_name, 'Unknown')) AS manufacturer_key,
    md5(coalesce(event_type, 'Unknown')) AS event_type_key,
    patient_problems, product_problems, loaded_at, raw_data, health_professional
  FROM stg_raw WHERE mdr_report_key IS NOT NULL
),
ranked_all AS (SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY loaded_at DESC, raw_data DESC) AS rn FROM fact_rows),
ranked_old AS (SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY loaded_at DESC, raw_data DESC) AS rn
               FROM fact_rows WHERE loaded_at < TIMESTAMP '2025-01-01'),
ranked_new AS (SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY loaded_at DESC, raw_data DESC) AS rn
               FROM fact_rows WHERE loaded_at >= TIMESTAMP '2025-01-01'),
f_all AS (SELECT * EXCLUDE (rn, raw_data, health_professional) FROM ranked_all WHERE rn = 1),
f_old AS (SELECT * EXCLUDE (rn, raw_data, health_professional) FROM ranked_old WHERE rn = 1),
f_new AS (SELECT * EXCLUDE (rn, raw_data) FROM ranked_new WHERE rn = 1)"""

FACT_MERGE_COLUMNS_SQL = "WITH " + _FACT_OLD_NEW + r"""
SELECT coalesce(t.event_key, b.event_key) AS event_key,
       CASE WHEN t.event_key IS NULL THEN b.date_key ELSE t.date_key END AS date_key,
       CASE WHEN t.event_key IS NULL THEN b.device_key ELSE t.device_key END AS device_key,
       CASE WHEN t.event_key IS NULL THEN b.manufacturer_key ELSE t.manufacturer_key END AS manufacturer_key,
       CASE WHEN t.event_key IS NULL THEN b.event_type_key ELSE t.event_type_key END AS event_type_key,
       CASE WHEN b.event_key IS NULL THEN t.patient_problems ELSE b.patient_problems END AS patient_problems,
       CASE WHEN b.event_key IS NULL THEN t.product_problems ELSE b.product_problems END AS product_problems,
       CASE WHEN b.event_key IS NULL THEN t.loaded_at ELSE b.loaded_at END AS loaded_at
FROM f_old t FULL OUTER JOIN f_new b ON t.event_key = b.event_key"""

FACT_DELETE_INSERT_SQL = "WITH " + _FACT_OLD_NEW + r"""
SELECT * FROM f_old WHERE event_key NOT IN (SELECT event_key FROM fact_rows WHERE loaded_at >= TIMESTAMP '2025-01-01')
UNION ALL
SELECT event_key, date_key, device_key, manufacturer_key, event_type_key, patient_problems, product_problems, loaded_at
FROM fact_rows WHERE loaded_at >= TIMESTAMP '2025-01-01'"""

FACT_MICROBATCH_SQL = "WITH " + _FACT_OLD_NEW + r"""
SELECT * FROM f_old WHERE NOT coalesce(date_key >= 20241001 AND date_key < 20241101, false)
UNION ALL
SELECT * FROM f_all WHERE date_key >= 20241001 AND date_key < 20241101"""

SCHEMA_EVOLUTION_MERGE_SQL = "WITH " + _FACT_OLD_NEW + r"""
SELECT coalesce(t.event_key, b.event_key) AS event_key,
       CASE WHEN b.event_key IS NULL THEN t.date_key ELSE b.date_key END AS date_key,
       CASE WHEN b.event_key IS NULL THEN t.device_key ELSE b.device_key END AS device_key,
       CASE WHEN b.event_key IS NULL THEN t.manufacturer_key ELSE b.manufacturer_key END AS manufacturer_key,
       CASE WHEN b.event_key IS NULL THEN t.event_type_key ELSE b.event_type_key END AS event_type_key,
       CASE WHEN b.event_key IS NULL THEN t.patient_problems ELSE b.patient_problems END AS patient_problems,
       t.product_problems AS product_problems,
       CASE WHEN b.event_key IS NULL THEN t.loaded_at ELSE b.loaded_at END AS loaded_at,
       b.health_professional AS health_professional
FROM f_old t FULL OUTER JOIN f_new b ON t.event_key = b.event_key"""

INCREMENTAL_VS_FULL_DIFF_SQL = "WITH " + _FACT_OLD_NEW + r""",
a AS (SELECT event_key, date_key, device_key, manufacturer_key, event_type_key, patient_problems, product_problems,
             loaded_at, count(*) AS na FROM fact_rows GROUP BY ALL),
e AS (SELECT *, count(*) AS ne FROM f_all GROUP BY ALL)
SELECT CASE WHEN coalesce(na, 0) > coalesce(ne, 0) THEN 'actual_only' ELSE 'expected_only' END AS side,
       CAST(abs(coalesce(na, 0) - coalesce(ne, 0)) AS BIGINT) AS n,
       coalesce(a.event_key, e.event_key) AS event_key, coalesce(a.date_key, e.date_key) AS date_key,
       coalesce(a.device_key, e.device_key) AS device_key, coalesce(a.manufacturer_key, e.manufacturer_key) AS manufacturer_key,
       coalesce(a.event_type_key, e.event_type_key) AS event_type_key,
       coalesce(a.patient_problems, e.patient_problems) AS patient_problems,
       coalesce(a.product_problems, e.product_problems) AS product_problems,
       coalesce(a.loaded_at, e.loaded_at) AS loaded_at
FROM a FULL OUTER JOIN e ON a.event_key IS NOT DISTINCT FROM e.event_key AND a.date_key IS NOT DISTINCT FROM e.date_key
  AND a.device_key IS NOT DISTINCT FROM e.device_key AND a.manufacturer_key IS NOT DISTINCT FROM e.manufacturer_key
  AND a.event_type_key IS NOT DISTINCT FROM e.event_type_key AND a.patient_problems IS NOT DISTINCT FROM e.patient_problems
  AND a.product_problems IS NOT DISTINCT FROM e.product_problems AND a.loaded_at IS NOT DISTINCT FROM e.loaded_at
WHERE coalesce(na, 0) <> coalesce(ne, 0)"""

# Each step merges the keys loaded from the previous load time to its own.
INCREMENTAL_REPLAY_LOG_SQL = "WITH " + _STAGING + r""",
kl AS (SELECT DISTINCT mdr_report_key AS k, loaded_at FROM stg WHERE mdr_report_key IS NOT NULL),
steps AS (SELECT loaded_at AS t, lag(loaded_at) OVER (ORDER BY loaded_at) AS prev FROM (SELECT DISTINCT loaded_at FROM raw_reports)),
firsts AS (SELECT k, min(loaded_at) AS first_t FROM kl GROUP BY k),
per_step AS (
  SELECT s.t,
    (SELECT count(DISTINCT k) FROM kl WHERE kl.loaded_at BETWEEN coalesce(s.prev, s.t) AND s.t) AS n_batch_keys,
    (SELECT count(*) FROM firsts WHERE first_t = s.t) AS n_inserted,
    (SELECT count(*) FROM firsts WHERE first_t <= s.t) AS n_fact_rows
  FROM steps s
)
SELECT t AS loaded_at, n_batch_keys, n_inserted, n_batch_keys - n_inserted AS n_updated, n_fact_rows FROM per_step"""

_VERSIONS = _FACT_OLD_NEW + r""",
versions AS (
  SELECT * EXCLUDE (rn, raw_data, health_professional) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_key, loaded_at ORDER BY raw_data DESC) AS rn FROM fact_rows)
  WHERE rn = 1
)"""

REPORT_HISTORY_TIMESTAMP_SQL = "WITH " + _VERSIONS + r"""
SELECT md5(event_key || '|' || strftime(loaded_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id, event_key, date_key, device_key,
       manufacturer_key, event_type_key, patient_problems, product_problems, loaded_at AS updated_at,
       loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY event_key ORDER BY loaded_at) AS valid_to
FROM versions"""

REPORT_HISTORY_CHECK_SQL = "WITH " + _VERSIONS + r""",
flagged AS (
  SELECT *, lag(loaded_at) OVER w IS NULL
     OR lag(date_key) OVER w IS DISTINCT FROM date_key OR lag(device_key) OVER w IS DISTINCT FROM device_key
     OR lag(manufacturer_key) OVER w IS DISTINCT FROM manufacturer_key OR lag(event_type_key) OVER w IS DISTINCT FROM event_type_key
     OR lag(patient_problems) OVER w IS DISTINCT FROM patient_problems OR lag(product_problems) OVER w IS DISTINCT FROM product_problems
     AS opens
  FROM versions WINDOW w AS (PARTITION BY event_key ORDER BY loaded_at)
)
SELECT md5(event_key || '|' || strftime(loaded_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id, event_key, date_key, device_key,
       manufacturer_key, event_type_key, patient_problems, product_problems, loaded_at AS updated_at,
       loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY event_key ORDER BY loaded_at) AS valid_to
FROM flagged WHERE opens"""

APPROX_TOP_PROBLEM_TERMS_SQL = "WITH " + _STAGING + r""",
t AS (
  SELECT 'patient' AS kind, trim(unnest(string_split(patient_problems, ',')), ' ') AS problem_term FROM stg WHERE patient_problems IS NOT NULL
  UNION ALL
  SELECT 'product', trim(unnest(string_split(product_problems, ',')), ' ') FROM stg WHERE product_problems IS NOT NULL
),
c AS (SELECT kind, problem_term, count(*) AS n_terms FROM t WHERE problem_term <> '' GROUP BY 1, 2)
SELECT kind, problem_term, n_terms FROM c
WHERE n_terms >= 0.01 * (SELECT sum(n_terms) FROM c c2 WHERE c2.kind = c.kind)"""

REPORT_COMPLETENESS_SQL = "WITH " + _STAGING + r"""
SELECT product_code, count(*) AS n_rows,
  avg(CASE WHEN mdr_report_key IS NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS no_key,
  avg(CASE WHEN date_received IS NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS no_date,
  avg(CASE WHEN brand_name = 'Unknown' THEN 1.0 ELSE 0.0 END)::DOUBLE AS unknown_brand,
  avg(CASE WHEN manufacturer_name IS NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS no_manufacturer,
  avg(CASE WHEN event_type IS NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS no_event_type,
  avg(CASE WHEN patient_problems IS NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS no_patient_problems,
  avg(CASE WHEN product_problems IS NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS no_product_problems
FROM stg GROUP BY product_code"""

EVENT_TYPE_VARIANTS_SQL = "WITH " + _FACT + r"""
SELECT event_type, severity_rank,
       CASE event_type WHEN 'Death' THEN 'death' WHEN 'Injury' THEN 'injury' END AS cohort, count(*) AS n_events
FROM star GROUP BY event_type, severity_rank"""

WEEKLY_SIGNAL_SPIKES_BY_CODE_SQL = "WITH " + _WEEKLY + r""",
filled AS (
  SELECT c.product_code, s.week_start, s.week_index,
         (SELECT count(*) FROM dated x WHERE x.product_code = c.product_code AND x.wk = s.week_start) AS n_events
  FROM (SELECT DISTINCT product_code FROM dated) c, series s
),
based AS (
  SELECT *, avg(n_events) OVER (PARTITION BY product_code ORDER BY week_index
                                ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS baseline
  FROM filled
)
SELECT product_code, week_start, CAST(n_events AS BIGINT) AS n_events, CAST(baseline AS DOUBLE) AS baseline
FROM based WHERE week_index > 8 AND n_events >= 10 AND n_events > 3 * baseline"""

# ---- landed files and API pages -------------------------------------------------

LOAD_AUDIT_SQL = r"""
WITH latest AS (
  SELECT file_key, landed_at, body, n_versions FROM (
    SELECT *, row_number() OVER (PARTITION BY file_key ORDER BY landed_at DESC) AS rn,
           count(*) OVER (PARTITION BY file_key) AS n_versions
    FROM landing_files) WHERE rn = 1
),
checked AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM latest
),
arrays AS (
  SELECT *, CASE WHEN json_type(j) = 'ARRAY' THEN j END AS arr FROM checked
),
file_keys AS (
  SELECT DISTINCT file_key, json_extract_string(e, '$.mdr_report_key') AS k
  FROM (SELECT file_key, unnest(CAST(arr AS JSON[])) AS e FROM arrays WHERE arr IS NOT NULL)
  WHERE json_extract_string(e, '$.mdr_report_key') IS NOT NULL
),
raw AS (
  SELECT source_file,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.mdr_report_key') END AS k
  FROM (SELECT source_file, CASE WHEN json_valid(raw_data) THEN raw_data END AS j FROM raw_reports)
  WHERE source_file IN (SELECT file_key FROM latest)
)
SELECT a.file_key, a.landed_at, CAST(a.n_versions AS INTEGER) AS n_versions,
       CASE WHEN a.arr IS NOT NULL THEN CAST(json_array_length(a.arr) AS BIGINT) END AS n_in_file,
       (SELECT count(*) FROM raw r WHERE r.source_file = a.file_key) AS n_raw_rows,
       (SELECT count(DISTINCT k) FROM raw r WHERE r.source_file = a.file_key) AS n_raw_reports,
       CASE WHEN a.arr IS NOT NULL THEN
         (SELECT count(*) FROM file_keys f WHERE f.file_key = a.file_key
            AND f.k NOT IN (SELECT k FROM raw r WHERE r.source_file = a.file_key AND k IS NOT NULL)) END AS n_new
FROM arrays a"""

EXTRACT_WEEKLY_REPORTS_SQL = r"""
WITH windows AS (SELECT DISTINCT product_code, window_start, window_end FROM api_pages),
replies AS (
  SELECT product_code, window_start, bool_or(http_status = 200) AS any200, bool_or(http_status = 404) AS any404
  FROM api_pages GROUP BY 1, 2
),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_code, window_start, page_skip ORDER BY fetched_at DESC) AS rn
    FROM api_pages WHERE http_status = 200) WHERE rn = 1
),
pages AS (
  SELECT product_code, window_start, page_skip,
         CAST(json_extract(body, '$.meta.results.total') AS BIGINT) AS total,
         (SELECT count(*) FROM (SELECT unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS e)
          WHERE json_type(e) = 'OBJECT') AS n_obj
  FROM kept
),
per AS (
  SELECT product_code, window_start, count(*) AS n_pages, sum(n_obj) AS n_received,
         max(CASE WHEN page_skip = 0 THEN total END) AS total0
  FROM pages GROUP BY 1, 2
)
SELECT c.folder || '/' || w.product_code || '_' || strftime(w.window_start, '%Y%m%d') || '_'
         || strftime(w.window_end - INTERVAL 1 DAY, '%Y%m%d') || '.json' AS file_key,
       w.product_code, w.window_start,
       CASE WHEN NOT r.any200 AND r.any404 THEN 0 WHEN NOT r.any200 THEN NULL ELSE p.total0 END AS n_expected,
       CAST(coalesce(p.n_pages, 0) AS INTEGER) AS n_pages,
       CAST(coalesce(p.n_received, 0) AS BIGINT) AS n_received,
       CASE WHEN NOT r.any200 AND r.any404 THEN 'empty' WHEN NOT r.any200 THEN 'failed'
            WHEN p.n_received >= p.total0 THEN 'complete' ELSE 'short' END AS status
FROM windows w JOIN replies r USING (product_code, window_start)
LEFT JOIN per p USING (product_code, window_start)
LEFT JOIN product_codes c USING (product_code)"""

PROBLEM_TERM_TREND_SQL = "WITH " + _MARTS + r"""
SELECT s.product_code, CAST(date_trunc('month', s.date_received) AS DATE) AS month, p.cohort, p.problem_category,
       count(*) AS n_events
FROM primary_cat p JOIN star s USING (event_key)
WHERE p.kind = 'product' AND s.date_key IS NOT NULL
GROUP BY 1, 2, 3, 4"""

WEEKLY_RUN_SQL = "WITH extracted AS (" + EXTRACT_WEEKLY_REPORTS_SQL + r"""
)
SELECT file_key, status, n_expected,
       CAST(CASE WHEN status IN ('complete', 'short') THEN n_received ELSE 0 END AS BIGINT) AS n_loaded
FROM extracted"""

UNREACHABLE_RULES_SQL = r"""
WITH p AS (SELECT * FROM problem_rules),
shadow AS (
  SELECT r.rule_id, min_by(e.rule_id, (e.rule_order, e.rule_id)) AS by_id
  FROM p r JOIN p e ON e.rule_set = r.rule_set AND e.rule_order < r.rule_order
   AND ((NOT e.exact AND contains(r.term, e.term)) OR (e.exact AND r.exact AND e.term = r.term))
  GROUP BY r.rule_id
),
problems AS (
  SELECT 'problem_rules' AS source, r.rule_id,
         CASE WHEN contains(r.term, ',') THEN 'comma' WHEN s.by_id IS NOT NULL THEN 'shadowed' END AS reason,
         CASE WHEN NOT contains(r.term, ',') THEN s.by_id END AS shadowed_by
  FROM p r LEFT JOIN shadow s USING (rule_id)
),
n AS (SELECT * FROM name_rules),
nshadow AS (
  SELECT r.rule_id, min_by(e.rule_id, (e.rule_order, e.rule_id)) AS by_id
  FROM n r JOIN n e ON e.rule_order < r.rule_order
   AND ((r.field = 'brand' AND r.match_kind = 'exact' AND e.field = 'brand' AND e.match_kind = 'like'
         AND r.pattern ILIKE e.pattern)
        OR (e.field = r.field AND e.match_kind = r.match_kind AND e.pattern = r.pattern))
  GROUP BY r.rule_id
),
names AS (
  SELECT 'name_rules' AS source, rule_id, 'shadowed' AS reason, by_id AS shadowed_by FROM nshadow
)
SELECT * FROM problems WHERE reason IS NOT NULL
UNION ALL SELECT * FROM names"""

REPORT_HISTORY_DELETES_SQL = "WITH " + _VERSIONS + r""",
hist AS (
  SELECT md5(event_key || '|' || strftime(loaded_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id, event_key,
         loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY event_key ORDER BY loaded_at) AS valid_to
  FROM versions
),
latest_files AS (
  SELECT file_key, body FROM (
    SELECT *, row_number() OVER (PARTITION BY file_key ORDER BY landed_at DESC) AS rn FROM landing_files) WHERE rn = 1
),
arrays AS (
  SELECT file_key, CASE WHEN json_type(j) = 'ARRAY' THEN j END AS arr
  FROM (SELECT file_key, CASE WHEN json_valid(body) THEN body END AS j FROM latest_files)
),
accepted AS (
  SELECT file_key, arr FROM arrays
  WHERE arr IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(CAST(arr AS JSON[])) AS e) WHERE json_type(e) <> 'OBJECT')
),
new_keys AS (
  SELECT json_extract_string(raw_data, '$.mdr_report_key') AS k FROM raw_reports
  WHERE source_file NOT IN (SELECT file_key FROM accepted)
    AND json_valid(raw_data) AND json_type(raw_data) = 'OBJECT'
  UNION
  SELECT json_extract_string(e, '$.mdr_report_key') FROM (SELECT unnest(CAST(arr AS JSON[])) AS e FROM accepted)
)
SELECT scd_id, event_key, valid_from, TIMESTAMP '2025-12-31 00:00:00' AS valid_to
FROM hist WHERE valid_to IS NULL
  AND event_key NOT IN (SELECT k FROM new_keys WHERE k IS NOT NULL)"""

BACKFILL_RUN_SQL = "WITH extracted AS (" + EXTRACT_WEEKLY_REPORTS_SQL + r"""
),
api AS (
  SELECT file_key, 'api' AS source,
         CASE WHEN status IN ('complete', 'short') THEN TIMESTAMP '2025-12-31 00:00:00' END AS landed_at,
         status IN ('complete', 'short') AS accepted, n_received AS n_el
  FROM extracted
),
land_latest AS (
  SELECT file_key, landed_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY file_key ORDER BY landed_at DESC) AS rn FROM landing_files) WHERE rn = 1
),
land_arr AS (
  SELECT file_key, landed_at, CASE WHEN json_type(j) = 'ARRAY' THEN j END AS arr
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM land_latest)
),
land AS (
  SELECT file_key, 'landing' AS source, landed_at,
         arr IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(CAST(arr AS JSON[])) AS e) WHERE json_type(e) <> 'OBJECT') AS accepted,
         CASE WHEN arr IS NOT NULL THEN json_array_length(arr) END AS n_el
  FROM land_arr
),
candidates AS (SELECT * FROM api UNION ALL SELECT * FROM land),
chosen AS (
  SELECT file_key,
         max_by(source, coalesce(landed_at, TIMESTAMP '0001-01-01 00:00:00')) AS source,
         max_by(CASE WHEN accepted THEN n_el END, coalesce(landed_at, TIMESTAMP '0001-01-01 00:00:00')) AS n_new,
         bool_or(accepted AND landed_at IS NOT NULL AND landed_at = (SELECT max(c2.landed_at) FROM candidates c2 WHERE c2.file_key = candidates.file_key)) AS replaced
  FROM candidates GROUP BY file_key
)
SELECT file_key, source,
       CAST(CASE WHEN replaced THEN n_new ELSE (SELECT count(*) FROM raw_reports r WHERE r.source_file = chosen.file_key) END AS BIGINT) AS n_loaded
FROM chosen"""

DIM_DATES_SQL = r"""
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(dayofweek(d) AS INTEGER) AS day_of_week,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year, dayname(d) AS day_name, monthname(d) AS month_name,
       'Q' || quarter(d) AS quarter_name
FROM (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS d)"""

STREAM_REFRESH_COUNTS_SQL = "WITH " + _STAGING + r"""
SELECT coalesce(manufacturer_name, 'Unknown') AS manufacturer_name, coalesce(event_type, 'Unknown') AS event_type,
       count(*) AS n_rows, count(DISTINCT mdr_report_key) AS n_reports
FROM stg GROUP BY 1, 2"""

STREAM_WEEKLY_REPORT_COUNTS_SQL = "WITH " + _STAGING + r"""
SELECT product_code, CAST(date_received - CAST(dayofweek(date_received) AS INTEGER) AS DATE) AS week_start,
       count(DISTINCT mdr_report_key) AS n_reports, count(*) AS n_rows
FROM stg WHERE mdr_report_key IS NOT NULL AND date_received IS NOT NULL GROUP BY 1, 2"""

STREAM_QUALITY_MONITOR_SQL = r"""
WITH v AS (SELECT source_file, raw_data, loaded_at, CASE WHEN json_valid(raw_data) THEN raw_data END AS j FROM raw_reports),
o AS (SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS obj FROM v),
f AS (SELECT *, json_extract_string(obj, '$.mdr_report_key') AS k, json_extract_string(obj, '$.date_received') AS dt FROM o),
checked AS (
  SELECT source_file, raw_data, loaded_at,
    CASE WHEN obj IS NULL THEN 'not_object'
         WHEN k IS NULL OR trim(k, ' ') = '' THEN 'no_key'
         WHEN NOT coalesce(regexp_full_match(dt, '[0-9]{8}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL, false)
              THEN 'bad_date' END AS reason
  FROM f
)
SELECT source_file, count(*) AS n_rows,
       CAST(sum(CASE WHEN reason = 'not_object' THEN 1 ELSE 0 END) AS BIGINT) AS n_not_object,
       CAST(sum(CASE WHEN reason = 'no_key' THEN 1 ELSE 0 END) AS BIGINT) AS n_no_key,
       CAST(sum(CASE WHEN reason = 'bad_date' THEN 1 ELSE 0 END) AS BIGINT) AS n_bad_date,
       count(*) - count(DISTINCT (raw_data, loaded_at)) AS n_repeats
FROM checked GROUP BY source_file"""

SQL_FUNCTION_APPLY_SQL = "WITH " + _STAGING + r"""
SELECT mdr_report_key, date_received,
       strftime(date_received - CAST(dayofweek(date_received) AS INTEGER), '%Y%m%d') AS week_key
FROM stg"""

TRANSFORM_STAR_SQL = "WITH " + _MARTS + r""",
dims AS (
  SELECT 'dim_dates' AS table_name, CAST(date_diff('day', DATE '2020-01-01', DATE '2025-12-31') + 1 AS BIGINT) AS n_rows
  UNION ALL SELECT 'dim_devices', count(*) FROM (SELECT DISTINCT coalesce(manufacturer_name, 'Unknown'), brand_name, product_code FROM stg)
  UNION ALL SELECT 'dim_manufacturers', count(*) FROM (SELECT DISTINCT coalesce(manufacturer_name, 'Unknown') FROM stg)
  UNION ALL SELECT 'dim_event_types', count(*) FROM (SELECT DISTINCT coalesce(event_type, 'Unknown') FROM stg)
  UNION ALL SELECT 'fct_adverse_events', count(*) FROM fct
  UNION ALL SELECT 'stg_adverse_events', count(*) FROM stg
),
combos AS (
  SELECT c.cohort, k.kind, m.mart FROM (VALUES ('death'), ('injury')) c(cohort),
       (VALUES ('patient'), ('product')) k(kind), (VALUES ('exploded'), ('category'), ('root_cause')) m(mart)
),
mart_counts AS (
  SELECT cohort, kind, 'exploded' AS mart, count(*) AS n FROM terms GROUP BY 1, 2
  UNION ALL SELECT cohort, kind, 'category', count(*) FROM categorized GROUP BY 1, 2
  UNION ALL SELECT cohort, kind, 'root_cause', count(*) FROM primary_cat GROUP BY 1, 2
)
SELECT * FROM dims
UNION ALL
SELECT c.cohort || '_' || c.kind || '_problems_' || c.mart, CAST(coalesce(m.n, 0) AS BIGINT)
FROM combos c LEFT JOIN mart_counts m USING (cohort, kind, mart)"""

DATAFRAME_MODEL_SQL = "WITH " + _STAGING + r""",
counts AS (
  SELECT CAST(date_trunc('month', date_received) AS DATE) AS month, product_code, count(*) AS n_reports
  FROM stg WHERE date_received IS NOT NULL GROUP BY 1, 2
)
SELECT c.product_code, c.month, c.n_reports, p.device_name AS registered_device_name
FROM counts c LEFT JOIN product_codes p USING (product_code)"""


# The 38 assertions over the dimensions and the fact, each stated directly.
_QUALITY_CHECKS = r"""SELECT 'not_null_dim_dates_date_key' AS test_name, 'not_null' AS kind, 'dim_dates' AS table_name, 'date_key' AS column_name, (SELECT count(*) FROM dim_dates WHERE date_key IS NULL) AS failures
UNION ALL SELECT 'not_null_dim_dates_full_date' AS test_name, 'not_null' AS kind, 'dim_dates' AS table_name, 'full_date' AS column_name, (SELECT count(*) FROM dim_dates WHERE full_date IS NULL) AS failures
UNION ALL SELECT 'not_null_dim_dates_year' AS test_name, 'not_null' AS kind, 'dim_dates' AS table_name, 'year' AS column_name, (SELECT count(*) FROM dim_dates WHERE year IS NULL) AS failures
UNION ALL SELECT 'not_null_dim_dates_month' AS test_name, 'not_null' AS kind, 'dim_dates' AS table_name, 'month' AS column_name, (SELECT count(*) FROM dim_dates WHERE month IS NULL) AS failures
UNION ALL SELECT 'not_null_dim_dates_day' AS test_name, 'not_null' AS kind, 'dim_dates' AS table_name, 'day' AS column_name, (SELECT count(*) FROM dim_dates WHERE day IS NULL) AS failures
UNION ALL SELECT 'not_null_dim_dates_quarter' AS test_name, 'not_null' AS kind, 'dim_dates' AS table_name, 'quarter' AS column_name, (SELECT count(*) FROM dim_dates WHERE quarter IS NULL) AS failures
UNION ALL SELECT 'not_null_dim_dates_day_of_week' AS test_name, 'not_null' AS kind, 'dim_dates' AS table_name, 'day_of_week' AS column_name, (SELECT count(*) FROM dim_dates WHERE day_of_week IS NULL) AS failures
UNION ALL SELECT 'not_null_dim_dates_week_of_year' AS test_name, 'not_null' AS kind, 'dim_dates' AS table_name, 'week_of_year' AS column_name, (SELECT count(*) FROM dim_dates WHERE week_of_year IS NULL) AS failures
UNION ALL SELECT 'not_null_dim_dates_day_name' AS test_name, 'not_null' AS kind, 'dim_dates' AS table_name, 'day_name' AS column_name, (SELECT count(*) FROM dim_dates WHERE day_name IS NULL) AS failures
UNION ALL SELECT 'not_null_dim_dates_month_name' AS test_name, 'not_null' AS kind, 'dim_dates' AS table_name, 'month_name' AS column_name, (SELECT count(*) FROM dim_dates WHERE month_name IS NULL) AS failures
UNION ALL SELECT 'not_null_dim_dates_quarter_name' AS test_name, 'not_null' AS kind, 'dim_dates' AS table_name, 'quarter_name' AS column_name, (SELECT count(*) FROM dim_dates WHERE quarter_name IS NULL) AS failures
UNION ALL SELECT 'not_null_dim_devices_device_key' AS test_name, 'not_null' AS kind, 'dim_devices' AS table_name, 'device_key' AS column_name, (SELECT count(*) FROM dim_devices WHERE device_key IS NULL) AS failures
UNION ALL SELECT 'not_null_dim_devices_manufacturer_name' AS test_name, 'not_null' AS kind, 'dim_devices' AS table_name, 'manufacturer_name' AS column_name, (SELECT count(*) FROM dim_devices WHERE manufacturer_name IS NULL) AS failures
UNION ALL SELECT 'not_null_dim_devices_brand_name' AS test_name, 'not_null' AS kind, 'dim_devices' AS table_name, 'brand_name' AS column_name, (SELECT count(*) FROM dim_devices WHERE brand_name IS NULL) AS failures
UNION ALL SELECT 'not_null_dim_devices_product_code' AS test_name, 'not_null' AS kind, 'dim_devices' AS table_name, 'product_code' AS column_name, (SELECT count(*) FROM dim_devices WHERE product_code IS NULL) AS failures
UNION ALL SELECT 'not_null_dim_devices_device_name' AS test_name, 'not_null' AS kind, 'dim_devices' AS table_name, 'device_name' AS column_name, (SELECT count(*) FROM dim_devices WHERE device_name IS NULL) AS failures
UNION ALL SELECT 'not_null_dim_devices_generic_name' AS test_name, 'not_null' AS kind, 'dim_devices' AS table_name, 'generic_name' AS column_name, (SELECT count(*) FROM dim_devices WHERE generic_name IS NULL) AS failures
UNION ALL SELECT 'not_null_dim_devices_device_class' AS test_name, 'not_null' AS kind, 'dim_devices' AS table_name, 'device_class' AS column_name, (SELECT count(*) FROM dim_devices WHERE device_class IS NULL) AS failures
UNION ALL SELECT 'not_null_dim_event_types_event_type_key' AS test_name, 'not_null' AS kind, 'dim_event_types' AS table_name, 'event_type_key' AS column_name, (SELECT count(*) FROM dim_event_types WHERE event_type_key IS NULL) AS failures
UNION ALL SELECT 'not_null_dim_event_types_event_type' AS test_name, 'not_null' AS kind, 'dim_event_types' AS table_name, 'event_type' AS column_name, (SELECT count(*) FROM dim_event_types WHERE event_type IS NULL) AS failures
UNION ALL SELECT 'not_null_dim_event_types_severity_rank' AS test_name, 'not_null' AS kind, 'dim_event_types' AS table_name, 'severity_rank' AS column_name, (SELECT count(*) FROM dim_event_types WHERE severity_rank IS NULL) AS failures
UNION ALL SELECT 'not_null_dim_manufacturers_manufacturer_key' AS test_name, 'not_null' AS kind, 'dim_manufacturers' AS table_name, 'manufacturer_key' AS column_name, (SELECT count(*) FROM dim_manufacturers WHERE manufacturer_key IS NULL) AS failures
UNION ALL SELECT 'not_null_dim_manufacturers_manufacturer_name' AS test_name, 'not_null' AS kind, 'dim_manufacturers' AS table_name, 'manufacturer_name' AS column_name, (SELECT count(*) FROM dim_manufacturers WHERE manufacturer_name IS NULL) AS failures
UNION ALL SELECT 'not_null_fct_adverse_events_event_key' AS test_name, 'not_null' AS kind, 'fct_adverse_events' AS table_name, 'event_key' AS column_name, (SELECT count(*) FROM fct_adverse_events WHERE event_key IS NULL) AS failures
UNION ALL SELECT 'not_null_fct_adverse_events_date_key' AS test_name, 'not_null' AS kind, 'fct_adverse_events' AS table_name, 'date_key' AS column_name, (SELECT count(*) FROM fct_adverse_events WHERE date_key IS NULL) AS failures
UNION ALL SELECT 'not_null_fct_adverse_events_loaded_at' AS test_name, 'not_null' AS kind, 'fct_adverse_events' AS table_name, 'loaded_at' AS column_name, (SELECT count(*) FROM fct_adverse_events WHERE loaded_at IS NULL) AS failures
UNION ALL SELECT 'unique_dim_dates_date_key', 'unique', 'dim_dates', 'date_key', (SELECT count(*) FROM (SELECT date_key FROM dim_dates WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1))
UNION ALL SELECT 'unique_dim_devices_device_key', 'unique', 'dim_devices', 'device_key', (SELECT count(*) FROM (SELECT device_key FROM dim_devices WHERE device_key IS NOT NULL GROUP BY device_key HAVING count(*) > 1))
UNION ALL SELECT 'unique_dim_event_types_event_type_key', 'unique', 'dim_event_types', 'event_type_key', (SELECT count(*) FROM (SELECT event_type_key FROM dim_event_types WHERE event_type_key IS NOT NULL GROUP BY event_type_key HAVING count(*) > 1))
UNION ALL SELECT 'unique_dim_manufacturers_manufacturer_key', 'unique', 'dim_manufacturers', 'manufacturer_key', (SELECT count(*) FROM (SELECT manufacturer_key FROM dim_manufacturers WHERE manufacturer_key IS NOT NULL GROUP BY manufacturer_key HAVING count(*) > 1))
UNION ALL SELECT 'unique_dim_manufacturers_manufacturer_name', 'unique', 'dim_manufacturers', 'manufacturer_name', (SELECT count(*) FROM (SELECT manufacturer_name FROM dim_manufacturers WHERE manufacturer_name IS NOT NULL GROUP BY manufacturer_name HAVING count(*) > 1))
UNION ALL SELECT 'unique_fct_adverse_events_event_key', 'unique', 'fct_adverse_events', 'event_key', (SELECT count(*) FROM (SELECT event_key FROM fct_adverse_events WHERE event_key IS NOT NULL GROUP BY event_key HAVING count(*) > 1))
UNION ALL SELECT 'accepted_values_dim_dates_quarter_name', 'accepted_values', 'dim_dates', 'quarter_name', (SELECT count(DISTINCT quarter_name) FROM dim_dates WHERE quarter_name IS NOT NULL AND quarter_name NOT IN ('Q1', 'Q2', 'Q3', 'Q4'))
UNION ALL SELECT 'accepted_values_dim_event_types_severity_rank', 'accepted_values', 'dim_event_types', 'severity_rank', (SELECT count(DISTINCT severity_rank) FROM dim_event_types WHERE severity_rank IS NOT NULL AND severity_rank NOT IN (1, 2, 3, 4))
UNION ALL SELECT 'relationships_fct_adverse_events_date_key', 'relationships', 'fct_adverse_events', 'date_key', (SELECT count(*) FROM fct_adverse_events f WHERE f.date_key IS NOT NULL AND f.date_key NOT IN (SELECT date_key FROM dim_dates WHERE date_key IS NOT NULL))
UNION ALL SELECT 'relationships_fct_adverse_events_device_key', 'relationships', 'fct_adverse_events', 'device_key', (SELECT count(*) FROM fct_adverse_events f WHERE f.device_key IS NOT NULL AND f.device_key NOT IN (SELECT device_key FROM dim_devices WHERE device_key IS NOT NULL))
UNION ALL SELECT 'relationships_fct_adverse_events_manufacturer_key', 'relationships', 'fct_adverse_events', 'manufacturer_key', (SELECT count(*) FROM fct_adverse_events f WHERE f.manufacturer_key IS NOT NULL AND f.manufacturer_key NOT IN (SELECT manufacturer_key FROM dim_manufacturers WHERE manufacturer_key IS NOT NULL))
UNION ALL SELECT 'relationships_fct_adverse_events_event_type_key', 'relationships', 'fct_adverse_events', 'event_type_key', (SELECT count(*) FROM fct_adverse_events f WHERE f.event_type_key IS NOT NULL AND f.event_type_key NOT IN (SELECT event_type_key FROM dim_event_types WHERE event_type_key IS NOT NULL))"""

RUN_QUALITY_TESTS_SQL = "WITH " + _FACT + r""",
dim_dates AS (""" + DIM_DATES_SQL + r"""),
dim_devices AS (
  SELECT md5(m || '-' || brand_name || '-' || product_code) AS device_key, m AS manufacturer_name, brand_name,
         product_code, max(device_name) AS device_name, max(generic_name) AS generic_name,
         max(device_class) AS device_class
  FROM (SELECT *, coalesce(manufacturer_name, 'Unknown') AS m FROM stg) GROUP BY m, brand_name, product_code
),
dim_manufacturers AS (
  SELECT DISTINCT md5(coalesce(manufacturer_name, 'Unknown')) AS manufacturer_key,
         coalesce(manufacturer_name, 'Unknown') AS manufacturer_name FROM stg
),
dim_event_types AS (
  SELECT DISTINCT md5(e) AS event_type_key, e AS event_type,
         CASE WHEN lower(e) LIKE '%death%' THEN 1 WHEN lower(e) LIKE '%injury%' THEN 2
              WHEN lower(e) LIKE '%malfunction%' THEN 3 ELSE 4 END AS severity_rank
  FROM (SELECT coalesce(event_type, 'Unknown') AS e FROM stg)
),
fct_adverse_events AS (SELECT * FROM fct),
checks AS (""" + _QUALITY_CHECKS + r""")
SELECT test_name, kind, table_name, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM checks"""


_DATED = _FACT + r""",
dated AS (
  SELECT coalesce(manufacturer_name, 'Unknown') AS manufacturer_name, product_code, date_received,
         CASE WHEN regexp_full_match(json_extract_string(raw_data, '$.date_of_event'), '[0-9]{8}')
              THEN CAST(try_strptime(json_extract_string(raw_data, '$.date_of_event'), '%Y%m%d') AS DATE) END AS event_date
  FROM latest
)"""

MANUFACTURER_RESPONSE_LAG_SQL = "WITH " + _DATED + r"""
SELECT manufacturer_name, count(*) AS n_events, count(date_received - event_date) AS n_dated,
       avg(date_received - event_date) AS mean_days, CAST(median(date_received - event_date) AS DOUBLE) AS median_days,
       CAST(max(date_received - event_date) AS INTEGER) AS max_days
FROM dated GROUP BY manufacturer_name"""

BRAND_PROBLEM_SIGNALS_SQL = "WITH " + _FACT + r""",
pieces AS (
  SELECT DISTINCT event_key, brand_name, trim(t.piece, ' ') AS problem_term
  FROM star, LATERAL (SELECT unnest(string_split(product_problems, ',')) AS piece) t
  WHERE trim(t.piece, ' ') <> ''
),
cells AS (
  SELECT brand_name, problem_term, count(*) AS a,
         (SELECT count(DISTINCT event_key) FROM pieces q WHERE q.brand_name = p.brand_name) AS nb,
         (SELECT count(*) FROM pieces q WHERE q.problem_term = p.problem_term) AS nt,
         (SELECT count(DISTINCT event_key) FROM pieces) AS n
  FROM pieces p GROUP BY brand_name, problem_term
),
table4 AS (SELECT *, a::DOUBLE AS w, (nb - a)::DOUBLE AS x, (nt - a)::DOUBLE AS y, (n - nb - nt + a)::DOUBLE AS z FROM cells)
SELECT brand_name, problem_term, a AS n_both, nb AS n_brand, nt AS n_term,
       CASE WHEN y <> 0 THEN (w / (w + x)) / (y / (y + z)) END AS prr,
       CASE WHEN (w + x) * (y + z) * (w + y) * (x + z) <> 0
            THEN n::DOUBLE * (w * z - x * y) * (w * z - x * y) / ((w + x) * (y + z) * (w + y) * (x + z)) END AS chi_square
FROM table4"""

EVENT_MONTH_NOWCAST_SQL = "WITH " + _DATED + r""",
kept AS (
  SELECT product_code, year(event_date) * 12 + month(event_date) AS m, date_trunc('month', event_date)::DATE AS event_month,
         year(date_received) * 12 + month(date_received) AS seen
  FROM dated
  WHERE date_received BETWEEN DATE '2020-01-01' AND DATE '2025-12-31' AND event_date >= DATE '2024-01-01'
    AND date_received >= event_date
    AND year(date_received) * 12 + month(date_received) - year(event_date) * 12 - month(event_date) <= 12
),
factors AS (
  SELECT c.product_code, d.d,
         coalesce(count(*) FILTER (WHERE seen - m <= d.d + 1) / nullif(count(*) FILTER (WHERE seen - m <= d.d), 0)::DOUBLE, 1) AS f
  FROM kept c, range(12) d(d)
  WHERE m + d.d + 1 <= (SELECT max(seen) FROM kept) GROUP BY ALL
)
SELECT product_code, event_month, count(*) AS n_reported,
       count(*) * coalesce((SELECT product(f) FROM factors x WHERE x.product_code = k.product_code
                            AND x.d >= (SELECT max(seen) FROM kept) - k.m), 1) AS n_expected
FROM kept k GROUP BY product_code, event_month, m"""

# Each device as a report of its own, so that the staging rules name it.
REPORT_DEVICES_SQL = r"""WITH chosen AS (
  SELECT k, raw_data, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY loaded_at DESC, raw_data DESC) AS rn
    FROM (SELECT json_extract_string(raw_data, '$.mdr_report_key') AS k, raw_data, loaded_at FROM raw_reports
          WHERE json_valid(raw_data) AND json_type(raw_data) = 'OBJECT') WHERE k IS NOT NULL) WHERE rn = 1
),
elements AS (
  SELECT k, i, loaded_at, json_extract(raw_data, '$.device[' || (i - 1) || ']') AS e
  FROM chosen, LATERAL (SELECT unnest(range(1, json_array_length(raw_data, '$.device')::BIGINT + 1)) AS i) t
  WHERE json_type(raw_data, '$.device') = 'ARRAY'
),
device_reports AS (
  SELECT CAST(json_object('mdr_report_key', k || '#' || i, 'device', json_array(e)) AS VARCHAR) AS raw_data, loaded_at, '' AS source_file
  FROM elements WHERE json_type(e) = 'OBJECT'
),""" + _STAGING.replace("FROM raw_reports", "FROM device_reports") + r"""
SELECT regexp_extract(mdr_report_key, '^(.*)#', 1) AS event_key,
       CAST(regexp_extract(mdr_report_key, '#([0-9]+)$', 1) AS INTEGER) AS device_index,
       md5(coalesce(manufacturer_name, 'Unknown') || '-' || brand_name || '-' || product_code) AS device_key,
       coalesce(manufacturer_name, 'Unknown') AS manufacturer_name, brand_name, product_code
FROM stg"""

STAGING_QUALITY_THRESHOLDS_SQL = "WITH " + _STAGING + r""",
counted AS (
  SELECT unnest(['not_null_mdr_report_key', 'not_null_date_received', 'not_null_event_type', 'not_null_manufacturer_name',
                 'not_null_patient_problems', 'not_null_product_problems', 'unique_mdr_report_key', 'relationships_product_code']) AS test_name,
         unnest([count(*) - count(mdr_report_key), count(*) - count(date_received), count(*) - count(event_type),
                 count(*) - count(manufacturer_name), count(*) - count(patient_problems), count(*) - count(product_problems),
                 (SELECT count(*) FROM (SELECT 1 FROM stg WHERE mdr_report_key IS NOT NULL GROUP BY mdr_report_key HAVING count(*) > 1)),
                 count(*) FILTER (WHERE product_code NOT IN (SELECT product_code FROM product_codes))]) AS failures
  FROM stg
)
SELECT test_name, failures, failures <> 0 AS should_warn, failures > 0.01 * (SELECT count(*) FROM stg) AS should_error,
       CASE WHEN failures > 0.01 * (SELECT count(*) FROM stg) THEN 'error' WHEN failures <> 0 THEN 'warn' ELSE 'pass' END AS status
FROM counted"""
