"""Reference SQL (DuckDB dialect) stating what the metric reports return.

Tables are views named as in the warehouse (raw_json_data, landing_files,
transformed_metrics). The point records are rebuilt here with DuckDB's own
JSON functions, so a test comparing these results with the Spark jobs checks
the flattening too. Message texts are left out: their canonical JSON form is
checked by unit tests instead."""

# The latest landing run dates blank timestamps: 00:00 UTC on the first of
# the month of the latest landing.
POINTS = r"""
docs AS (
  SELECT id AS raw_id, loaded_at, file_name,
         CAST(json_content::JSON -> 'MetricDataResults' AS JSON[]) AS arr
  FROM raw_json_data),
run AS (
  SELECT CAST(date_trunc('month', max(loaded_at)) AS DATE) AS run_date FROM raw_json_data),
series AS (
  SELECT raw_id, loaded_at, file_name, i AS series_index, arr[i + 1] AS s
  FROM docs, range(coalesce(len(arr), 0)) r(i)),
series2 AS (
  SELECT *, json_extract_string(s, '$.Id') AS id,
         CAST(s -> 'Timestamps' AS JSON[]) AS ta, CAST(s -> 'Values' AS JSON[]) AS va
  FROM series),
raw_points AS (
  SELECT raw_id, loaded_at, file_name, id, json_extract_string(ta[k + 1], '$') AS t, va[k + 1] AS v
  FROM series2, range(greatest(coalesce(len(ta), 0), coalesce(len(va), 0), 1)) r(k)),
typed AS (
  SELECT *, json_type(v) AS vt, json_extract_string(v, '$') AS vs,
         CASE WHEN t IS NULL OR t = '' THEN NULL
              WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN t || 'T00:00:00+00:00'
              WHEN regexp_matches(t, '(Z|z|[+-]\d{2}(:?\d{2})?)$') THEN t
              ELSE t || '+00:00' END AS tn
  FROM raw_points),
points AS (
  SELECT raw_id, loaded_at, file_name, id,
         CAST(tn AS TIMESTAMPTZ) AS ts,
         CASE WHEN tn IS NULL THEN (SELECT run_date FROM run)
              ELSE DATE '1970-01-01' + CAST(floor((epoch(CAST(tn AS TIMESTAMPTZ)) + 25200) / 86400) AS INTEGER)
         END AS runtime_date,
         CASE WHEN vt IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(v AS DOUBLE)
              WHEN vt = 'VARCHAR' AND regexp_full_match(vs,
                '\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff]([Ii][Nn][Ii][Tt][Yy])?)\s*')
                THEN CAST(trim(vs) AS DOUBLE)
              WHEN vt = 'BOOLEAN' AND vs = 'true' THEN 1.0
              ELSE 0.0 END / 1000.0 / 60.0 AS load_time
  FROM typed)
"""

PLACEHOLDER_ROWS = f"""WITH {POINTS}
SELECT id, (SELECT run_date FROM run) AS runtime_date, count(*) FILTER (WHERE ts IS NULL)::BIGINT AS points,
       avg(CASE WHEN ts IS NULL AND NOT isnan(load_time) THEN load_time END) AS load_time
FROM points WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) FILTER (WHERE ts IS NULL) > 0
   AND count(*) FILTER (WHERE ts IS NOT NULL AND runtime_date = (SELECT run_date FROM run)) = 0"""

DAILY_MEDIAN = f"""WITH {POINTS}
SELECT id, runtime_date, median(load_time) AS median_minutes, count(*)::BIGINT AS points
FROM points WHERE id IS NOT NULL AND NOT isnan(load_time) GROUP BY id, runtime_date"""

WEEKLY_MEANS = f"""WITH {POINTS}
SELECT id, CAST(date_trunc('week', runtime_date) AS DATE) AS week_start,
       avg(CASE WHEN isnan(load_time) THEN NULL ELSE load_time END) AS load_time,
       count(*)::BIGINT AS points
FROM points WHERE id IS NOT NULL GROUP BY ALL"""

MONTHLY_MEANS = f"""WITH {POINTS}
SELECT id, CAST(date_trunc('month', runtime_date) AS DATE) AS month,
       avg(CASE WHEN isnan(load_time) THEN NULL ELSE load_time END) AS load_time,
       count(*)::BIGINT AS points
FROM points WHERE id IS NOT NULL GROUP BY ALL"""

HOURLY_PROFILE = f"""WITH {POINTS}
SELECT id, CAST(floor(((epoch(ts) + 25200) % 86400) / 3600) AS INTEGER) AS hour,
       avg(CASE WHEN isnan(load_time) THEN NULL ELSE load_time END) AS load_time,
       count(*)::BIGINT AS points
FROM points WHERE id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"""

LOAD_TIME_HISTOGRAM = f"""WITH {POINTS}
SELECT id, CAST(least(floor(load_time * 100), 100) AS INTEGER) AS bucket, count(*)::BIGINT AS points
FROM points WHERE id IS NOT NULL AND NOT isnan(load_time) GROUP BY ALL"""

LATEST_POINT = f"""WITH {POINTS},
ranked AS (SELECT id, ts, load_time, raw_id,
                  row_number() OVER (PARTITION BY id ORDER BY ts DESC, raw_id DESC,
                                     CASE WHEN isnan(load_time) THEN 1 ELSE 0 END DESC,
                                     load_time DESC) AS rn
           FROM points WHERE id IS NOT NULL AND ts IS NOT NULL)
SELECT id, ts, load_time, raw_id FROM ranked WHERE rn = 1"""

DUPLICATE_POINTS = f"""WITH {POINTS}
SELECT id, ts, count(*)::BIGINT AS occurrences, count(DISTINCT raw_id)::BIGINT AS documents,
       count(DISTINCT load_time)::BIGINT AS distinct_values
FROM points WHERE id IS NOT NULL AND ts IS NOT NULL GROUP BY id, ts HAVING count(*) >= 2"""

LATE_POINTS = f"""WITH {POINTS}
SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS run_month, id, count(*)::BIGINT AS late_points,
       min(runtime_date) AS earliest_date
FROM points
WHERE id IS NOT NULL AND ts IS NOT NULL
  AND runtime_date < CAST(date_trunc('month', loaded_at) - INTERVAL 1 MONTH AS DATE)
GROUP BY ALL"""

DUPLICATE_LANDINGS = """
SELECT file_name, count(*)::BIGINT AS landings, count(DISTINCT json_content)::BIGINT AS versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM raw_json_data GROUP BY file_name HAVING count(*) >= 2"""

DISTINCT_DOCUMENTS = """
SELECT min(id) AS id, json_content, count(*)::BIGINT AS landings FROM raw_json_data GROUP BY json_content"""

DOCUMENT_PROFILE = r"""
WITH docs AS (
  SELECT id AS raw_id, CAST(json_content::JSON -> 'MetricDataResults' AS JSON[]) AS arr FROM raw_json_data),
series AS (
  SELECT raw_id, arr[i + 1] AS s FROM docs, range(coalesce(len(arr), 0)) r(i)),
s2 AS (
  SELECT raw_id, json_extract_string(s, '$.Id') AS id,
         CAST(s -> 'Timestamps' AS JSON[]) AS ta, CAST(s -> 'Values' AS JSON[]) AS va FROM series),
per_series AS (
  SELECT raw_id, id, coalesce(len(ta), 0) AS nt, coalesce(len(va), 0) AS nv,
         (SELECT count(*) FROM unnest(ta) u(x) WHERE json_extract_string(x, '$') IS NULL
                                                 OR json_extract_string(x, '$') = '') AS blanks,
         (SELECT count(*) FROM unnest(va) u(x)
          WHERE x IS NULL OR json_type(x) = 'NULL'
             OR NOT (json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                     OR (json_type(x) = 'VARCHAR' AND regexp_full_match(json_extract_string(x, '$'),
                '\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff]([Ii][Nn][Ii][Tt][Yy])?)\s*'))))
           AS bad,
         (SELECT count(*) FROM unnest(va) u(x)
          WHERE json_type(x) = 'VARCHAR' AND json_extract_string(x, '$') = 'NaN') AS nans
  FROM s2)
SELECT d.raw_id, count(p.raw_id)::INTEGER AS series,
       count(p.raw_id) FILTER (WHERE p.id IS NULL)::INTEGER AS series_without_id,
       count(p.raw_id) FILTER (WHERE p.nt = 0 AND p.nv = 0)::INTEGER AS empty_series,
       count(p.raw_id) FILTER (WHERE p.nt <> p.nv)::INTEGER AS length_mismatches,
       coalesce(sum(p.blanks), 0)::INTEGER AS blank_timestamps,
       coalesce(sum(p.bad), 0)::INTEGER AS bad_values,
       coalesce(sum(p.nans), 0)::INTEGER AS nan_values
FROM docs d LEFT JOIN per_series p USING (raw_id) GROUP BY d.raw_id"""

FILE_LISTING = r"""
SELECT file_path,
       TRY_CAST(regexp_extract(file_path, '(^|/)run=(\d{4}-\d{2}-\d{2})(/|$)', 2) AS DATE) AS run_date,
       coalesce(regexp_full_match(folder, 'inbox/run=\d{4}-\d{2}-\d{2}')
                AND lower(file_name) LIKE '%.json', FALSE) AS selected
FROM landing_files"""

# Selected landing files that must not land, with the first rule each breaks.
# Bare NaN or Infinity tokens are not JSON.
FILE_PROBLEMS = r"""
WITH sel AS (
  SELECT file_path, content FROM landing_files
  WHERE regexp_full_match(folder, 'inbox/run=\d{4}-\d{2}-\d{2}') AND lower(file_name) LIKE '%.json'),
parsed AS (
  SELECT file_path, content,
         json_valid(content) AND NOT regexp_matches(
           regexp_replace(content, '"(\\.|[^"\\])*"', '""', 'g'), '(^|[^A-Za-z])(NaN|-?Infinity)([^A-Za-z]|$)')
           AS valid
  FROM sel),
typed AS (
  SELECT file_path, content, valid,
         CASE WHEN valid THEN json_type(content::JSON) END AS top,
         CASE WHEN valid THEN json_extract(content::JSON, '$.MetricDataResults') END AS mdr,
         CASE WHEN valid THEN json_exists(content::JSON, '$.MetricDataResults') END AS has_mdr
  FROM parsed),
elements AS (
  SELECT file_path, unnest(CAST(mdr AS JSON[])) AS e
  FROM typed WHERE top = 'OBJECT' AND json_type(mdr) = 'ARRAY'),
element_checks AS (
  SELECT file_path,
         bool_or(json_type(e) <> 'OBJECT'
                 OR coalesce(json_type(e -> 'Timestamps') NOT IN ('NULL', 'ARRAY'), FALSE)
                 OR coalesce(json_type(e -> 'Values') NOT IN ('NULL', 'ARRAY'), FALSE)) AS bad_series
  FROM elements GROUP BY file_path),
stamps AS (
  SELECT file_path, unnest(CAST(e -> 'Timestamps' AS JSON[])) AS t
  FROM elements WHERE json_type(e) = 'OBJECT' AND json_type(e -> 'Timestamps') = 'ARRAY'),
stamp_checks AS (
  SELECT file_path, bool_or(NOT (
      json_type(t) = 'NULL'
      OR (json_type(t) = 'VARCHAR' AND (
            json_extract_string(t, '$') = ''
            OR (regexp_full_match(json_extract_string(t, '$'),
                  '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|z|[+-]\d{2}(:?\d{2})?)?)?')
                AND TRY_CAST(json_extract_string(t, '$') AS TIMESTAMPTZ) IS NOT NULL))))) AS bad_stamp
  FROM stamps GROUP BY file_path)
SELECT file_path, problem FROM (
  SELECT t.file_path,
         CASE WHEN regexp_full_match(t.content, '\s*') THEN 'empty'
              WHEN NOT t.valid THEN 'not_json'
              WHEN t.top <> 'OBJECT' THEN 'not_object'
              WHEN t.has_mdr AND coalesce(json_type(t.mdr), 'NULL') <> 'ARRAY' THEN 'bad_series_list'
              WHEN coalesce(ec.bad_series, FALSE) THEN 'bad_series'
              WHEN coalesce(sc.bad_stamp, FALSE) THEN 'bad_timestamp' END AS problem
  FROM typed t LEFT JOIN element_checks ec USING (file_path) LEFT JOIN stamp_checks sc USING (file_path))
WHERE problem IS NOT NULL"""

# The rolled-up daily table without its messages: the day means of all landed
# documents, upserted over the prior daily table (whose same-key rows are copies).
DAILY_TABLE = POINTS + r""",
produced AS (
  SELECT id, runtime_date, avg(CASE WHEN isnan(load_time) THEN NULL ELSE load_time END) AS load_time
  FROM points WHERE id IS NOT NULL GROUP BY id, runtime_date),
prior AS (SELECT DISTINCT id, runtime_date, load_time FROM transformed_metrics),
base AS (
  SELECT * FROM produced
  UNION ALL
  SELECT p.* FROM prior p
  WHERE NOT EXISTS (SELECT 1 FROM produced q WHERE q.id = p.id AND q.runtime_date = p.runtime_date))
"""

TRAILING_AVERAGE = f"""WITH {DAILY_TABLE}
SELECT id, runtime_date, load_time, avg(load_time) OVER w AS trailing_7d,
       count(load_time) OVER w::INTEGER AS days_in_window
FROM base
WINDOW w AS (PARTITION BY id ORDER BY runtime_date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

DAILY_ANOMALIES = f"""WITH {DAILY_TABLE},
scored AS (
  SELECT id, runtime_date, load_time, median(load_time) OVER w AS baseline, count(load_time) OVER w AS n
  FROM base WHERE load_time IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY runtime_date
               RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING))
SELECT id, runtime_date, load_time, baseline,
       CASE WHEN baseline = 0 THEN NULL ELSE load_time / baseline END AS ratio
FROM scored WHERE n >= 7 AND load_time > 2 * baseline"""

TOP_SLOWEST_DAYS = f"""WITH {DAILY_TABLE}
SELECT id, rank, runtime_date, load_time FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_time DESC, runtime_date)::INTEGER AS rank
  FROM base WHERE load_time IS NOT NULL)
WHERE rank <= 3"""

COVERAGE_GAPS = f"""WITH {DAILY_TABLE},
days AS (SELECT DISTINCT id, runtime_date FROM base),
prev AS (SELECT id, runtime_date, lag(runtime_date) OVER (PARTITION BY id ORDER BY runtime_date) AS p FROM days)
SELECT id, p + 1 AS gap_start, runtime_date - 1 AS gap_end, (runtime_date - p - 1)::INTEGER AS days
FROM prev WHERE runtime_date - p > 1"""

DAILY_RULE_VIOLATIONS = f"""WITH {DAILY_TABLE}
SELECT 'duplicate_key' AS rule, 'id, runtime_date' AS "column",
       (SELECT count(*) FROM (SELECT id, runtime_date FROM base GROUP BY ALL HAVING count(*) > 1))::BIGINT
         AS violations
UNION ALL SELECT 'not_null', 'id', count(*) FILTER (WHERE id IS NULL) FROM base
UNION ALL SELECT 'not_null', 'runtime_date', count(*) FILTER (WHERE runtime_date IS NULL) FROM base
UNION ALL SELECT 'max_length', 'id', count(*) FILTER (WHERE length(id) > 50) FROM base"""

STAGE_COUNTS = f"""WITH {DAILY_TABLE}
SELECT 'documents' AS stage, (SELECT count(*) FROM raw_json_data)::BIGINT AS rows
UNION ALL SELECT 'series', (SELECT count(*) FROM series)::BIGINT
UNION ALL SELECT 'points', (SELECT count(*) FROM points)::BIGINT
UNION ALL SELECT 'points_with_id', (SELECT count(*) FROM points WHERE id IS NOT NULL)::BIGINT
UNION ALL SELECT 'daily_rows', (SELECT count(*) FROM produced)::BIGINT
UNION ALL SELECT 'table_rows', (SELECT count(*) FROM base)::BIGINT"""

# Every metric of every warning, over all its points, split by whether the
# point's document carries the warning.
MESSAGE_IMPACT = f"""WITH {POINTS},
notes AS (
  SELECT DISTINCT raw_id, json_extract_string(m, '$.Description') AS description
  FROM (SELECT id AS raw_id, unnest(CAST(json_content::JSON -> 'Messages' AS JSON[])) AS m
        FROM raw_json_data WHERE json_type(json_content, '$.Messages') = 'ARRAY')
  WHERE json_type(m, '$.Description') = 'VARCHAR'),
used AS (SELECT raw_id, id, load_time FROM points WHERE id IS NOT NULL AND NOT isnan(load_time)),
pairs AS (SELECT DISTINCT description, id FROM notes JOIN used USING (raw_id))
SELECT p.description, p.id, count(DISTINCT n.raw_id)::BIGINT AS documents,
       avg(u.load_time) FILTER (WHERE n.raw_id IS NOT NULL) AS load_time_with,
       avg(u.load_time) FILTER (WHERE n.raw_id IS NULL) AS load_time_without
FROM pairs p JOIN used u ON u.id = p.id
LEFT JOIN notes n ON n.raw_id = u.raw_id AND n.description = p.description
GROUP BY p.description, p.id"""
