"""Expected-result SQL (DuckDB dialect) for queries that plain SQL over the input
tables can state.  Each statement reads the input tables as views under
their own names; tests compare every query listed here with its SQL."""

from __future__ import annotations

# Newest logged backtest summary.
LATEST_MODEL_METRICS_SQL = """
SELECT metric_id, created_at, run_id, n_folds, mean_auc, mean_precision, mean_recall
FROM backtest_log ORDER BY created_at DESC, metric_id DESC LIMIT 1
"""

# Newest logged signal, or a WAIT default for an empty log.
LATEST_SIGNAL_SQL = """
SELECT * FROM (SELECT signal, probability, threshold, features, created_at
               FROM signal_log ORDER BY created_at DESC, signal_id DESC LIMIT 1)
UNION ALL
SELECT 'WAIT', CAST(0.0 AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS VARCHAR), CAST(NULL AS TIMESTAMPTZ)
WHERE NOT EXISTS (SELECT 1 FROM signal_log)
"""

# Logged signals re-derived at threshold 0.65.
SIGNAL_RULE_SQL = """
SELECT signal_id, round_even(probability, 4) AS probability, CAST(0.65 AS DOUBLE) AS threshold,
       CASE WHEN probability >= 0.65 THEN 'BUY' ELSE 'WAIT' END AS signal,
       signal AS logged_signal,
       signal = CASE WHEN probability >= 0.65 THEN 'BUY' ELSE 'WAIT' END AS agrees
FROM signal_log WHERE probability IS NOT NULL
"""

# One row per logged signal content, the smallest id.
DEDUP_SIGNAL_LOG_SQL = """
SELECT signal_id, created_at, signal, probability, threshold, features FROM (
  SELECT *, row_number() OVER (PARTITION BY created_at, signal, probability, threshold, features
                               ORDER BY signal_id) AS rn
  FROM signal_log) WHERE rn = 1
"""

# Rows where the signal turns to BUY.
BUY_SIGNAL_ALERTS_SQL = """
SELECT signal_id, created_at, probability,
       CAST(floor(coalesce(probability, 0.0) * 100 + 0.5) AS INTEGER) AS confidence_pct
FROM (SELECT *, lag(signal) OVER (ORDER BY created_at, signal_id) AS prev FROM signal_log)
WHERE signal = 'BUY' AND (prev IS NULL OR prev <> 'BUY')
"""

# Rows breaking each serving rule.
CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'published_prices' AS table_name, 'not_null' AS rule,
       CAST(count(*) FILTER (WHERE region IS NULL OR grade IS NULL OR price_usd IS NULL OR ingested_at IS NULL)
            AS BIGINT) AS violations FROM published_prices
UNION ALL
SELECT 'published_prices', 'grade_allowed',
       CAST(count(*) FILTER (WHERE grade IS NOT NULL AND grade NOT IN ('regular', 'midgrade', 'premium')) AS BIGINT)
FROM published_prices
UNION ALL
SELECT 'published_prices', 'unique_series_period', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (
  SELECT count(*) AS n FROM published_prices WHERE period IS NOT NULL GROUP BY series, period HAVING count(*) > 1)
UNION ALL
SELECT 'signal_log', 'not_null',
       CAST(count(*) FILTER (WHERE created_at IS NULL OR signal IS NULL OR probability IS NULL OR threshold IS NULL)
            AS BIGINT) FROM signal_log
UNION ALL
SELECT 'signal_log', 'signal_allowed',
       CAST(count(*) FILTER (WHERE signal IS NOT NULL AND signal NOT IN ('BUY', 'WAIT')) AS BIGINT) FROM signal_log
UNION ALL
SELECT 'signal_log', 'probability_range',
       CAST(count(*) FILTER (WHERE probability < 0 OR probability > 1 OR isnan(probability)) AS BIGINT)
FROM signal_log
"""

# Highest price per grade and week of the gulf-coast region.
PRICE_PIVOT_SQL = """
SELECT period,
       max(price_usd) FILTER (WHERE grade = 'regular') AS regular,
       max(price_usd) FILTER (WHERE grade = 'midgrade') AS midgrade,
       max(price_usd) FILTER (WHERE grade = 'premium') AS premium
FROM published_prices WHERE region = 'gulf-coast' AND period IS NOT NULL GROUP BY period
"""

# Weeks of gulf-coast prices and the newest one.
PRICE_COVERAGE_SQL = """
SELECT CAST(count(DISTINCT period) AS BIGINT) AS n_periods, max(period) AS latest_period
FROM published_prices WHERE region = 'gulf-coast'
"""

# Newest published price of every region and grade.
LATEST_PRICE_PER_GRADE_SQL = """
SELECT region, grade, period, price_usd, series FROM (
  SELECT *, row_number() OVER (PARTITION BY region, grade
                               ORDER BY period DESC, ingested_at DESC, price_row_id ASC) AS rn
  FROM published_prices WHERE period IS NOT NULL) WHERE rn = 1
"""

# First nine published rows by period descending (nulls first).
LATEST_PRICES_TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY period DESC NULLS FIRST, ingested_at DESC, price_row_id ASC) AS INTEGER)
         AS rank, period, price_usd, grade, region, series
FROM published_prices
ORDER BY period DESC NULLS FIRST, ingested_at DESC, price_row_id ASC LIMIT 9
"""

# Regular gulf-coast prices of the 90 days before the newest published week.
PRICE_HISTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY period, price_row_id) AS INTEGER) AS seq, period, price_usd, grade, region
FROM published_prices
WHERE region = 'gulf-coast' AND grade = 'regular' AND period IS NOT NULL
  AND period >= (SELECT max(period) FROM published_prices) - INTERVAL 90 DAY
"""

# Storm of the nearest header at or above each best-track line.
HEADER_FILL_FORWARD_SQL = """
WITH fields AS (
  SELECT file_name, line_no,
         list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')) AS f
  FROM track_lines),
flagged AS (
  SELECT file_name, line_no, f,
         len(f) >= 3 AND substr(f[1], 1, 2) IN ('AL', 'EP', 'CP') AS is_header FROM fields)
SELECT file_name, line_no, is_header,
       last_value(CASE WHEN is_header THEN f[1] END IGNORE NULLS)
         OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS storm_id,
       last_value(CASE WHEN is_header THEN CASE WHEN f[2] = '' THEN 'UNNAMED' ELSE f[2] END END IGNORE NULLS)
         OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS storm_name
FROM flagged
"""

# -- price responses -----------------------------------------------------------
# Shared steps: every element of readable bodies, and parsed price rows.
_PRICE_ELEMENTS = r"""
price_elements AS (
  SELECT payload_id, series_id, region, source_url, fetched_at,
         e->>'period' AS period, e->>'value' AS value
  FROM (SELECT *, unnest(try(CAST(json_extract(body, '$.response.data') AS JSON[]))) AS e
        FROM price_payloads)),
price_rows AS (
  SELECT e.payload_id, e.period, e.series_id AS series, e.region, s.grade,
         TRY_CAST(regexp_replace(e.value, '^\s+|\s+$', '', 'g') AS DOUBLE) AS price_usd,
         e.source_url, e.fetched_at AS ingested_at
  FROM price_elements e LEFT JOIN price_series s ON s.series_id = e.series_id
  WHERE regexp_full_match(regexp_replace(e.value, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))"""

_CLEAN_PRICES = _PRICE_ELEMENTS + r""",
typed_prices AS (
  SELECT series, TRY_CAST(regexp_replace(period, '^\s+|\s+$', '', 'g') AS DATE) AS period, region, grade,
         price_usd, source_url, ingested_at, payload_id
  FROM price_rows
  WHERE regexp_full_match(regexp_replace(period, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
clean_prices AS (
  SELECT series, period, region, grade, price_usd, source_url, ingested_at, payload_id FROM (
    SELECT *, row_number() OVER (PARTITION BY series, period
                                 ORDER BY ingested_at DESC, payload_id DESC, price_usd DESC) AS rn
    FROM typed_prices WHERE period IS NOT NULL AND price_usd > 0 AND NOT isnan(price_usd))
  WHERE rn = 1),
changes AS (
  SELECT series, period, price_usd, lag(price_usd) OVER w AS prev_price,
         (price_usd - lag(price_usd) OVER w) / lag(price_usd) OVER w AS price_pct_change,
         lead(period) OVER w AS next_period
  FROM clean_prices WINDOW w AS (PARTITION BY series ORDER BY period))"""

# One raw row per reported period with a decimal value.
PRICE_PAYLOAD_PARSE_SQL = "WITH" + _PRICE_ELEMENTS + """
SELECT payload_id, period, series, region, grade, price_usd, source_url, ingested_at FROM price_rows
"""

# One row per series and week: valid date, positive price, newest ingest wins.
CLEAN_PRICES_SQL = "WITH" + _CLEAN_PRICES + """
SELECT * FROM clean_prices
"""

# Week-on-week change per series.
PRICE_PCT_CHANGE_SQL = "WITH" + _CLEAN_PRICES + """
SELECT series, period, price_usd, prev_price, price_pct_change FROM changes
"""

# Spike label: change above 3%.
SPIKE_LABEL_SQL = "WITH" + _CLEAN_PRICES + """
SELECT series, period, price_usd, price_pct_change,
       CAST(CASE WHEN price_pct_change > 0.03 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM changes
"""

# Next row's spike label; null on each series' last row.
NEXT_WEEK_SPIKE_LABEL_SQL = "WITH" + _CLEAN_PRICES + """
SELECT series, period, price_pct_change,
       CAST(CASE WHEN next_period IS NULL THEN NULL
                 WHEN lead(price_pct_change) OVER (PARTITION BY series ORDER BY period) > 0.03 THEN 1
                 ELSE 0 END AS INTEGER) AS next_label
FROM changes
"""

# Newest 104 distinct valid periods per series, whatever the value.
RECENT_N_PER_SERIES_SQL = "WITH" + _PRICE_ELEMENTS + r""",
periods AS (
  SELECT DISTINCT series_id AS series, TRY_CAST(regexp_replace(period, '^\s+|\s+$', '', 'g') AS DATE) AS period
  FROM price_elements
  WHERE regexp_full_match(regexp_replace(period, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
SELECT series, period, CAST(rank AS INTEGER) AS rank FROM (
  SELECT series, period, row_number() OVER (PARTITION BY series ORDER BY period DESC) AS rank
  FROM periods WHERE period IS NOT NULL)
WHERE rank <= 104
"""

# -- best-track lines ------------------------------------------------------------
_TRACK_ROWS = r"""
fields AS (
  SELECT file_name, line_no,
         list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f
  FROM track_lines),
flagged AS (
  SELECT file_name, line_no, f, len(f) >= 3 AND substr(f[1], 1, 2) IN ('AL', 'EP', 'CP') AS is_header
  FROM fields),
filled AS (
  SELECT *,
         last_value(CASE WHEN is_header THEN f[1] END IGNORE NULLS)
           OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS storm_id,
         last_value(CASE WHEN is_header THEN CASE WHEN f[2] = '' THEN 'UNNAMED' ELSE f[2] END END IGNORE NULLS)
           OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS storm_name
  FROM flagged),
track_rows AS (
  SELECT file_name, line_no, storm_id, storm_name, f[4] AS status,
         f[1] || ' ' || CASE WHEN length(f[2]) >= 4 THEN f[2] ELSE lpad(f[2], 4, '0') END AS pub_date,
         f[5] AS lat, f[6] AS lon, f[7] AS wind_speed_kt,
         TIMESTAMPTZ '2031-01-01 00:00:00+00' AS ingested_at
  FROM filled WHERE NOT is_header AND len(f) >= 7 AND storm_id IS NOT NULL AND f[7] <> '-999'),
typed_track AS (
  SELECT *,
         CASE WHEN regexp_full_match(pub_date, '[0-9]{8} [0-9]{4}') THEN try_strptime(pub_date, '%Y%m%d %H%M') END
           AS pub_ts,
         CASE WHEN contains(lat, 'S') OR regexp_matches(lat, '^\s*-') THEN -1 ELSE 1 END
           * TRY_CAST(NULLIF(regexp_extract(lat, '[0-9.]+'), '') AS DOUBLE) AS lat_deg,
         CASE WHEN contains(lon, 'W') OR regexp_matches(lon, '^\s*-') THEN -1 ELSE 1 END
           * TRY_CAST(NULLIF(regexp_extract(lon, '[0-9.]+'), '') AS DOUBLE) AS lon_deg,
         CASE WHEN regexp_full_match(regexp_replace(wind_speed_kt, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(wind_speed_kt, '^\s+|\s+$', '', 'g') AS INTEGER) END AS wind
  FROM track_rows)"""

# One raw row per track line with its storm header (as_of 2031-01-01 UTC).
BEST_TRACK_PARSE_SQL = "WITH" + _TRACK_ROWS + """
SELECT file_name, line_no, storm_id, storm_name, status, pub_date, lat, lon, wind_speed_kt, ingested_at
FROM track_rows
"""

# Signed degrees of each track position.
COMPASS_TO_DEGREES_SQL = "WITH" + _TRACK_ROWS + """
SELECT file_name, line_no, lat AS lat_text, lon AS lon_text, lat_deg AS lat, lon_deg AS lon FROM typed_track
"""

# Instant of each distinct compact date-time text.
COMPACT_TIMESTAMP_SQL = "WITH" + _TRACK_ROWS + """
SELECT DISTINCT pub_date AS pub_date_text, pub_ts AS pub_date FROM typed_track
"""

# One row per storm and time: the greatest (file_name, line_no) wins.
CLEAN_BEST_TRACK_SQL = "WITH" + _TRACK_ROWS + """
SELECT storm_id, storm_name, status, pub_ts AS pub_date, lat_deg AS lat, lon_deg AS lon, wind AS wind_speed_kt,
       file_name, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY storm_id, pub_ts ORDER BY file_name DESC, line_no DESC) AS rn
  FROM typed_track WHERE pub_ts IS NOT NULL)
WHERE rn = 1
"""

# -- weather ---------------------------------------------------------------------
_WEATHER = r"""
weather AS (
  SELECT p.payload_id, s.site_name, s.region, s.utc_offset_min, p.observed_at, p.body,
         coalesce(try(json_type(p.body)) = 'OBJECT', false) AS ok
  FROM weather_payloads p LEFT JOIN weather_sites s ON lower(s.site_name) = lower(p.site_name)),
parsed AS (
  SELECT payload_id, site_name, region, utc_offset_min, observed_at, ok,
         CASE WHEN ok THEN coalesce(TRY_CAST(json_extract_string(body, '$.current.weather_code') AS INTEGER), 0)
         END AS weather_code,
         CASE WHEN ok THEN coalesce(TRY_CAST(json_extract_string(body, '$.current.is_day') AS INTEGER), 1) END AS is_day,
         CASE WHEN ok THEN TRY_CAST(json_extract_string(body, '$.current.temperature_2m') AS DOUBLE) END
           AS temperature_c,
         CASE WHEN ok THEN try_strptime(json_extract_string(body, '$.current.time'), '%Y-%m-%dT%H:%M') END
           AS local_time,
         CASE WHEN ok THEN try_strptime(json_extract_string(body, '$.daily.sunrise[0]'), '%Y-%m-%dT%H:%M') END
           AS sunrise,
         CASE WHEN ok THEN try_strptime(json_extract_string(body, '$.daily.sunset[0]'), '%Y-%m-%dT%H:%M') END
           AS sunset
  FROM weather),
summary AS (
  SELECT *,
         CASE WHEN NOT ok THEN 'clear' WHEN weather_code = 0 THEN 'clear' WHEN weather_code <= 3 THEN 'partly_cloudy'
              WHEN weather_code <= 48 THEN 'cloudy' WHEN weather_code <= 82 THEN 'rain'
              WHEN weather_code >= 95 THEN 'storm' ELSE 'cloudy' END AS category,
         CASE WHEN ok THEN
                CASE WHEN sunrise IS NULL OR sunset IS NULL THEN CASE WHEN is_day = 1 THEN 'day' ELSE 'night' END
                     WHEN local_time >= sunrise - INTERVAL 40 MINUTE AND local_time < sunrise + INTERVAL 40 MINUTE
                       THEN 'dawn'
                     WHEN local_time >= sunset - INTERVAL 40 MINUTE AND local_time < sunset + INTERVAL 40 MINUTE
                       THEN 'dusk'
                     WHEN is_day = 1 THEN 'day' ELSE 'night' END
              ELSE CASE WHEN hour(timezone('UTC', observed_at) + to_minutes(coalesce(utc_offset_min, 0)))
                             BETWEEN 6 AND 19 THEN 'day' ELSE 'night' END
         END AS phase,
         CAST(floor(temperature_c * 9 / 5 + 32 + 0.5) AS INTEGER) AS temp_f
  FROM parsed),
labelled AS (
  SELECT *, CASE category
              WHEN 'clear' THEN CASE phase WHEN 'night' THEN 'Clear Night' WHEN 'dawn' THEN 'Sunrise'
                                           WHEN 'dusk' THEN 'Sunset' ELSE 'Clear' END
              WHEN 'partly_cloudy' THEN 'Partly Cloudy' WHEN 'cloudy' THEN 'Overcast' WHEN 'rain' THEN 'Rain'
              WHEN 'storm' THEN 'Thunderstorm' END AS label
  FROM summary)"""

# Current fields of each weather response with its site.
WEATHER_PAYLOAD_PARSE_SQL = "WITH" + _WEATHER + """
SELECT payload_id, site_name, region, utc_offset_min, observed_at, ok, weather_code, is_day, temperature_c,
       local_time, sunrise, sunset FROM parsed
"""

# Display category of each observation.
WEATHER_CATEGORY_SQL = "WITH" + _WEATHER + """
SELECT payload_id, weather_code, category FROM summary
"""

# Dawn, dusk, day or night of each observation.
DAY_PHASE_SQL = "WITH" + _WEATHER + """
SELECT payload_id, phase FROM summary
"""

# Label and whole Fahrenheit of each observation.
WEATHER_SUMMARY_SQL = "WITH" + _WEATHER + """
SELECT payload_id, category, phase, label, temp_f FROM labelled
"""

# Newest observation of each site.
WEATHER_CONDITIONS_SQL = "WITH" + _WEATHER + """
SELECT site_name, region, observed_at, category, phase, label, temp_f FROM (
  SELECT *, row_number() OVER (PARTITION BY site_name ORDER BY observed_at DESC, payload_id DESC) AS rn
  FROM labelled WHERE site_name IS NOT NULL)
WHERE rn = 1
"""

# -- facilities ------------------------------------------------------------------
# One valid current row per facility.
CLEAN_FACILITIES_SQL = """
SELECT refinery_id, name, state, CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon,
       CAST(capacity_bpd AS DOUBLE) AS capacity_bpd, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY refinery_id
                               ORDER BY loaded_at DESC, capacity_bpd DESC, name ASC NULLS LAST,
                                        state ASC NULLS FIRST, lat ASC NULLS FIRST, lon ASC NULLS FIRST) AS rn
  FROM facilities WHERE capacity_bpd IS NOT NULL AND NOT isnan(capacity_bpd) AND capacity_bpd > 0)
WHERE rn = 1
"""

# Facility count and total capacity (1.0 when none or zero).
TOTAL_CAPACITY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_facilities,
       CASE WHEN sum(capacity_bpd) IS NULL OR sum(capacity_bpd) = 0 THEN 1.0 ELSE sum(capacity_bpd) END
         AS total_capacity
FROM (""" + CLEAN_FACILITIES_SQL + """)
"""

# Facility list as raw rows with source and load time.
FACILITY_LOAD_SQL = """
SELECT refinery_id, name, state, lat, lon, capacity_bpd, 'facility_list' AS source, loaded_at AS ingested_at
FROM facilities
"""

# Great-circle distance of every valid facility to every weather site
# (h capped at 1; null when a coordinate is null).
HAVERSINE_KM_SQL = """
SELECT refinery_id, site_name,
       2 * 6371.0 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)) AS distance_km FROM (
  SELECT f.refinery_id, s.site_name,
         pow(sin((radians(s.lat) - radians(f.lat)) / 2), 2)
           + cos(radians(f.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lon) - radians(f.lon)) / 2), 2) AS h
  FROM (""" + CLEAN_FACILITIES_SQL + """) f, weather_sites s)
"""

# Facility coordinates in Web Mercator metres.
WEB_MERCATOR_SQL = """
SELECT refinery_id, lat, lon, 6378137.0 * radians(lon) AS x, 6378137.0 * ln(tan(pi() / 4 + radians(lat) / 2)) AS y
FROM (""" + CLEAN_FACILITIES_SQL + """)
"""

# Track lines kept by the parse but for a '-999' wind, and price elements
# whose value is null or not a decimal number.
MISSING_VALUE_FILTER_SQL = "WITH" + _TRACK_ROWS + "," + _PRICE_ELEMENTS + r"""
SELECT 'track' AS source, concat_ws(':', file_name, CAST(line_no AS VARCHAR)) AS ref, 'missing_wind' AS reason
FROM filled WHERE NOT is_header AND len(f) >= 7 AND storm_id IS NOT NULL AND f[7] = '-999'
UNION ALL
SELECT 'price', concat_ws(':', CAST(payload_id AS VARCHAR), coalesce(period, '')),
       CASE WHEN value IS NULL THEN 'null_value' ELSE 'not_numeric' END
FROM price_elements
WHERE value IS NULL
   OR NOT regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
"""


# Mean of each clean price row and the up to six rows before it in its series.
ROLLING_PRICE_MEAN_SQL = "WITH" + _CLEAN_PRICES + """
SELECT series, period, price_usd,
       avg(price_usd) OVER (PARTITION BY series ORDER BY period ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
         AS price_7d_avg
FROM clean_prices
"""

# Each (series, week) once: the earliest ingested valid candidate, ties to
# the smaller payload id.
FIRST_PRICE_PER_WEEK_SQL = "WITH" + _CLEAN_PRICES + """
SELECT series, period, region, grade, price_usd, ingested_at, payload_id FROM (
  SELECT *, row_number() OVER (PARTITION BY series, period
                               ORDER BY ingested_at ASC, payload_id ASC, price_usd ASC) AS rn
  FROM typed_prices WHERE period IS NOT NULL AND price_usd > 0 AND NOT isnan(price_usd))
WHERE rn = 1
"""


ORACLE_SQL: dict[str, str] = {
    "latest_model_metrics": LATEST_MODEL_METRICS_SQL,
    "latest_signal": LATEST_SIGNAL_SQL,
    "signal_rule": SIGNAL_RULE_SQL,
    "dedup_by_key": DEDUP_SIGNAL_LOG_SQL,
    "buy_signal_alerts": BUY_SIGNAL_ALERTS_SQL,
    "constraint_violations": CONSTRAINT_VIOLATIONS_SQL,
    "price_pivot": PRICE_PIVOT_SQL,
    "price_coverage": PRICE_COVERAGE_SQL,
    "latest_price_per_grade": LATEST_PRICE_PER_GRADE_SQL,
    "latest_prices_top_k": LATEST_PRICES_TOP_K_SQL,
    "price_history": PRICE_HISTORY_SQL,
    "header_fill_forward": HEADER_FILL_FORWARD_SQL,
    "price_payload_parse": PRICE_PAYLOAD_PARSE_SQL,
    "clean_prices": CLEAN_PRICES_SQL,
    "recent_n_per_series": RECENT_N_PER_SERIES_SQL,
    "best_track_parse": BEST_TRACK_PARSE_SQL,
    "compass_to_degrees": COMPASS_TO_DEGREES_SQL,
    "compact_timestamp": COMPACT_TIMESTAMP_SQL,
    "clean_best_track": CLEAN_BEST_TRACK_SQL,
    "weather_payload_parse": WEATHER_PAYLOAD_PARSE_SQL,
    "weather_category": WEATHER_CATEGORY_SQL,
    "day_phase": DAY_PHASE_SQL,
    "weather_summary": WEATHER_SUMMARY_SQL,
    "weather_conditions": WEATHER_CONDITIONS_SQL,
    "clean_facilities": CLEAN_FACILITIES_SQL,
    "total_capacity": TOTAL_CAPACITY_SQL,
    "facility_load": FACILITY_LOAD_SQL,
    "haversine_km": HAVERSINE_KM_SQL,
    "web_mercator": WEB_MERCATOR_SQL,
    "missing_value_filter": MISSING_VALUE_FILTER_SQL,
    "best_track_ingest": BEST_TRACK_PARSE_SQL,
    "price_ingest": PRICE_PAYLOAD_PARSE_SQL,
    "stream_price_dedup": FIRST_PRICE_PER_WEEK_SQL,
    "stream_buy_alerts": BUY_SIGNAL_ALERTS_SQL,
}
