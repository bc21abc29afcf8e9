"""Independent SQL statements of what the warehouse queries return, for cross-checking.

They are written for DuckDB over the source tables registered as views under their own
names (place_records, category_taxonomy, record_files), and state each result directly
in SQL rather than through this package's code. Opaque keys are computed the same way
as ``geomarts.functions.keys.surrogate_key``.
"""

from __future__ import annotations

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def _coord(col: str) -> str:
    t = f"trim({col}, {_WS})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND abs(TRY_CAST({t} AS DOUBLE)) < 1e7 THEN TRY_CAST({t} AS DOUBLE) + 0.0 END)"
    )


def _date(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND TRY_CAST(substr({col}, 1, 4) AS INTEGER) BETWEEN 1000 AND 2100 THEN TRY_CAST({col} AS DATE) END)"
    )


def _label(index: str, step: str = "0.2") -> str:
    return f"regexp_replace(CAST({index} * {step}::DOUBLE AS VARCHAR), '\\.0$', '')"


def _key(*parts: str) -> str:
    enc = " || ".join(
        f"(CASE WHEN {p} IS NULL THEN 'N' ELSE 'S' || strlen(CAST({p} AS VARCHAR)) || ':' || CAST({p} AS VARCHAR) END)"
        for p in parts
    )
    return f"md5({enc})"


def _pct(part: str, whole: str) -> str:
    return (
        f"(CASE WHEN {whole} > 0 THEN (sign({part}) * ((2 * abs({part}) * 10000 + {whole}) // (2 * {whole})))::DOUBLE / 100 END)"
    )


def _season(month: str) -> str:
    return (
        f"(CASE WHEN {month} IN (12, 1, 2) THEN 'winter' WHEN {month} IN (3, 4, 5) THEN 'spring' "
        f"WHEN {month} IN (6, 7, 8) THEN 'summer' WHEN {month} IN (9, 10, 11) THEN 'autumn' END)"
    )


TYPED_RECORDS = f"""
typed AS (
  SELECT r.*, {_coord('r.latitude')} AS lat, {_coord('r.longitude')} AS lon, {_date('r.date')} AS d,
         coalesce(t.category_group, 'other') AS grp, coalesce(t.source_authority, 'Unknown') AS auth
  FROM place_records r LEFT JOIN category_taxonomy t ON r.category = t.category_name
),
places AS (
  SELECT *, CAST(floor(lat / 0.2::DOUBLE) AS BIGINT) AS ci, CAST(floor(lon / 0.2::DOUBLE) AS BIGINT) AS cj
  FROM typed WHERE category IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
)"""

DIM_CATEGORY_SQL = f"""
WITH names AS (SELECT DISTINCT category AS category_name FROM place_records)
SELECT {_key('n.category_name')} AS category_id, n.category_name,
       coalesce(t.category_group, 'other') AS category_group, coalesce(t.source_authority, 'Unknown') AS source_authority
FROM names n LEFT JOIN category_taxonomy t ON n.category_name = t.category_name
"""

DIM_LOCATION_SQL = f"""
WITH {TYPED_RECORDS},
pairs AS (SELECT DISTINCT lat AS latitude, lon AS longitude FROM typed WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT {_key('latitude', 'longitude')} AS location_id, latitude, longitude,
       {_label('floor(latitude / 0.2::DOUBLE)')} || ':' || {_label('floor(longitude / 0.2::DOUBLE)')} AS geo_hash
FROM pairs
"""

DIM_DATE_SQL = f"""
WITH days AS (SELECT DISTINCT {_date('date')} AS full_date FROM place_records WHERE {_date('date')} IS NOT NULL)
SELECT {_key('full_date')} AS date_id, full_date, CAST(year(full_date) AS INTEGER) AS year,
       CAST(month(full_date) AS INTEGER) AS month, CAST(day(full_date) AS INTEGER) AS day,
       CAST(quarter(full_date) AS INTEGER) AS quarter, CAST(dayofweek(full_date) AS INTEGER) AS day_of_week,
       {_season('month(full_date)')} AS season
FROM days
"""

FCT_EVENTS_SQL = f"""
WITH {TYPED_RECORDS}
SELECT {_key('category', 'lat', 'lon', 'name', 'date')} AS event_id,
       CASE WHEN category IS NOT NULL THEN {_key('category')} END AS category_id,
       CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN {_key('lat', 'lon')} END AS location_id,
       CASE WHEN d IS NOT NULL THEN {_key('d')} END AS date_id,
       name AS event_name, description AS event_description
FROM typed
"""

GEO_HEATMAP_SQL = f"""
WITH {TYPED_RECORDS},
agg AS (
  SELECT ci, cj, grp, count(*) AS n, sum(round(lat * 1e10)::HUGEINT) AS slat, sum(round(lon * 1e10)::HUGEINT) AS slon
  FROM places GROUP BY ci, cj, grp
)
SELECT {_label('ci')} || ':' || {_label('cj')} AS geo_hash,
       (sign(slat) * ((2 * abs(slat) + n * 1000000) // (2 * n * 1000000)))::DOUBLE / 10000 AS latitude,
       (sign(slon) * ((2 * abs(slon) + n * 1000000) // (2 * n * 1000000)))::DOUBLE / 10000 AS longitude,
       grp AS category_group, CAST(n AS BIGINT) AS event_count
FROM agg
"""

REGION_PROFILE_SQL = f"""
WITH {TYPED_RECORDS},
agg AS (SELECT ci, cj, grp, category, count(*) AS n FROM places GROUP BY ci, cj, grp, category)
SELECT {_label('ci')} || ':' || {_label('cj')} AS region, grp AS category_group, category AS category_name,
       CAST(n AS BIGINT) AS event_count, CAST(CASE WHEN grp = 'hazard' THEN n ELSE 0 END AS BIGINT) AS hazard_count,
       {_pct("CASE WHEN grp = 'hazard' THEN n ELSE 0 END", 'n')} AS risk_index
FROM agg
"""

REGION_COMPARISON_SQL = f"""
WITH {TYPED_RECORDS},
agg AS (
  SELECT ci, cj, count(*) AS total, count(*) FILTER (WHERE grp = 'hazard') AS hz,
         count(*) FILTER (WHERE grp = 'landmark') AS lm, count(*) FILTER (WHERE grp = 'anomaly') AS an
  FROM places GROUP BY ci, cj
)
SELECT {_label('ci')} || ':' || {_label('cj')} AS region, CAST(total AS BIGINT) AS total_count,
       CAST(hz AS BIGINT) AS hazard_count, CAST(lm AS BIGINT) AS landmark_count, CAST(an AS BIGINT) AS anomaly_count,
       {_pct('hz', 'total')} AS risk_index, {_pct('lm', 'total')} AS tourism_index
FROM agg
"""

TIME_TRENDS_SQL = f"""
WITH {TYPED_RECORDS},
monthly AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, category AS category_name,
         grp AS category_group, count(*) AS n
  FROM typed WHERE category IS NOT NULL AND d IS NOT NULL GROUP BY ALL
),
lagged AS (SELECT *, lag(n) OVER (PARTITION BY month, category_name ORDER BY year) AS prev FROM monthly)
SELECT year, month, {_season('month')} AS season, category_name, category_group, CAST(n AS BIGINT) AS event_count,
       {_pct('n - prev', 'prev')} AS yoy_change_pct
FROM lagged
"""

CATEGORY_BREAKDOWN_SQL = f"""
WITH {TYPED_RECORDS}
SELECT category AS category_name, grp AS category_group, auth AS source_authority, CAST(count(*) AS BIGINT) AS event_count
FROM typed WHERE category IS NOT NULL GROUP BY ALL ORDER BY event_count DESC, category_name
"""

GROUP_TOTALS_SQL = f"""
WITH {TYPED_RECORDS}
SELECT grp AS category_group, CAST(count(*) AS BIGINT) AS event_count
FROM typed WHERE category IS NOT NULL GROUP BY ALL ORDER BY event_count DESC, category_group
"""

HEATMAP_POINTS_SQL = f"SELECT * FROM ({GEO_HEATMAP_SQL}) WHERE event_count > 0"

HEATMAP_POINTS_HAZARD_SQL = f"SELECT * FROM ({GEO_HEATMAP_SQL}) WHERE event_count > 0 AND category_group = 'hazard'"

GROUP_OPTIONS_SQL = f"SELECT DISTINCT category_group FROM ({GEO_HEATMAP_SQL}) WHERE event_count > 0 ORDER BY 1"

TOP_CELLS_SQL = f"""
SELECT * FROM ({GEO_HEATMAP_SQL}) WHERE event_count > 0 ORDER BY event_count DESC, geo_hash, category_group LIMIT 20
"""

TREND_ROWS_TORNADOES_SQL = f"SELECT * FROM ({TIME_TRENDS_SQL}) WHERE category_name = 'tornadoes'"

CATEGORY_OPTIONS_SQL = f"SELECT DISTINCT category_name FROM ({TIME_TRENDS_SQL}) ORDER BY 1"

ANNUAL_VOLUME_SQL = f"""
SELECT year, category_group, CAST(sum(event_count) AS BIGINT) AS event_count
FROM ({TIME_TRENDS_SQL}) WHERE year >= 1950 GROUP BY ALL ORDER BY year, category_group
"""

SEASONALITY_SQL = f"""
SELECT season, category_group, CAST(sum(event_count) AS BIGINT) AS event_count,
       CAST(CASE season WHEN 'winter' THEN 1 WHEN 'spring' THEN 2 WHEN 'summer' THEN 3 ELSE 4 END AS INTEGER) AS sort_key
FROM ({TIME_TRENDS_SQL}) GROUP BY ALL ORDER BY sort_key, category_group
"""

YOY_CHANGES_SQL = f"""
SELECT year, category_name, event_count, yoy_change_pct FROM (
  SELECT * FROM ({TIME_TRENDS_SQL}) WHERE yoy_change_pct IS NOT NULL AND year >= 2000
  ORDER BY year DESC, category_name, month LIMIT 100)
"""

TOP_REGIONS_SQL = f"""
SELECT * FROM ({REGION_COMPARISON_SQL}) WHERE total_count >= 10 ORDER BY total_count DESC, region
"""

RISK_LEVELS_SQL = f"""
SELECT *, CASE WHEN risk_index > 50 THEN 'High Risk (>50%)' WHEN risk_index > 20 THEN 'Medium Risk (20-50%)'
               ELSE 'Low Risk (<20%)' END AS risk_level
FROM ({TOP_REGIONS_SQL})
"""

RISK_DISTRIBUTION_SQL = f"""
SELECT risk_level, CAST(count(region) AS BIGINT) AS region_count, CAST(sum(total_count) AS BIGINT) AS total_events
FROM ({RISK_LEVELS_SQL}) GROUP BY risk_level
"""

CHECK_NOT_NULL_SQL = f"SELECT * FROM ({FCT_EVENTS_SQL}) WHERE location_id IS NULL"

CHECK_UNIQUE_SQL = f"""
SELECT event_id, CAST(count(*) AS BIGINT) AS occurrences FROM ({FCT_EVENTS_SQL})
WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
"""

CHECK_RELATIONSHIPS_SQL = """
SELECT category AS category_name, CAST(count(*) AS BIGINT) AS orphan_rows
FROM place_records
WHERE category IS NOT NULL AND category NOT IN (SELECT category_name FROM category_taxonomy)
GROUP BY category
"""

CHECK_ACCEPTED_VALUES_SQL = f"""
SELECT category_group, CAST(count(*) AS BIGINT) AS rows FROM ({DIM_CATEGORY_SQL})
WHERE category_group IS NOT NULL AND category_group NOT IN ('hazard', 'landmark', 'anomaly')
GROUP BY category_group
"""

QUALITY_REPORT_SQL = f"""
WITH dc AS ({DIM_CATEGORY_SQL}), dd AS ({DIM_DATE_SQL}), dl AS ({DIM_LOCATION_SQL}), fe AS ({FCT_EVENTS_SQL})
SELECT 'staged' AS table_name, 'category' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE category IS NULL) AS failures FROM place_records
UNION ALL SELECT 'staged', 'latitude', 'not_null', count(*) FILTER (WHERE latitude IS NULL) FROM place_records
UNION ALL SELECT 'staged', 'longitude', 'not_null', count(*) FILTER (WHERE longitude IS NULL) FROM place_records
UNION ALL SELECT 'dim_category', 'category_id', 'unique', (SELECT count(*) FROM (SELECT category_id FROM dc WHERE category_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_category', 'category_id', 'not_null', (SELECT count(*) FROM dc WHERE category_id IS NULL)
UNION ALL SELECT 'dim_category', 'category_name', 'unique', (SELECT count(*) FROM (SELECT category_name FROM dc WHERE category_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_category', 'category_name', 'not_null', (SELECT count(*) FROM dc WHERE category_name IS NULL)
UNION ALL SELECT 'dim_date', 'date_id', 'unique', (SELECT count(*) FROM (SELECT date_id FROM dd GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_date', 'date_id', 'not_null', (SELECT count(*) FROM dd WHERE date_id IS NULL)
UNION ALL SELECT 'dim_date', 'full_date', 'unique', (SELECT count(*) FROM (SELECT full_date FROM dd GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_date', 'full_date', 'not_null', (SELECT count(*) FROM dd WHERE full_date IS NULL)
UNION ALL SELECT 'dim_location', 'location_id', 'unique', (SELECT count(*) FROM (SELECT location_id FROM dl GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_location', 'location_id', 'not_null', (SELECT count(*) FROM dl WHERE location_id IS NULL)
UNION ALL SELECT 'fct_events', 'event_id', 'not_null', (SELECT count(*) FROM fe WHERE event_id IS NULL)
UNION ALL SELECT 'fct_events', 'category_id', 'not_null', (SELECT count(*) FROM fe WHERE category_id IS NULL)
UNION ALL SELECT 'fct_events', 'category_id', 'relationships',
  (SELECT count(*) FROM fe WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM dc WHERE category_id IS NOT NULL))
"""

VALIDATE_RAW_RECORDS_SQL = f"""
WITH {TYPED_RECORDS},
flags AS (
  SELECT category IS NULL AS c_null,
         category IS NOT NULL AND category NOT IN (SELECT category_name FROM category_taxonomy) AS c_unknown,
         lat IS NULL OR lon IS NULL AS loc_missing,
         date IS NOT NULL AND date <> '' AND d IS NULL AS d_rejected
  FROM typed
)
SELECT 'category_null' AS rule, CAST(count(*) FILTER (WHERE c_null) AS BIGINT) AS failing_rows FROM flags
UNION ALL SELECT 'category_unknown', count(*) FILTER (WHERE c_unknown) FROM flags
UNION ALL SELECT 'location_missing', count(*) FILTER (WHERE loc_missing) FROM flags
UNION ALL SELECT 'date_rejected', count(*) FILTER (WHERE d_rejected) FROM flags
"""

RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE {c} = '') AS BIGINT) AS empty_count,
       CAST(count(*) FILTER (WHERE {c} <> '' AND regexp_full_match({c}, '\\s+')) AS BIGINT) AS blank_count,
       CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count, CAST(max(length({c})) AS INTEGER) AS max_length
FROM place_records"""
    for c in ("category", "latitude", "longitude", "name", "description", "date")
)

DATE_FORMAT_AUDIT_SQL = f"""
SELECT category, CASE WHEN date IS NULL THEN 'null' WHEN date = '' THEN 'empty'
  WHEN {_date('date')} IS NOT NULL THEN 'date'
  WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'bad_date'
  WHEN regexp_full_match(date, '(?s)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T].+') THEN 'datetime'
  WHEN regexp_full_match(date, '[0-9]{{4}}') THEN 'year' ELSE 'other' END AS date_class,
  CAST(count(*) AS BIGINT) AS rows
FROM place_records GROUP BY ALL
"""


def _outcome(col: str, bound: str) -> str:
    t = f"trim({col}, {_WS})"
    return (
        f"CASE WHEN {col} IS NULL THEN 'null' WHEN {t} = '' THEN 'empty' "
        f"WHEN regexp_full_match(lower({t}), '[+-]?(nan|inf|infinity)') THEN 'non_finite' "
        f"WHEN NOT regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'unparsable' "
        f"WHEN abs(TRY_CAST({t} AS DOUBLE)) >= 1e7 THEN 'huge' "
        f"WHEN abs(TRY_CAST({t} AS DOUBLE)) > {bound} THEN 'out_of_range' ELSE 'valid' END"
    )


COORDINATE_PARSE_AUDIT_SQL = f"""
SELECT 'latitude' AS column_name, {_outcome('latitude', '90')} AS outcome, CAST(count(*) AS BIGINT) AS rows
FROM place_records GROUP BY ALL
UNION ALL
SELECT 'longitude', {_outcome('longitude', '180')}, CAST(count(*) AS BIGINT) FROM place_records GROUP BY ALL
"""

DUPLICATE_RECORD_COUNTS_SQL = """
SELECT category, latitude, longitude, name, description, date, CAST(count(*) AS BIGINT) AS copies
FROM place_records GROUP BY ALL HAVING count(*) > 1
"""

TOP_LOCATIONS_SQL = f"""
WITH {TYPED_RECORDS},
located AS (SELECT category, lat, lon FROM typed WHERE lat IS NOT NULL AND lon IS NOT NULL),
per_pair AS (SELECT lat AS latitude, lon AS longitude, count(*) AS records, count(DISTINCT category) AS categories
             FROM located GROUP BY ALL),
total AS (SELECT count(*) AS n FROM located)
SELECT latitude, longitude, CAST(records AS BIGINT) AS records, CAST(categories AS BIGINT) AS categories,
       {_pct('records', 'total.n')} AS share_pct
FROM per_pair, total ORDER BY records DESC, latitude, longitude LIMIT 20
"""

SHARED_LOCATION_CATEGORIES_SQL = f"""
WITH {TYPED_RECORDS},
occ AS (SELECT DISTINCT category, lat, lon FROM typed WHERE category IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL)
SELECT a.category AS category_a, b.category AS category_b, CAST(count(*) AS BIGINT) AS shared_places
FROM occ a JOIN occ b ON a.lat = b.lat AND a.lon = b.lon AND a.category < b.category
GROUP BY ALL
"""

DUPLICATE_PLACE_GROUPS_SQL = f"""
WITH {TYPED_RECORDS},
rows AS (
  SELECT category, latitude, longitude, name, description, date,
         regexp_replace(trim(lower(nfc_normalize(name)), {_WS}), '\\s+', ' ', 'g') AS name_key,
         round(lat, 3) AS lat3, round(lon, 3) AS lon3
  FROM typed WHERE category IS NOT NULL AND name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
),
variants AS (SELECT category, name_key, lat3, lon3, latitude, longitude, name, description, date, count(*) AS n
             FROM rows GROUP BY ALL)
SELECT category, name_key, lat3, lon3, CAST(sum(n) AS BIGINT) AS records, CAST(count(*) AS BIGINT) AS variants
FROM variants GROUP BY ALL HAVING count(*) > 1
"""

DATED_EVENTS = f"""
dated AS (
  SELECT category, grp, d, CAST(year(d) AS INTEGER) AS yr, CAST(month(d) AS INTEGER) AS mo
  FROM typed WHERE category IS NOT NULL AND d IS NOT NULL
)"""

CATEGORY_YEAR_ROLLUP_SQL = f"""
WITH {TYPED_RECORDS}, {DATED_EVENTS}
SELECT grp AS category_group, category AS category_name, yr AS year, 0 AS level, CAST(count(*) AS BIGINT) AS event_count FROM dated GROUP BY ALL
UNION ALL SELECT grp, NULL, yr, 1, count(*) FROM dated GROUP BY grp, yr
UNION ALL SELECT NULL, NULL, yr, 2, count(*) FROM dated GROUP BY yr
UNION ALL SELECT NULL, NULL, NULL, 3, count(*) FROM dated HAVING count(*) > 0
"""

CUMULATIVE_COUNTS_BY_YEAR_SQL = f"""
WITH {TYPED_RECORDS}, {DATED_EVENTS},
yearly AS (SELECT category AS category_name, yr AS year, count(*) AS n FROM dated GROUP BY ALL)
SELECT category_name, year, CAST(n AS BIGINT) AS yearly_count,
       CAST(sum(n) OVER (PARTITION BY category_name ORDER BY year) AS BIGINT) AS cumulative_count
FROM yearly
"""

ANNUAL_YOY_CHANGE_SQL = f"""
WITH {TYPED_RECORDS}, {DATED_EVENTS},
yearly AS (SELECT category AS category_name, yr AS year, count(*) AS n FROM dated GROUP BY ALL),
lagged AS (SELECT *, lag(n) OVER w AS prev, lag(year) OVER w AS prev_year FROM yearly
           WINDOW w AS (PARTITION BY category_name ORDER BY year))
SELECT category_name, year, CAST(n AS BIGINT) AS event_count, prev_year, {_pct('n - prev', 'prev')} AS yoy_change_pct
FROM lagged
"""

DECADE_COUNTS_PER_CELL_SQL = f"""
WITH {TYPED_RECORDS}
SELECT {_label('ci')} || ':' || {_label('cj')} AS region, CAST(floor(year(d) / 10) * 10 AS INTEGER) AS decade,
       grp AS category_group, CAST(count(*) AS BIGINT) AS event_count
FROM places WHERE d IS NOT NULL GROUP BY ALL
"""

HEMISPHERE_SEASONALITY_SQL = f"""
WITH {TYPED_RECORDS},
rows AS (SELECT lat, grp, CAST(month(d) AS INTEGER) AS m FROM typed WHERE category IS NOT NULL AND lat IS NOT NULL AND d IS NOT NULL)
SELECT CASE WHEN lat < 0 THEN 'south' ELSE 'north' END AS hemisphere,
       {_season('CASE WHEN lat < 0 THEN (m + 5) % 12 + 1 ELSE m END')} AS season,
       grp AS category_group, CAST(count(*) AS BIGINT) AS event_count
FROM rows GROUP BY ALL
"""

FIRST_LAST_EVENT_PER_CELL_SQL = f"""
WITH {TYPED_RECORDS}
SELECT {_label('ci')} || ':' || {_label('cj')} AS region, category AS category_name, CAST(count(*) AS BIGINT) AS events,
       CAST(count(d) AS BIGINT) AS dated_events, min(d) AS first_date, max(d) AS last_date
FROM places GROUP BY ci, cj, category
"""

CELL_NEIGHBOURHOOD_DENSITY_SQL = f"""
WITH {TYPED_RECORDS},
cells AS (SELECT ci, cj, count(*) AS n FROM places GROUP BY ci, cj)
SELECT {_label('a.ci')} || ':' || {_label('a.cj')} AS region, CAST(a.n AS BIGINT) AS event_count,
       CAST(sum(b.n) AS BIGINT) AS block_count, CAST(count(*) AS INTEGER) AS block_cells
FROM cells a JOIN cells b ON b.ci BETWEEN a.ci - 1 AND a.ci + 1 AND b.cj BETWEEN a.cj - 1 AND a.cj + 1
GROUP BY a.ci, a.cj, a.n
"""

TOP_CATEGORY_PER_CELL_SQL = f"""
WITH {TYPED_RECORDS},
per AS (SELECT ci, cj, category, count(*) AS n FROM places GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ci, cj ORDER BY n DESC, category) AS r,
                  sum(n) OVER (PARTITION BY ci, cj) AS total FROM per)
SELECT {_label('ci')} || ':' || {_label('cj')} AS region, category AS category_name, CAST(n AS BIGINT) AS event_count,
       {_pct('n', 'total')} AS share_pct
FROM ranked WHERE r = 1
"""

MULTI_RESOLUTION_HEATMAP_SQL = f"""
WITH {TYPED_RECORDS},
steps AS (SELECT unnest([0.2::DOUBLE, 1.0::DOUBLE, 5.0::DOUBLE]) AS step),
cells AS (SELECT step, floor(lat / step) AS i, floor(lon / step) AS j, grp FROM places, steps)
SELECT step, {_label('i', 'step')} || ':' || {_label('j', 'step')} AS geo_hash, grp AS category_group,
       CAST(count(*) AS BIGINT) AS event_count
FROM cells GROUP BY ALL
"""

MOVING_AVERAGE_MONTHLY_SQL = f"""
WITH {TYPED_RECORDS}, {DATED_EVENTS},
counts AS (SELECT category AS category_name, date_trunc('month', d)::DATE AS month_start, count(*) AS n FROM dated GROUP BY ALL),
spans AS (SELECT category_name, min(month_start) AS lo, max(month_start) AS hi FROM counts GROUP BY ALL),
cal AS (SELECT category_name, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month_start FROM spans),
filled AS (SELECT c.category_name, c.month_start, coalesce(k.n, 0) AS n FROM cal c
           LEFT JOIN counts k ON c.category_name = k.category_name AND c.month_start = k.month_start)
SELECT category_name, month_start, CAST(n AS BIGINT) AS event_count,
       avg(n) OVER (PARTITION BY category_name ORDER BY month_start ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS avg_12m
FROM filled
"""

MONTHLY_COUNT_ANOMALIES_SQL = f"""
WITH t AS ({TIME_TRENDS_SQL}),
s AS (SELECT *, avg(event_count) OVER w AS mean_count, stddev_pop(event_count) OVER w AS sd FROM t
      WINDOW w AS (PARTITION BY category_name, month))
SELECT year, month, category_name, event_count, mean_count, (event_count - mean_count) / sd AS z_score
FROM s WHERE sd > 0 AND abs((event_count - mean_count) / sd) > 3
"""
