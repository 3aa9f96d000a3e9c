"""Reference SQL (DuckDB dialect) for the warehouse pipeline and its queries.

These statements restate, in plain SQL over the input tables, what the
DataFrame pipeline computes: landing, header checks, parsing by header name,
cleaning, hourly means, facts, dimensions (with point-in-polygon geocoding
by ray casting) and the questions over the loaded tables.  Tests run them in
DuckDB and compare with the Spark results.  They favour clarity over speed;
the geocoding compares every location with every polygon edge.
"""

from __future__ import annotations

_ROOT = "https://archive.example.net/"
_INT = "'[+-]?[0-9]+'"
_DEC = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_TS = (r"'[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
       r"(Z|[+-][0-9]{2}:[0-9]{2})?'")


def _field(name: str) -> str:
    return f"v[list_position(names, '{name}')]"


def _int(name: str) -> str:
    f = _field(name)
    return f"CASE WHEN regexp_full_match({f}, {_INT}) THEN TRY_CAST({f} AS INTEGER) END"


def _dec(name: str) -> str:
    f = _field(name)
    return f"CASE WHEN regexp_full_match({f}, {_DEC}) THEN TRY_CAST({f} AS DOUBLE) END"


def _ts(name: str) -> str:
    f = _field(name)
    offset = (f"CASE WHEN length({f}) > 20 THEN (CASE WHEN substr({f}, 20, 1) = '-' "
              f"THEN -1 ELSE 1 END) * (TRY_CAST(substr({f}, 21, 2) AS INTEGER) * 60 "
              f"+ TRY_CAST(substr({f}, 24, 2) AS INTEGER)) ELSE 0 END")
    return (f"CASE WHEN regexp_full_match({f}, {_TS}) THEN "
            f"try_strptime(replace(substr({f}, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') "
            f"- to_minutes(({offset})::BIGINT) END")


_BOUNDS = {"p1": (0, 1000), "p2": (0, 1000), "temperature": (-60, 60),
           "humidity": (0, 100), "pressure": (80000, 120000)}
_MEASURE_OF = {"p1": "P1", "p2": "P2", "temperature": "temperature",
               "humidity": "humidity", "pressure": "pressure"}

_incomplete = " OR ".join(
    ["sensor_id IS NULL", "location_id IS NULL", "timestamp IS NULL"]
    + [f"(list_contains(measures, '{m}') AND {c} IS NULL)" for c, m in _MEASURE_OF.items()])
_implausible = " OR ".join(
    f"(list_contains(measures, '{m}') AND NOT ({c} BETWEEN {_BOUNDS[c][0]} AND {_BOUNDS[c][1]}))"
    for c, m in _MEASURE_OF.items())

# Landing through classified readings; hourly means, facts and dimensions.
PIPELINE_CTES = f"""
landed AS (
  SELECT file_name, file_id, run_id, url, content FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name
                                 ORDER BY run_id DESC, fetched_at DESC, file_id DESC) AS rn
    FROM raw_files) WHERE rn = 1
),
split_files AS (
  SELECT file_name, run_id, url, content,
         list_filter(regexp_split_to_array(content, '\\r?\\n|\\r$'), lambda x: x <> '') AS ls
  FROM landed
),
headers AS (
  SELECT *, CASE WHEN len(ls) > 0 THEN string_split(ls[1], ';') ELSE []::VARCHAR[] END AS names
  FROM split_files
),
checked AS (
  SELECT *, list_filter(['sensor_id', 'sensor_type', 'location', 'lat', 'lon', 'timestamp'],
                        lambda c: NOT list_contains(names, c)) AS missing,
         greatest(len(ls) - 1, 0)::BIGINT AS n_data_lines
  FROM headers
),
data_lines AS (
  SELECT file_name, names, unnest(ls[2:]) AS line,
         unnest(generate_series(1, len(ls) - 1)) AS line_no
  FROM checked WHERE len(missing) = 0 AND len(ls) > 1
),
fields AS (SELECT file_name, line_no, names, string_split(line, ';') AS v FROM data_lines),
readings AS (
  SELECT file_name, line_no::INTEGER AS line_no,
         {_int('sensor_id')} AS sensor_id,
         {_field('sensor_type')} AS sensor_type,
         {_int('location')} AS location_id,
         {_dec('lat')} AS lat, {_dec('lon')} AS lon,
         {_ts('timestamp')} AS timestamp,
         list_filter(['P1', 'P2', 'temperature', 'humidity', 'pressure'],
                     lambda m: list_contains(names, m)) AS measures,
         {_dec('P1')} AS p1, {_dec('P2')} AS p2, {_dec('temperature')} AS temperature,
         {_dec('humidity')} AS humidity, {_dec('pressure')} AS pressure
  FROM fields
),
classified AS (
  SELECT *, CASE WHEN {_incomplete} THEN 'incomplete'
                 WHEN {_implausible} THEN 'implausible' END AS reason
  FROM readings
),
clean AS (SELECT * FROM classified WHERE reason IS NULL),
hourly AS (
  SELECT file_name, sensor_id, location_id,
         floor((epoch(timestamp) - 1420070400) / 3600)::INTEGER AS time_id,
         any_value(measures) AS measures, count(*) AS n_readings,
         avg(p1) AS p1, avg(p2) AS p2, avg(temperature) AS temperature,
         avg(humidity) AS humidity, avg(pressure) AS pressure
  FROM clean GROUP BY file_name, sensor_id, location_id, time_id
),
conc_facts AS (
  SELECT location_id, time_id, sensor_id, p_1, p_2 FROM (
    SELECT location_id, time_id, sensor_id, p1 AS p_1, p2 AS p_2,
           row_number() OVER (PARTITION BY location_id, time_id, sensor_id
                              ORDER BY file_name) AS rn
    FROM hourly
    WHERE (list_contains(measures, 'P1') OR list_contains(measures, 'P2'))
      AND (p1 IS NOT NULL OR p2 IS NOT NULL)) WHERE rn = 1
),
temp_facts AS (
  SELECT location_id, time_id, sensor_id, temperature, humidity, pressure FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id, time_id, sensor_id
                                 ORDER BY file_name) AS rn
    FROM hourly
    WHERE (list_contains(measures, 'temperature') OR list_contains(measures, 'humidity')
           OR list_contains(measures, 'pressure'))
      AND (temperature IS NOT NULL OR humidity IS NOT NULL OR pressure IS NOT NULL))
  WHERE rn = 1
),
time_dim AS (
  SELECT time_id, make_timestamp((1420070400 + time_id::BIGINT * 3600) * 1000000) AS timestamp
  FROM (SELECT DISTINCT time_id FROM hourly)
),
time_table AS (
  SELECT time_id, timestamp, year(timestamp)::SMALLINT AS year,
         month(timestamp)::SMALLINT AS month, (isodow(timestamp) - 1)::SMALLINT AS day_of_week,
         isodow(timestamp) IN (6, 7) AS isweekend
  FROM time_dim
),
sensor_table AS (
  SELECT sensor_id, sensor_type, contains(file_name, 'indoor') AS is_indoor FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY file_name, line_no) AS rn
    FROM readings WHERE sensor_id IS NOT NULL) WHERE rn = 1
),
coords AS (
  SELECT location_id, lat AS latitude, lon AS longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY file_name, line_no) AS rn
    FROM readings
    WHERE location_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL) WHERE rn = 1
),
place_rings AS (
  SELECT place_id, unnest(rings) AS ring, unnest(generate_series(1, len(rings))) AS ri
  FROM place_boundaries
),
place_edges AS (
  SELECT place_id, ri, ring[i] AS a, ring[i + 1] AS b FROM (
    SELECT place_id, ri, ring, unnest(generate_series(1, len(ring) - 1)) AS i FROM place_rings)
),
place_ring_tests AS (
  SELECT c.location_id, e.place_id, e.ri,
         sum(CASE WHEN ((e.a.lat > c.latitude) <> (e.b.lat > c.latitude))
                   AND c.longitude < (e.b.lon - e.a.lon) * (c.latitude - e.a.lat)
                                     / (e.b.lat - e.a.lat) + e.a.lon
                  THEN 1 ELSE 0 END) % 2 = 1 AS inside,
         abs(sum(e.a.lon * e.b.lat - e.b.lon * e.a.lat)) / 2 AS area
  FROM coords c CROSS JOIN place_edges e GROUP BY c.location_id, e.place_id, e.ri
),
place_hits AS (
  SELECT location_id, place_id,
         sum(CASE WHEN ri = 1 THEN area ELSE -area END) AS area
  FROM place_ring_tests GROUP BY location_id, place_id
  HAVING bool_and(CASE WHEN ri = 1 THEN inside ELSE NOT inside END)
),
geocoded AS (
  SELECT h.location_id, c.latitude, c.longitude, p.place_id, p.city, p.state, p.country,
         p.country_code, p.zipcode FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY area, place_id) AS rn
    FROM place_hits) h
  JOIN coords c USING (location_id) JOIN place_boundaries p USING (place_id)
  WHERE h.rn = 1
),
zone_rings AS (
  SELECT timezone, unnest(rings) AS ring, unnest(generate_series(1, len(rings))) AS ri
  FROM timezone_boundaries
),
zone_edges AS (
  SELECT timezone, ri, ring[i] AS a, ring[i + 1] AS b FROM (
    SELECT timezone, ri, ring, unnest(generate_series(1, len(ring) - 1)) AS i FROM zone_rings)
),
zone_ring_tests AS (
  SELECT c.location_id, e.timezone, e.ri,
         sum(CASE WHEN ((e.a.lat > c.latitude) <> (e.b.lat > c.latitude))
                   AND c.longitude < (e.b.lon - e.a.lon) * (c.latitude - e.a.lat)
                                     / (e.b.lat - e.a.lat) + e.a.lon
                  THEN 1 ELSE 0 END) % 2 = 1 AS inside
  FROM coords c CROSS JOIN zone_edges e GROUP BY c.location_id, e.timezone, e.ri
),
zone_hits AS (
  SELECT location_id, min(timezone) AS timezone FROM (
    SELECT location_id, timezone FROM zone_ring_tests GROUP BY location_id, timezone
    HAVING bool_and(CASE WHEN ri = 1 THEN inside ELSE NOT inside END))
  GROUP BY location_id
),
zoned AS (
  SELECT c.location_id, c.latitude, c.longitude, z.timezone
  FROM coords c LEFT JOIN zone_hits z USING (location_id)
),
location_table AS (
  SELECT g.location_id, g.latitude, g.longitude, coalesce(g.city, '') AS city,
         coalesce(g.country, '') AS country, coalesce(g.state, '') AS state, g.zipcode,
         g.country_code, z.timezone
  FROM geocoded g LEFT JOIN zoned z USING (location_id)
),
concentration_table AS (
  SELECT * FROM conc_facts
  WHERE sensor_id IN (SELECT sensor_id FROM sensor_table)
    AND location_id IN (SELECT location_id FROM location_table)
    AND time_id IN (SELECT time_id FROM time_table)
),
temperature_table AS (
  SELECT * FROM temp_facts
  WHERE sensor_id IN (SELECT sensor_id FROM sensor_table)
    AND location_id IN (SELECT location_id FROM location_table)
    AND time_id IN (SELECT time_id FROM time_table)
)"""


def _with(body: str) -> str:
    return f"WITH {PIPELINE_CTES}\n{body}"


LAND_RAW_FILES_SQL = _with(f"""
SELECT file_name, regexp_extract(url, '^{_ROOT.replace('.', chr(92) + '.')}(.*/)[^/]*$', 1)
       AS folder, try_strptime(substr(file_name, 1, 10), '%Y-%m-%d')::DATE AS day,
       file_id, run_id, content
FROM landed""")

VALIDATE_HEADERS_SQL = _with(
    "SELECT file_name, len(missing) = 0 AS valid, missing, n_data_lines FROM checked")

READ_SENSOR_CSV_SQL = _with("""
SELECT file_name, line_no, sensor_id, sensor_type, location_id, lat, lon, timestamp, measures,
       p1, p2, temperature, humidity, pressure FROM readings""")

CLEAN_READINGS_SQL = _with("""
SELECT file_name, line_no, sensor_id, location_id, timestamp, p1, p2, temperature, humidity,
       pressure FROM clean""")

REJECTED_READINGS_SQL = _with(
    "SELECT file_name, line_no, reason FROM classified WHERE reason IS NOT NULL")

HOURLY_MEANS_SQL = _with("""
SELECT file_name, sensor_id, location_id, time_id,
       make_timestamp((1420070400 + time_id::BIGINT * 3600) * 1000000) AS hour_start,
       n_readings, p1, p2, temperature, humidity, pressure FROM hourly""")

CONCENTRATION_FACTS_SQL = _with("SELECT * FROM conc_facts")
TEMPERATURE_FACTS_SQL = _with("SELECT * FROM temp_facts")
TIME_DIMENSION_SQL = _with("SELECT * FROM time_table")
SENSOR_DIMENSION_SQL = _with("SELECT * FROM sensor_table")
REVERSE_GEOCODE_SQL = _with("SELECT * FROM geocoded")
ASSIGN_TIMEZONE_SQL = _with("SELECT * FROM zoned")
LOCATION_DIMENSION_SQL = _with("SELECT * FROM location_table")
WAREHOUSE_CONCENTRATION_SQL = _with("SELECT * FROM concentration_table")
WAREHOUSE_TEMPERATURE_SQL = _with("SELECT * FROM temperature_table")

ORPHAN_FACTS_SQL = _with("""
SELECT fact, location_id, time_id, sensor_id, missing FROM (
  SELECT fact, location_id, time_id, sensor_id, list_filter([
      CASE WHEN sensor_id NOT IN (SELECT sensor_id FROM sensor_table) THEN 'sensor' END,
      CASE WHEN location_id NOT IN (SELECT location_id FROM location_table)
           THEN 'location' END,
      CASE WHEN time_id NOT IN (SELECT time_id FROM time_table) THEN 'time' END],
      lambda x: x IS NOT NULL) AS missing
  FROM (SELECT 'concentration' AS fact, location_id, time_id, sensor_id FROM conc_facts
        UNION ALL
        SELECT 'temperature', location_id, time_id, sensor_id FROM temp_facts))
WHERE len(missing) > 0""")

BUILD_WAREHOUSE_SQL = _with("""
SELECT 'sensor' AS table_name, count(*) AS n_rows FROM sensor_table
UNION ALL SELECT 'time', count(*) FROM time_table
UNION ALL SELECT 'location', count(*) FROM location_table
UNION ALL SELECT 'concentration', count(*) FROM concentration_table
UNION ALL SELECT 'temperature', count(*) FROM temperature_table""")

LOCATIONS_BY_COUNTRY_SQL = _with("""
SELECT l.country, count(DISTINCT c.location_id) AS n_locations
FROM concentration_table c JOIN location_table l USING (location_id)
JOIN time_table t USING (time_id)
WHERE t.year = 2024 AND l.country <> '' GROUP BY l.country""")

LOCATIONS_BY_CITY_SQL = _with("""
SELECT l.city, count(DISTINCT c.location_id) AS n_locations
FROM concentration_table c JOIN location_table l USING (location_id)
JOIN time_table t USING (time_id)
WHERE t.year = 2024 AND l.country = 'Veloria' AND l.city <> '' GROUP BY l.city""")

_DAY_RANGE = ("t.timestamp >= TIMESTAMP '2024-01-08 00:00:00' "
              "AND t.timestamp < TIMESTAMP '2024-01-09 00:00:00'")

SENSORS_FOR_CITY_SQL = _with(f"""
SELECT DISTINCT s.sensor_type, c.location_id
FROM concentration_table c JOIN location_table l USING (location_id)
JOIN time_table t USING (time_id) JOIN sensor_table s USING (sensor_id)
WHERE t.year = 2024 AND l.country = 'Veloria' AND l.city = 'Aldmere' AND {_DAY_RANGE}""")

LOCATION_MEASUREMENTS_SQL = _with(f"""
SELECT c.p_1, c.p_2, t.timestamp
FROM concentration_table c JOIN time_table t USING (time_id)
JOIN location_table l USING (location_id)
WHERE c.location_id = 9001 AND {_DAY_RANGE}
ORDER BY c.time_id, c.sensor_id LIMIT 100""")

CITY_MEASUREMENTS_SQL = _with(f"""
SELECT c.p_1, c.p_2, l.latitude, l.longitude, t.timestamp
FROM concentration_table c JOIN location_table l USING (location_id)
JOIN time_table t USING (time_id)
WHERE l.country = 'Veloria' AND l.city = 'Aldmere' AND {_DAY_RANGE}
ORDER BY c.location_id, c.time_id, c.sensor_id LIMIT 100""")

COMBINED_MEASUREMENTS_SQL = _with(f"""
SELECT a.p_1, a.p_2, b.temperature, b.humidity, b.pressure, a.timestamp FROM
  (SELECT c.location_id, t.timestamp, c.p_1, c.p_2
   FROM concentration_table c JOIN time_table t USING (time_id)
   WHERE c.location_id = 9001 AND {_DAY_RANGE}) a
FULL OUTER JOIN
  (SELECT m.location_id, t.timestamp, m.temperature, m.humidity, m.pressure
   FROM temperature_table m JOIN time_table t USING (time_id)
   WHERE m.location_id = 9001 AND {_DAY_RANGE}) b
ON a.timestamp = b.timestamp AND a.location_id = b.location_id""")

AVAILABLE_HOURS_SQL = _with("SELECT timestamp FROM time_table ORDER BY timestamp DESC")

STAR_MEASUREMENTS_SQL = _with("""
SELECT c.location_id, c.time_id, c.sensor_id, t.timestamp, t.year, l.country, l.state, l.city,
       l.timezone, s.sensor_type, s.is_indoor, c.p_1, c.p_2
FROM concentration_table c JOIN time_table t USING (time_id)
JOIN location_table l USING (location_id) JOIN sensor_table s USING (sensor_id)""")

DAILY_CITY_MEANS_SQL = _with("""
SELECT l.country, l.city, t.timestamp::DATE AS day, avg(c.p_1) AS mean_p_1,
       avg(c.p_2) AS mean_p_2, count(*) AS n_facts, count(DISTINCT c.location_id) AS n_locations
FROM concentration_table c JOIN location_table l USING (location_id)
JOIN time_table t USING (time_id) GROUP BY l.country, l.city, day""")

HOURLY_PROFILE_BY_CITY_SQL = _with("""
SELECT l.country, l.city, hour(t.timestamp)::INTEGER AS hour_of_day, avg(c.p_2) AS mean_p_2,
       count(*) AS n_facts
FROM concentration_table c JOIN location_table l USING (location_id)
JOIN time_table t USING (time_id) GROUP BY l.country, l.city, hour_of_day""")

COUNTRY_MONTHLY_SUMMARY_SQL = _with("""
SELECT l.country, t.year, t.month, count(DISTINCT f.location_id) AS n_locations,
       avg(f.temperature) AS mean_temperature, avg(f.p_2) AS mean_p_2
FROM (SELECT location_id, time_id, NULL::DOUBLE AS temperature, p_2 FROM concentration_table
      UNION ALL
      SELECT location_id, time_id, temperature, NULL::DOUBLE FROM temperature_table) f
JOIN location_table l USING (location_id) JOIN time_table t USING (time_id)
GROUP BY l.country, t.year, t.month""")

SENSOR_DAILY_COVERAGE_SQL = _with("""
SELECT f.sensor_id, t.timestamp::DATE AS day, count(DISTINCT f.time_id)::INTEGER AS n_hours,
       count(DISTINCT f.time_id) / 24.0 AS coverage
FROM (SELECT sensor_id, time_id FROM concentration_table
      UNION ALL SELECT sensor_id, time_id FROM temperature_table) f
JOIN time_table t USING (time_id) GROUP BY f.sensor_id, day""")

LATEST_READING_PER_SENSOR_SQL = _with("""
SELECT k.sensor_id, k.location_id, k.time_id, t.timestamp, c.p_1, c.p_2, m.temperature,
       m.humidity, m.pressure FROM (
  SELECT sensor_id, time_id, location_id FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY time_id DESC, location_id)
           AS rn
    FROM (SELECT sensor_id, time_id, location_id FROM concentration_table
          UNION SELECT sensor_id, time_id, location_id FROM temperature_table))
  WHERE rn = 1) k
LEFT JOIN concentration_table c USING (sensor_id, time_id, location_id)
LEFT JOIN temperature_table m USING (sensor_id, time_id, location_id)
LEFT JOIN time_table t USING (time_id)""")

COLOCATED_SPREAD_SQL = _with("""
SELECT location_id, time_id, count(*) AS n_sensors, min(p_2) AS min_p_2, max(p_2) AS max_p_2,
       avg(p_2) AS mean_p_2, max(p_2) - min(p_2) AS spread_p_2
FROM concentration_table GROUP BY location_id, time_id HAVING count(*) >= 2""")

NEAREST_LOCATIONS_SQL = _with("""
SELECT row_number() OVER (ORDER BY distance_km, location_id)::INTEGER AS rank, location_id,
       distance_km, city, country FROM (
  SELECT location_id, city, country,
         2 * 6371.0088 * asin(least(1.0, sqrt(
           pow(sin((radians(latitude) - radians(51.9)) / 2), 2)
           + cos(radians(51.9)) * cos(radians(latitude))
             * pow(sin((radians(longitude) - radians(7.9)) / 2), 2)))) AS distance_km
  FROM location_table)
ORDER BY distance_km, location_id LIMIT 10""")

QUARANTINE_INVALID_FILES_SQL = _with("""
SELECT file_name, run_id,
       CASE WHEN len(names) = 0 THEN 'empty' ELSE 'missing columns' END AS reason, missing
FROM checked WHERE len(missing) > 0""")

LOCATION_COORDINATE_CONFLICTS_SQL = _with("""
SELECT location_id, count(DISTINCT (lat, lon)) AS n_pairs, count(DISTINCT file_name) AS n_files,
       arg_min(lat, (file_name, line_no)) AS latitude, arg_min(lon, (file_name, line_no)) AS longitude
FROM readings WHERE location_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
GROUP BY location_id HAVING count(DISTINCT (lat, lon)) >= 2""")

SENSOR_TYPE_CONFLICTS_SQL = _with("""
SELECT sensor_id, list_sort(list_distinct(list(sensor_type))) AS types,
       arg_min_null(sensor_type, (file_name, line_no)) AS kept
FROM readings WHERE sensor_id IS NOT NULL
GROUP BY sensor_id HAVING len(list_distinct(list(sensor_type))) >= 2""")

_FILE_QUALITY = """
file_quality AS (
  SELECT c.file_name, regexp_extract(c.url, '^https://archive\\.example\\.net/(.*/)[^/]*$', 1)
           AS folder,
         regexp_extract(c.file_name, '^[^_]*_(.*?)_sensor_', 1) AS type_token,
         len(c.missing) = 0 AS valid,
         CASE WHEN len(c.missing) = 0 THEN c.n_data_lines ELSE 0 END AS n_lines,
         coalesce(k.n_kept, 0) AS n_kept, coalesce(h.n_hours, 0) AS n_hours,
         coalesce(r.n_incomplete, 0) AS n_incomplete, coalesce(r.n_implausible, 0) AS n_implausible
  FROM checked c
  LEFT JOIN (SELECT file_name, count(*) AS n_kept FROM clean GROUP BY file_name) k USING (file_name)
  LEFT JOIN (SELECT file_name, count(*) AS n_hours FROM hourly GROUP BY file_name) h USING (file_name)
  LEFT JOIN (SELECT file_name, count(*) FILTER (WHERE reason = 'incomplete') AS n_incomplete,
                    count(*) FILTER (WHERE reason = 'implausible') AS n_implausible
             FROM classified WHERE reason IS NOT NULL GROUP BY file_name) r USING (file_name)
)"""

FOLDER_QUALITY_REPORT_SQL = f"""WITH {PIPELINE_CTES}, {_FILE_QUALITY},
listed AS (
  SELECT folder, count(DISTINCT href) AS n_listed FROM (
    SELECT regexp_extract(page_url, '^https://archive\\.example\\.net/(.*/)$', 1) AS folder,
           unnest(regexp_extract_all(html, '<[aA]\\s[^>]*?href="([^"]*)"', 1)) AS href
    FROM listing_pages WHERE http_status = 200 AND html IS NOT NULL)
  WHERE contains(href, '.csv') AND folder <> '' GROUP BY folder
)
SELECT l.folder, l.n_listed, coalesce(count(q.file_name), 0) AS n_landed,
       coalesce(count(*) FILTER (WHERE q.valid), 0) AS n_valid,
       coalesce(sum(q.n_lines), 0)::BIGINT AS n_lines, coalesce(sum(q.n_kept), 0)::BIGINT AS n_kept,
       coalesce(sum(q.n_hours), 0)::BIGINT AS n_hours
FROM listed l LEFT JOIN file_quality q USING (folder) GROUP BY l.folder, l.n_listed"""

READING_QUALITY_BY_TYPE_SQL = f"""WITH {PIPELINE_CTES}, {_FILE_QUALITY}
SELECT type_token, count(*) AS n_files, count(*) FILTER (WHERE NOT valid) AS n_invalid,
       sum(n_lines)::BIGINT AS n_lines, sum(n_kept)::BIGINT AS n_kept,
       sum(n_incomplete)::BIGINT AS n_incomplete, sum(n_implausible)::BIGINT AS n_implausible
FROM file_quality GROUP BY type_token"""

QUERIES = {
    "land_raw_files": LAND_RAW_FILES_SQL,
    "validate_headers": VALIDATE_HEADERS_SQL,
    "read_sensor_csv": READ_SENSOR_CSV_SQL,
    "clean_readings": CLEAN_READINGS_SQL,
    "rejected_readings": REJECTED_READINGS_SQL,
    "hourly_means": HOURLY_MEANS_SQL,
    "concentration_facts": CONCENTRATION_FACTS_SQL,
    "temperature_facts": TEMPERATURE_FACTS_SQL,
    "time_dimension": TIME_DIMENSION_SQL,
    "sensor_dimension": SENSOR_DIMENSION_SQL,
    "reverse_geocode": REVERSE_GEOCODE_SQL,
    "assign_timezone": ASSIGN_TIMEZONE_SQL,
    "location_dimension": LOCATION_DIMENSION_SQL,
    "warehouse_concentration": WAREHOUSE_CONCENTRATION_SQL,
    "warehouse_temperature": WAREHOUSE_TEMPERATURE_SQL,
    "orphan_facts": ORPHAN_FACTS_SQL,
    "build_warehouse": BUILD_WAREHOUSE_SQL,
    "locations_by_country": LOCATIONS_BY_COUNTRY_SQL,
    "locations_by_city": LOCATIONS_BY_CITY_SQL,
    "sensors_for_city": SENSORS_FOR_CITY_SQL,
    "location_measurements": LOCATION_MEASUREMENTS_SQL,
    "city_measurements": CITY_MEASUREMENTS_SQL,
    "combined_measurements": COMBINED_MEASUREMENTS_SQL,
    "available_hours": AVAILABLE_HOURS_SQL,
    "star_measurements": STAR_MEASUREMENTS_SQL,
    "daily_city_means": DAILY_CITY_MEANS_SQL,
    "hourly_profile_by_city": HOURLY_PROFILE_BY_CITY_SQL,
    "country_monthly_summary": COUNTRY_MONTHLY_SUMMARY_SQL,
    "sensor_daily_coverage": SENSOR_DAILY_COVERAGE_SQL,
    "latest_reading_per_sensor": LATEST_READING_PER_SENSOR_SQL,
    "colocated_spread": COLOCATED_SPREAD_SQL,
    "nearest_locations": NEAREST_LOCATIONS_SQL,
    "quarantine_invalid_files": QUARANTINE_INVALID_FILES_SQL,
    "location_coordinate_conflicts": LOCATION_COORDINATE_CONFLICTS_SQL,
    "sensor_type_conflicts": SENSOR_TYPE_CONFLICTS_SQL,
    "folder_quality_report": FOLDER_QUALITY_REPORT_SQL,
    "reading_quality_by_type": READING_QUALITY_BY_TYPE_SQL,
}
