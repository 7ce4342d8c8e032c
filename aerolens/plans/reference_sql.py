"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Run over views named after the tables (``lake_lines``, ``lake_commits``,
``reading_messages``, ``alert_messages``). The tests compare each query with
its SQL here. The lake decode below is the strict rule of the decoder: a line
is one JSON object or gives six nulls; each field keeps its value only when it
has the right JSON type (integers for id and timestamp, numbers or the string
"NaN" for the doubles).
"""

# The committed lake, each non-blank line decoded into the six reading fields.
LAKE_ROWS_CTE = """
committed AS (
    SELECT path, line FROM lake_lines
    WHERE path IN (SELECT path FROM lake_commits WHERE action = 'add')
      AND trim(line, ' ' || chr(9) || chr(10) || chr(13)) <> ''
),
parsed AS (
    SELECT path, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line::JSON END AS j
    FROM committed
),
lake AS (
    SELECT
        CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract_string(j, '$.id') AS INTEGER) END AS id,
        CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract_string(j, '$.timestamp') AS BIGINT) END AS "timestamp",
        {doubles},
        path AS input_file_name,
        string_split(path, '/')[-1] AS file_name
    FROM parsed
)
"""

_DOUBLE = """CASE json_type(j, '$.{f}')
             WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.{f}') AS DOUBLE)
             WHEN 'BIGINT' THEN CAST(json_extract(j, '$.{f}') AS DOUBLE)
             WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.{f}') AS DOUBLE)
             WHEN 'VARCHAR' THEN CASE WHEN json_extract_string(j, '$.{f}') = 'NaN' THEN 'NaN'::DOUBLE END
        END AS {f}"""

LAKE_ROWS_CTE = LAKE_ROWS_CTE.replace(
    "{doubles}", ",\n        ".join(_DOUBLE.format(f=f) for f in ("latitude", "longitude", "altitude", "dangerousity"))
)

_WITH = "WITH " + LAKE_ROWS_CTE

LAKE_PROVENANCE = _WITH + """
SELECT id, "timestamp", latitude, longitude, altitude, dangerousity, input_file_name, file_name FROM lake
"""

TOTAL_ALERTS = _WITH + """
SELECT count(*) FILTER (WHERE dangerousity > 0.9) AS total_alerts FROM lake
"""

ALERTS_BY_DAY_OF_WEEK = _WITH + """
SELECT dayname(epoch_ms("timestamp")) AS day_of_week, count(*) AS total_alerts
FROM lake WHERE dangerousity > 0.9 GROUP BY 1
"""

ALERTS_BY_HOUR_OF_DAY = _WITH + """
SELECT CAST(hour(epoch_ms("timestamp")) AS INTEGER) AS hour_of_day, count(*) AS total_alerts
FROM lake WHERE dangerousity > 0.9 GROUP BY 1
"""

ALERTS_BY_DAY = _WITH + """
SELECT CAST(epoch_ms("timestamp") AS DATE) AS day, count(*) AS total_alerts
FROM lake WHERE dangerousity > 0.9 GROUP BY 1
"""

# Europe/Paris wall clock: the UTC instant, then that zone's local time.
_PARIS = """timezone('Europe/Paris', timezone('UTC', epoch_ms("timestamp")))"""

ALERTS_BY_DAY_OF_WEEK_IN_ZONE = _WITH + f"""
SELECT dayname({_PARIS}) AS day_of_week, count(*) AS total_alerts
FROM lake WHERE dangerousity > 0.9 GROUP BY 1
"""

ALERTS_BY_HOUR_OF_DAY_IN_ZONE = _WITH + f"""
SELECT CAST(hour({_PARIS}) AS INTEGER) AS hour_of_day, count(*) AS total_alerts
FROM lake WHERE dangerousity > 0.9 GROUP BY 1
"""

ALERTS_BY_ALTITUDE = _WITH + """
SELECT altitude, file_name, count(*) AS total_alerts
FROM lake WHERE dangerousity > 0.9 GROUP BY 1, 2
"""

ALERTS_BY_ALTITUDE_BAND = _WITH + """
SELECT floor(altitude / 1000.0) * 1000.0 AS altitude_band, count(*) AS total_alerts
FROM lake WHERE dangerousity > 0.9 GROUP BY 1
"""

ALERTS_BY_WEEKDAY_AND_HOUR = _WITH + """
SELECT dayname(epoch_ms("timestamp")) AS day_of_week, CAST(hour(epoch_ms("timestamp")) AS INTEGER) AS hour_of_day,
       count(*) AS total_alerts
FROM lake WHERE dangerousity > 0.9 GROUP BY 1, 2
"""

ALERT_SHARE_BY_HOUR_OF_DAY = _WITH + """
SELECT CAST(hour(epoch_ms("timestamp")) AS INTEGER) AS hour_of_day, count(*) AS readings,
       count(*) FILTER (WHERE dangerousity > 0.9) AS alerts,
       CAST(count(*) FILTER (WHERE dangerousity > 0.9) AS DOUBLE) / count(*) AS share
FROM lake GROUP BY 1
"""

LAKE_DISTINCT_READINGS = _WITH + """
SELECT id, "timestamp", latitude, longitude, altitude, dangerousity, count(*) AS copies
FROM lake GROUP BY ALL
"""

RUN_ALERT_REPORTS = _WITH + """,
alerts AS (SELECT * FROM lake WHERE dangerousity > 0.9)
SELECT 'total_alerts' AS report, NULL::VARCHAR AS day_of_week, NULL::INTEGER AS hour_of_day, NULL::DOUBLE AS altitude,
       NULL::VARCHAR AS file_name, count(*) AS total_alerts FROM alerts
UNION ALL
SELECT 'alerts_by_day_of_week', dayname(epoch_ms("timestamp")), NULL, NULL, NULL, count(*) FROM alerts GROUP BY 2
UNION ALL
SELECT 'alerts_by_hour_of_day', NULL, CAST(hour(epoch_ms("timestamp")) AS INTEGER), NULL, NULL, count(*) FROM alerts GROUP BY 3
UNION ALL
SELECT 'alerts_by_altitude', NULL, NULL, altitude, file_name, count(*) FROM alerts GROUP BY 4, 5
"""

ALERT_HOTSPOTS = _WITH + """
SELECT floor(latitude / 10.0) * 10.0 AS latitude_cell, floor(longitude / 10.0) * 10.0 AS longitude_cell,
       count(*) AS total_alerts
FROM lake WHERE dangerousity > 0.9 GROUP BY 1, 2
"""

ARCHIVE_LAG = _WITH + """,
per_file AS (SELECT input_file_name AS path, count(*) AS rows_in_file, max("timestamp") AS newest FROM lake GROUP BY 1)
SELECT c.batch_id, count(*) AS files, coalesce(sum(p.rows_in_file), 0) AS rows,
       max(p.newest) AS newest_reading_ms, max(c.modification_time) AS committed_ms,
       max(c.modification_time) - max(p.newest) AS lag_ms
FROM lake_commits AS c LEFT JOIN per_file AS p ON c.path = p.path
WHERE c.action = 'add'
GROUP BY c.batch_id
"""

TOPIC_OFFSET_GAPS = """
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets
FROM reading_messages GROUP BY "partition"
"""

DISTINCT_ALERT_MESSAGES = """
SELECT "key", "value", count(*) AS copies FROM alert_messages GROUP BY "key", "value"
"""

LAKE_ORPHAN_FILES = """
SELECT path, count(*) AS lines, sum(octet_length(encode(line)) + 1) AS bytes
FROM lake_lines WHERE path NOT IN (SELECT path FROM lake_commits)
GROUP BY path
"""

# Field types merged over all committed object lines: integers give bigint
# (DuckDB reports UBIGINT, BIGINT or, when signs mix, HUGEINT), any fraction or
# exponent gives double, and strings, mixed kinds or only nulls give string.
LAKE_SCHEMA_INFERENCE = """
WITH committed AS (
    SELECT line FROM lake_lines
    WHERE path IN (SELECT path FROM lake_commits WHERE action = 'add')
      AND trim(line, ' ' || chr(9) || chr(10) || chr(13)) <> ''
),
objs AS (SELECT line::JSON AS j FROM committed WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
merged AS (SELECT json_group_structure(j) AS s FROM objs)
SELECT k.key AS column_name,
       CASE json_extract_string(s, '$."' || k.key || '"')
            WHEN 'UBIGINT' THEN 'bigint' WHEN 'BIGINT' THEN 'bigint' WHEN 'HUGEINT' THEN 'bigint'
            WHEN 'DOUBLE' THEN 'double'
            ELSE 'string' END AS data_type
FROM merged, json_each(merged.s) AS k
"""
