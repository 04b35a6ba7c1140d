"""Shared pieces of the reference SQL (DuckDB dialect) used to test the jobs.

The reference SQL states what a job returns in plain SQL over the input
tables, registered as views under their table names; the tests run it in
DuckDB (session time zone UTC) and compare the result with the Spark job.
"""

from __future__ import annotations

_TEXT = ("trip_id", "driver_id", "vehicle_id", "status", "timestamp")
_NUMBER = ("lat", "lon", "speed", "fare")


def _text(f: str) -> str:
    return f"CASE WHEN json_type(p, '$.{f}') = 'VARCHAR' THEN json_extract_string(p, '$.{f}') END AS \"{f}\""


def _number(f: str) -> str:
    return (
        f"CASE WHEN json_type(p, '$.{f}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
        f"THEN CAST(json_extract(p, '$.{f}') AS DOUBLE) END AS {f}"
    )


# Distinct messages, decoded readings with a valid event time, zone-tagged readings, lake rows.
READINGS_CTE = f"""
msgs AS (
  SELECT DISTINCT ON (topic_partition, log_offset) * FROM telemetry_msgs
),
decoded AS (
  SELECT topic_partition, log_offset, msg_key, broker_time,
         {_text('trip_id')}, {_text('driver_id')}, {_text('vehicle_id')},
         {_number('lat')}, {_number('lon')}, {_number('speed')},
         {_text('status')}, {_number('fare')}, {_text('timestamp')}
  FROM (
    SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
                   THEN payload END AS p
    FROM msgs
  )
),
readings AS (
  SELECT * EXCLUDE ("timestamp", t), timezone('UTC', t) AS event_time
  FROM (
    SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                   THEN try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S')
                   WHEN regexp_full_match("timestamp", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{1,6}}')
                   THEN try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%f') END AS t
    FROM decoded
  )
  WHERE t IS NOT NULL
),
tagged AS (
  SELECT r.*, coalesce((
    SELECT arg_min(z.zone, z.priority) FROM zone_boxes z
    WHERE r.lat BETWEEN z.lat_min AND z.lat_max AND r.lon BETWEEN z.lon_min AND z.lon_max
  ), 'Unknown') AS zone
  FROM readings r
),
lake AS (
  SELECT trip_id, driver_id, vehicle_id, lat, lon, speed, status, fare, event_time, zone,
         CAST(timezone('UTC', event_time) AS DATE) AS event_date
  FROM tagged
),
valid AS (
  SELECT * FROM tagged WHERE vehicle_id IS NOT NULL AND status IN ('idle', 'enroute', 'on_trip')
)"""

# Zone metrics of all tagged readings.
ZONE_METRICS_CTE = """
zone_metrics AS (
  SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, zone,
         count(DISTINCT vehicle_id) AS active_vehicles,
         count(*) FILTER (WHERE status = 'on_trip') AS on_trip_events,
         count(*) FILTER (WHERE status = 'idle') AS idle_events,
         count(*) FILTER (WHERE status = 'enroute') AS enroute_events,
         CAST((2 * count(*) FILTER (WHERE status = 'idle') * 10000
               + greatest(count(*) FILTER (WHERE status IN ('idle', 'enroute', 'on_trip')), 1))
              // (2 * greatest(count(*) FILTER (WHERE status IN ('idle', 'enroute', 'on_trip')), 1))
              AS DECIMAL(18, 0)) / 10000 AS idle_ratio,
         count(DISTINCT trip_id) FILTER (WHERE fare IS NOT NULL) AS trips_completed,
         round(coalesce(sum(CAST(fare AS DECIMAL(24, 6))), 0), 2) AS earnings
  FROM (SELECT *, make_timestamptz(epoch_us(event_time) // 3600000000 * 3600000000) AS window_start FROM tagged)
  GROUP BY window_start, zone
)"""

# Expense lines: one row per (file, line), trailing CR removed, header and fields attached.
EXPENSE_CTE = """
lines AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS line,
         landed_at
  FROM expense_lines
),
csv_lines AS (
  SELECT * FROM lines WHERE suffix(file_name, '.csv')
),
headers AS (
  SELECT file_name, max(line) FILTER (WHERE line_no = 0) AS header FROM csv_lines GROUP BY file_name
),
data_lines AS (
  SELECT l.file_name, l.line_no, l.line, h.header,
         string_split(h.header, ',') AS header_fields, string_split(l.line, ',') AS fields
  FROM csv_lines l JOIN headers h USING (file_name)
  WHERE l.line_no >= 1
),
file_check AS (
  SELECT file_name, max(line) FILTER (WHERE line_no = 0) AS header,
         count(*) FILTER (WHERE line_no >= 1) AS data_rows,
         count(DISTINCT CASE WHEN line_no >= 1 THEN string_split(line, ',')[1] END) AS vehicles
  FROM csv_lines GROUP BY file_name
),
checked AS (
  SELECT * FROM data_lines
  WHERE header = 'vehicle_id,fuel_cost,maintenance_cost,distance_covered,service_flag'
),
dups AS (
  SELECT file_name, line_no, fields[1] AS vehicle_id, 'duplicate vehicle ' || fields[1] AS problem
  FROM (SELECT *, row_number() OVER (PARTITION BY file_name, fields[1] ORDER BY line_no) AS n FROM checked)
  WHERE n > 1
),
value_fields AS (
  SELECT file_name, line_no, fields[1] AS vehicle_id, f.field, f.pos,
         CASE WHEN len(fields) >= f.pos THEN fields[f.pos] END AS value
  FROM checked,
       (VALUES ('fuel_cost', 2), ('maintenance_cost', 3), ('distance_covered', 4)) f(field, pos)
),
value_problems AS (
  SELECT file_name, line_no, field, vehicle_id, value, pos,
         CASE WHEN value IS NULL THEN 'missing'
              WHEN NOT regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN 'not_a_number'
              WHEN CAST(trim(value) AS DOUBLE) < 0 THEN 'negative' END AS problem
  FROM value_fields
),
bad_values AS (
  SELECT * FROM value_problems WHERE problem IS NOT NULL
),
gate AS (
  SELECT c.file_name,
         TRY_CAST(regexp_extract(c.file_name, '(^|/)expenses_([0-9]{4}-[0-9]{2}-[0-9]{2})[.]csv$', 2) AS DATE) AS report_date,
         c.data_rows, c.vehicles,
         coalesce(d.n, 0) + coalesce(v.n, 0) AS problems,
         NOT (c.data_rows = 0 OR c.header IS DISTINCT FROM 'vehicle_id,fuel_cost,maintenance_cost,distance_covered,service_flag')
           AND coalesce(d.n, 0) + coalesce(v.n, 0) = 0 AS passed,
         c.data_rows <> 20 AS warning
  FROM file_check c
  LEFT JOIN (SELECT file_name, count(*) AS n FROM dups GROUP BY file_name) d USING (file_name)
  LEFT JOIN (SELECT file_name, count(*) AS n FROM bad_values GROUP BY file_name) v USING (file_name)
),
cost_rows AS (
  SELECT file_name, line_no,
         TRY_CAST(regexp_extract(file_name, '(^|/)expenses_([0-9]{4}-[0-9]{2}-[0-9]{2})[.]csv$', 2) AS DATE) AS report_date,
         CASE WHEN list_position(header_fields, 'vehicle_id') <= len(fields)
              THEN fields[list_position(header_fields, 'vehicle_id')] END AS vehicle_id,
         CASE WHEN regexp_full_match(trim(fields[list_position(header_fields, 'fuel_cost')]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(trim(fields[list_position(header_fields, 'fuel_cost')]) AS DECIMAL(12, 2)) END AS fuel_cost,
         CASE WHEN regexp_full_match(trim(fields[list_position(header_fields, 'maintenance_cost')]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(trim(fields[list_position(header_fields, 'maintenance_cost')]) AS DECIMAL(12, 2)) END AS maintenance_cost,
         CASE WHEN regexp_full_match(trim(fields[list_position(header_fields, 'distance_covered')]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(trim(fields[list_position(header_fields, 'distance_covered')]) AS DECIMAL(10, 2)) END AS distance_covered,
         coalesce(lower(trim(fields[list_position(header_fields, 'service_flag')])) = 'true', false) AS service_flag
  FROM data_lines
),
costs AS (
  SELECT report_date, vehicle_id, sum(fuel_cost) AS fuel_cost, sum(maintenance_cost) AS maintenance_cost,
         sum(distance_covered) AS distance_covered, bool_or(service_flag) AS service_flag
  FROM cost_rows JOIN (SELECT file_name FROM gate WHERE passed) USING (file_name)
  GROUP BY report_date, vehicle_id
),
days AS (
  SELECT DISTINCT report_date FROM gate WHERE report_date IS NOT NULL
)"""

# Daily profitability of every cost day (needs READINGS_CTE and EXPENSE_CTE).
RECONCILIATION_CTE = """
earnings AS (
  SELECT event_date AS report_date, vehicle_id, count(DISTINCT trip_id) AS trips,
         round(sum(CAST(fare AS DECIMAL(24, 6))), 2) AS earnings
  FROM lake WHERE fare IS NOT NULL AND vehicle_id IS NOT NULL
  GROUP BY event_date, vehicle_id
),
main_zone AS (
  SELECT event_date AS report_date, vehicle_id, arg_min(zone, (-n, zone)) AS main_zone
  FROM (SELECT event_date, vehicle_id, zone, count(*) AS n FROM lake WHERE vehicle_id IS NOT NULL GROUP BY ALL)
  GROUP BY event_date, vehicle_id
),
joined AS (
  SELECT coalesce(c.report_date, e.report_date) AS report_date, coalesce(c.vehicle_id, e.vehicle_id) AS vehicle_id,
         e.trips, e.earnings, c.fuel_cost, c.maintenance_cost, c.distance_covered, c.service_flag
  FROM (SELECT * FROM costs WHERE report_date IN (SELECT report_date FROM days)) c
  FULL OUTER JOIN (SELECT * FROM earnings WHERE report_date IN (SELECT report_date FROM days)) e
    ON c.report_date = e.report_date AND c.vehicle_id = e.vehicle_id
),
filled AS (
  SELECT j.report_date, j.vehicle_id, m.main_zone, coalesce(trips, 0) AS trips,
         coalesce(earnings, 0) AS earnings, distance_covered,
         coalesce(fuel_cost, 0) AS fuel_cost, coalesce(maintenance_cost, 0) AS maintenance_cost,
         coalesce(fuel_cost, 0) + coalesce(maintenance_cost, 0) AS total_cost,
         coalesce(earnings, 0) - coalesce(fuel_cost, 0) - coalesce(maintenance_cost, 0) AS profit,
         coalesce(service_flag, false) AS service_flag
  FROM joined j LEFT JOIN main_zone m USING (report_date, vehicle_id)
),
reconciled AS (
  SELECT *,
         CASE WHEN earnings > 0 THEN
           sign(profit) * CAST((2 * abs(CAST(profit * 100 AS HUGEINT)) * 10000 + CAST(earnings * 100 AS HUGEINT))
                               // (2 * CAST(earnings * 100 AS HUGEINT)) AS DECIMAL(18, 0)) / 10000
         END AS profit_margin,
         profit < 0 AS is_unprofitable
  FROM filled
)"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + body
