"""Expected-result SQL (DuckDB dialect) for the weather and board jobs."""

from tidewater.plans.arrivals_sql import EVENTS_SQL, occupancy_sql
from tidewater.plans.stations_sql import STATION_DIMENSION_SQL

# Spark's initcap: lower case, then upper-case the first letter of each
# space-separated word.
TITLE_SQL = ("array_to_string(list_transform(string_split(lower(replace({s}, '_', ' ')), ' '), "
             "lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')")

CURRENT_WEATHER_SQL = f"""
WITH last AS (
  SELECT temperature, status FROM weather_readings
  ORDER BY key_ts DESC, "partition" DESC, "offset" DESC LIMIT 1
),
now AS (
  SELECT coalesce((SELECT temperature FROM last), 70.0) AS temperature,
         coalesce((SELECT status FROM last), 'sunny') AS status
)
SELECT temperature, status, CAST(trunc(temperature) AS INTEGER) AS temperature_display,
       {TITLE_SQL.format(s="status")} AS status_label
FROM now"""

STATUS_BOARD_SQL = f"""
WITH dim AS ({STATION_DIMENSION_SQL}),
platforms AS ({occupancy_sql()}),
sides AS (
  SELECT line, station_id, max(CASE WHEN direction = 'a' THEN train_id END) AS train_a,
         max(CASE WHEN direction = 'b' THEN train_id END) AS train_b
  FROM platforms GROUP BY line, station_id
),
totals AS (SELECT station_id, count(*) AS n FROM turnstile_entries GROUP BY station_id),
weather AS ({CURRENT_WEATHER_SQL})
SELECT CAST(row_number() OVER (ORDER BY CASE d.line WHEN 'blue' THEN 0 WHEN 'green' THEN 1
                                                    WHEN 'red' THEN 2 ELSE 3 END,
                                       d."order" NULLS FIRST, d.station_id NULLS FIRST) AS INTEGER) AS board_rank,
       d.line,
       CASE d.line WHEN 'blue' THEN '#1E90FF' WHEN 'red' THEN '#DC143C' WHEN 'green' THEN '#32CD32'
                   ELSE '0xFFFFFF' END AS color,
       d.station_id, d.station_name, d."order",
       coalesce(p.train_a, '---') AS train_a, coalesce(p.train_b, '---') AS train_b,
       coalesce(t.n, 0) AS entries,
       (SELECT temperature_display FROM weather) AS temperature,
       (SELECT status_label FROM weather) AS weather
FROM dim d
LEFT JOIN sides p ON p.line = d.line AND p.station_id = d.station_id
LEFT JOIN totals t ON t.station_id = d.station_id"""

# The board at every hour end H, by brute force: every message keyed before
# H is joined to H and the last one per key is picked.
STATUS_BOARD_HOURLY_HISTORY_SQL = f"""
WITH hours AS (
  SELECT h, epoch_ms(h) AS h_ms FROM (
    SELECT unnest(generate_series(TIMESTAMP '2025-09-01 01:00:00', TIMESTAMP '2025-10-01 00:00:00',
                                  INTERVAL 1 HOUR)) AS h)
),
dim AS ({STATION_DIMENSION_SQL}),
{EVENTS_SQL.strip()},
before AS (
  SELECT hours.h, a.*,
         row_number() OVER (PARTITION BY hours.h, a.line, a.station_id, a.direction
                            ORDER BY a.key_ts DESC, a.topic DESC, a."partition" DESC, a."offset" DESC,
                                     a.phase DESC) AS rn
  FROM applied a JOIN hours ON a.key_ts < hours.h_ms
),
sides AS (
  SELECT h, line, station_id, max(CASE WHEN direction = 'a' THEN train_id END) AS train_a,
         max(CASE WHEN direction = 'b' THEN train_id END) AS train_b
  FROM before WHERE rn = 1 GROUP BY h, line, station_id
),
hourly AS (
  SELECT station_id, (key_ts // 3600000 + 1) * 3600000 AS bucket_ms, count(*) AS n
  FROM turnstile_entries WHERE key_ts < epoch_ms(TIMESTAMP '2025-10-01 00:00:00') GROUP BY ALL
),
totals AS (
  SELECT hours.h, s.station_id, sum(s.n) AS n
  FROM hours JOIN hourly s ON s.bucket_ms <= hours.h_ms GROUP BY hours.h, s.station_id
),
readings AS (
  SELECT hours.h, w.temperature, w.status,
         row_number() OVER (PARTITION BY hours.h ORDER BY w.key_ts DESC, w."partition" DESC, w."offset" DESC) AS rn
  FROM weather_readings w JOIN hours ON w.key_ts < hours.h_ms
),
weather AS (
  SELECT hours.h, coalesce(r.temperature, 70.0) AS temperature, coalesce(r.status, 'sunny') AS status
  FROM hours LEFT JOIN readings r ON r.h = hours.h AND r.rn = 1
)
SELECT hours.h AS snapshot_at, d.line, d.station_id, d.station_name,
       coalesce(p.train_a, '---') AS train_a, coalesce(p.train_b, '---') AS train_b,
       coalesce(t.n, 0) AS entries, CAST(trunc(w.temperature) AS INTEGER) AS temperature,
       {TITLE_SQL.format(s="w.status")} AS weather
FROM hours CROSS JOIN dim d
LEFT JOIN sides p ON p.h = hours.h AND p.line = d.line AND p.station_id = d.station_id
LEFT JOIN totals t ON t.h = hours.h AND t.station_id = d.station_id
LEFT JOIN weather w ON w.h = hours.h"""
