"""Expected-result SQL (DuckDB dialect) for the turnstile and ridership jobs."""

TURNSTILE_SUMMARY_SQL = """
SELECT station_id, count(*) AS "count" FROM turnstile_entries GROUP BY station_id"""

TURNSTILE_TABLE_COUNTS_SQL = """
WITH current AS (
  SELECT station_id, row_number() OVER (PARTITION BY key_ts ORDER BY "partition" DESC, "offset" DESC) AS rn
  FROM turnstile_entries
)
SELECT station_id, count(*) AS "count" FROM current WHERE rn = 1 GROUP BY station_id"""

HOURLY_TURNSTILE_COUNTS_SQL = """
SELECT station_id, make_timestamp((key_ts // 3600000) * 3600000000) AS window_start,
       make_timestamp((key_ts // 3600000 + 1) * 3600000000) AS window_end, count(*) AS entries
FROM turnstile_entries GROUP BY ALL"""

# Average rides of the UTC day type, rounded half to even (isodow: 6 Sat, 7 Sun).
DAY_RIDES_SQL = """round_even(CASE isodow({t}) WHEN 6 THEN avg_saturday_rides
                                 WHEN 7 THEN avg_sunday_holiday_rides
                                 ELSE avg_weekday_rides END, 0)"""

EXPECTED_ENTRIES_SQL = f"""
WITH slots AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-09-01', TIMESTAMP '2025-09-30 23:55:00',
                                INTERVAL 5 MINUTE)) AS slot_start
)
SELECT p.station_id, s.slot_start,
       CAST(greatest(0, floor({DAY_RIDES_SQL.format(t="s.slot_start")} * h.ridership_ratio / 12))
            AS BIGINT) AS expected_entries
FROM ridership_profiles p CROSS JOIN slots s
LEFT JOIN ridership_hours h ON h.hour = hour(s.slot_start)"""

EXPECTED_ENTRIES_AS_WRITTEN_SQL = """
WITH slots AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-09-01', TIMESTAMP '2025-09-30 23:55:00',
                                INTERVAL 5 MINUTE)) AS slot_start
)
SELECT p.station_id, s.slot_start,
       CAST(greatest(0, floor(round_even(avg_weekday_rides, 0) * h.ridership_ratio / 300)) AS BIGINT)
         AS expected_entries
FROM ridership_profiles p CROSS JOIN slots s
LEFT JOIN ridership_hours h ON h.hour = hour(s.slot_start)"""

OBSERVED_VS_EXPECTED_ENTRIES_SQL = f"""
WITH hours AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-09-01', TIMESTAMP '2025-09-30 23:00:00',
                                INTERVAL 1 HOUR)) AS hour_start
),
observed AS (
  SELECT station_id, make_timestamp((key_ts // 3600000) * 3600000000) AS hour_start, count(*) AS n
  FROM turnstile_entries GROUP BY ALL
),
expected AS (
  SELECT p.station_id, g.hour_start,
         12 * CAST(greatest(0, floor({DAY_RIDES_SQL.format(t="g.hour_start")} * h.ridership_ratio / 12))
                   AS BIGINT) AS expected
  FROM ridership_profiles p CROSS JOIN hours g
  LEFT JOIN ridership_hours h ON h.hour = hour(g.hour_start)
)
SELECT e.station_id, e.hour_start, coalesce(o.n, 0) AS observed, e.expected,
       CASE WHEN e.expected <> 0 THEN coalesce(o.n, 0) / e.expected END AS ratio_observed
FROM expected e LEFT JOIN observed o USING (station_id, hour_start)"""

OBSERVED_HOUR_CURVE_SQL = """
WITH day AS (SELECT unnest(range(24)) AS hour),
per_hour AS (
  SELECT hour(make_timestamp(key_ts * 1000)) AS hour, count(*) AS n FROM turnstile_entries GROUP BY 1
),
total AS (SELECT count(*) AS n FROM turnstile_entries)
SELECT CAST(d.hour AS INTEGER) AS hour,
       CASE WHEN t.n > 0 THEN coalesce(p.n, 0) / t.n ELSE 0.0 END AS observed_ratio,
       r.ridership_ratio AS curve_ratio
FROM day d CROSS JOIN total t
LEFT JOIN per_hour p ON p.hour = d.hour
LEFT JOIN ridership_hours r ON r.hour = d.hour"""

ENTRIES_BY_WEATHER_SQL = """
WITH hours AS (SELECT (1756684800 + 3600 * h) * 1000 AS start_ms, h FROM range(720) t(h)),
readings AS (
  SELECT key_ts, arg_max(status, ("partition", "offset")) AS status FROM weather_readings GROUP BY key_ts
),
weather AS (
  SELECT h.start_ms, h.h % 24 AS hour_of_day, coalesce(r.status, 'sunny') AS weather
  FROM hours h ASOF LEFT JOIN readings r ON h.start_ms >= r.key_ts
),
counted AS (SELECT key_ts // 3600000 * 3600000 AS start_ms, count(*) AS n FROM turnstile_entries GROUP BY ALL)
SELECT weather, hour_of_day, count(*) AS hours, CAST(coalesce(sum(n), 0) AS BIGINT) AS entries,
       coalesce(sum(n), 0) / count(*) AS entries_per_hour
FROM weather LEFT JOIN counted USING (start_ms) GROUP BY weather, hour_of_day"""


PASSENGER_WAIT_TIMES_SQL = """
WITH trains AS (
  SELECT DISTINCT line, station_id, key_ts AS arrives FROM train_arrivals WHERE train_status = 1
),
waits AS (
  SELECT e.line, e.station_id, e.key_ts // 3600000 % 24 AS hour_of_day, t.arrives - e.key_ts AS wait
  FROM turnstile_entries e ASOF LEFT JOIN trains t
    ON e.line = t.line AND e.station_id = t.station_id AND e.key_ts <= t.arrives
  WHERE e.line IN ('red', 'blue', 'green')
)
SELECT line, station_id, hour_of_day, count(*) AS entries, count(*) - count(wait) AS stranded, avg(wait) / 1000 AS mean_wait_s,
       quantile_disc(wait, 0.9) / 1000 AS p90_wait_s
FROM waits GROUP BY ALL"""
