"""Expected-result SQL (DuckDB dialect) for the arrival jobs."""

from tidewater.plans.stations_sql import LINE_OF_SQL

# Registered (line, station_id) pairs, and both halves of every message on
# a known line (departure phase 0 before arrival phase 1).
EVENTS_SQL = f"""
known AS (SELECT DISTINCT {LINE_OF_SQL} AS line, station_id FROM transit_stops),
msgs AS (SELECT * FROM train_arrivals WHERE line IN ('red', 'blue', 'green')),
events AS (
  SELECT topic, "partition", "offset", key_ts, 0 AS phase, 'departure' AS half, line,
         prev_station_id AS station_id,
         CASE WHEN prev_direction = 'a' THEN 'a' ELSE 'b' END AS direction,
         CAST(NULL AS VARCHAR) AS train_id, CAST(NULL AS INTEGER) AS train_status
  FROM msgs WHERE prev_station_id IS NOT NULL AND prev_direction IS NOT NULL
  UNION ALL
  SELECT topic, "partition", "offset", key_ts, 1, 'arrival', line, station_id,
         CASE WHEN direction = 'a' THEN 'a' ELSE 'b' END, train_id, train_status
  FROM msgs
),
applied AS (
  SELECT * FROM events e
  WHERE EXISTS (SELECT 1 FROM known k WHERE k.line = e.line AND k.station_id = e.station_id)
)"""


def occupancy_sql(where: str = "TRUE") -> str:
    """Occupancy over the messages passing ``where``."""
    return f"""
WITH {EVENTS_SQL.replace("FROM train_arrivals WHERE", f"FROM train_arrivals WHERE ({where}) AND")},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY line, station_id, direction
                               ORDER BY key_ts DESC, topic DESC, "partition" DESC, "offset" DESC,
                                        phase DESC) AS rn
  FROM applied
)
SELECT line, station_id, direction, train_id, train_status FROM ranked WHERE rn = 1"""


TRAIN_OCCUPANCY_SQL = occupancy_sql()

TRAIN_OCCUPANCY_AS_OF_SQL = occupancy_sql("key_ts < epoch_ms(TIMESTAMPTZ '2025-09-15 12:00:00+00')")

UNKNOWN_STATION_ARRIVALS_SQL = f"""
WITH {EVENTS_SQL}
SELECT topic, "partition", "offset", half, line, station_id FROM events e
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.line = e.line AND k.station_id = e.station_id)"""

KNOWN_STATION_ARRIVALS_SQL = f"""
WITH {EVENTS_SQL}
SELECT topic, "partition", "offset", key_ts, station_id, train_id, direction, line, train_status,
       prev_station_id, prev_direction
FROM msgs m
WHERE EXISTS (SELECT 1 FROM known k WHERE k.line = m.line AND k.station_id = m.station_id)"""

ARRIVALS_BY_LINE_SQL = """
SELECT line, topic, "partition", "offset", train_id, station_id FROM train_arrivals
WHERE line IN ('red', 'blue', 'green')"""

TRAIN_STATUS_LABELS_SQL = """
WITH named AS (
  SELECT topic, "partition", "offset", train_id, train_status,
         CASE train_status WHEN 0 THEN 'out_of_service' WHEN 1 THEN 'in_service'
                           WHEN 2 THEN 'broken_down' ELSE 'out_of_service' END AS status_name
  FROM train_arrivals
)
SELECT *, replace(status_name, '_', ' ') AS status_label FROM named"""

INVALID_TRAIN_IDS_SQL = """
SELECT topic, "partition", "offset", line, train_id FROM train_arrivals
WHERE line IN ('red', 'blue', 'green')
  AND (train_id IS NULL
       OR NOT regexp_full_match(train_id, upper(left(line, 1)) || 'L([0-9]{3}|[1-9][0-9]{3,})'))"""

OUT_OF_ORDER_ARRIVALS_SQL = """
WITH scanned AS (
  SELECT topic, "partition", "offset", key_ts,
         max(key_ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
  FROM train_arrivals
)
SELECT topic, "partition", "offset", key_ts, ahead - key_ts AS behind_ms FROM scanned
WHERE key_ts < ahead"""

HOURLY_ARRIVALS_PER_STATION_SQL = """
SELECT line, station_id, make_timestamp((key_ts // 3600000) * 3600000000) AS window_start,
       make_timestamp((key_ts // 3600000 + 1) * 3600000000) AS window_end,
       count(*) AS arrivals, count(DISTINCT train_id) AS trains
FROM train_arrivals WHERE line IN ('red', 'blue', 'green')
GROUP BY ALL"""

MERGED_TRANSIT_FEED_SQL = r"""
WITH feed AS (
  SELECT topic, "partition", "offset", key_ts FROM train_arrivals
  UNION ALL SELECT topic, "partition", "offset", key_ts FROM turnstile_entries
  UNION ALL SELECT topic, "partition", "offset", key_ts FROM weather_readings
),
tagged AS (
  SELECT *, CASE WHEN regexp_full_match(topic, 'transit\.station\.arrivals\..+') THEN 'arrival'
                 WHEN topic = 'transit.station.turnstiles' THEN 'turnstile'
                 WHEN topic = 'transit.weather.readings' THEN 'weather' END AS kind
  FROM feed WHERE regexp_full_match(topic, 'transit\..*')
)
SELECT * FROM tagged WHERE kind IS NOT NULL"""


def _redeliveries(feed: str, payload: str) -> str:
    return f"""
SELECT feed, topic, "partition", "offset", first_partition, first_offset FROM (
  SELECT '{feed}' AS feed, topic, "partition", "offset",
         first_value("partition") OVER w AS first_partition, first_value("offset") OVER w AS first_offset,
         row_number() OVER w AS rn
  FROM {feed}
  WINDOW w AS (PARTITION BY topic, key_ts, {payload} ORDER BY "partition", "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
) WHERE rn > 1"""


REDELIVERED_MESSAGES_SQL = "\nUNION ALL\n".join([
    _redeliveries("train_arrivals", "station_id, train_id, direction, line, train_status, prev_station_id, "
                                    "prev_direction"),
    _redeliveries("turnstile_entries", "station_id, station_name, line"),
    _redeliveries("weather_readings", "temperature, status"),
])

PLATFORM_HEADWAYS_SQL = f"""
WITH {EVENTS_SQL},
kept AS (
  SELECT line, station_id, CASE WHEN direction = 'a' THEN 'a' ELSE 'b' END AS direction, train_id, key_ts,
         topic, "partition", "offset",
         row_number() OVER (PARTITION BY line, station_id, CASE WHEN direction = 'a' THEN 'a' ELSE 'b' END,
                                         train_id, key_ts
                            ORDER BY topic, "partition", "offset") AS copy
  FROM msgs m
  WHERE EXISTS (SELECT 1 FROM known k WHERE k.line = m.line AND k.station_id = m.station_id)
),
gaps AS (
  SELECT *, (key_ts - lag(key_ts) OVER (PARTITION BY line, station_id, direction
                                         ORDER BY key_ts, topic, "partition", "offset")) / 1000.0 AS gap
  FROM kept WHERE copy = 1
)
SELECT line, station_id, direction, make_timestamp((key_ts // 3600000) * 3600000000) AS window_start,
       make_timestamp((key_ts // 3600000 + 1) * 3600000000) AS window_end, count(*) AS arrivals,
       avg(gap) AS mean_gap_s, max(gap) AS max_gap_s
FROM gaps GROUP BY ALL"""

SEGMENT_TRAVEL_TIMES_SQL = """
WITH valid AS (
  SELECT * FROM train_arrivals
  WHERE line IN ('red', 'blue', 'green')
    AND regexp_full_match(train_id, upper(line[1]) || 'L([0-9]{3}|[1-9][0-9]{3,})')
),
moments AS (SELECT DISTINCT line, train_id, key_ts FROM valid),
ordered AS (SELECT *, lag(key_ts) OVER (PARTITION BY line, train_id ORDER BY key_ts) AS started FROM moments),
trips AS (
  SELECT DISTINCT v.line, v.train_id, v.prev_station_id, v.station_id, v.key_ts, o.started
  FROM valid v JOIN ordered o USING (line, train_id, key_ts)
  WHERE v.prev_station_id IS NOT NULL AND v.prev_direction IS NOT NULL
    AND EXISTS (SELECT 1 FROM valid b WHERE b.line = v.line AND b.train_id = v.train_id AND b.key_ts = o.started
                AND b.station_id = v.prev_station_id)
)
SELECT line, prev_station_id, station_id, count(*) AS trips, avg(key_ts - started) / 1000 AS mean_s,
       median(key_ts - started) / 1000 AS median_s, max(key_ts - started) / 1000 AS max_s
FROM trips GROUP BY ALL"""
