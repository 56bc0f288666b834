"""Expected-result SQL (DuckDB dialect) for the station and route jobs."""

# Line of a stop row by the first true flag; green is the default.
LINE_OF_SQL = ("CASE WHEN coalesce(red, false) THEN 'red' WHEN coalesce(blue, false) THEN 'blue' "
               "ELSE 'green' END")
STRICT_LINE_OF_SQL = ("CASE WHEN coalesce(red, false) THEN 'red' WHEN coalesce(blue, false) THEN 'blue' "
                      "WHEN coalesce(green, false) THEN 'green' END")

# Stop rows once per line whose flag is true.
STOP_LINES_SQL = """
on_line AS (
  SELECT 'red' AS line, * FROM transit_stops WHERE coalesce(red, false)
  UNION ALL SELECT 'blue' AS line, * FROM transit_stops WHERE coalesce(blue, false)
  UNION ALL SELECT 'green' AS line, * FROM transit_stops WHERE coalesce(green, false)
)"""

STATION_DIMENSION_SQL = f"""
WITH rec AS (SELECT stop_id, station_id, station_name, "order", {LINE_OF_SQL} AS line FROM transit_stops),
ranked AS (SELECT *, row_number() OVER (PARTITION BY line, station_id ORDER BY stop_id DESC) AS rn FROM rec)
SELECT station_id, station_name, "order", line FROM ranked WHERE rn = 1"""

STATION_DIMENSION_STRICT_SQL = f"""
WITH rec AS (SELECT stop_id, station_id, station_name, "order", {STRICT_LINE_OF_SQL} AS line
             FROM transit_stops),
ranked AS (SELECT *, row_number() OVER (PARTITION BY line, station_id ORDER BY stop_id DESC) AS rn
           FROM rec WHERE line IS NOT NULL)
SELECT station_id, station_name, "order", line FROM ranked WHERE rn = 1"""

STATION_CHANGE_RECORDS_SQL = f"""
SELECT station_id, station_name, "order", {LINE_OF_SQL} AS line FROM transit_stops"""

ROUTE_TOPOLOGY_SQL = f"""
WITH {STOP_LINES_SQL},
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY line, station_id ORDER BY "order" NULLS FIRST, stop_id) AS rn
  FROM on_line
),
route AS (SELECT line, station_id, station_name, "order" FROM firsts WHERE rn = 1)
SELECT line, station_id, station_name, "order",
       CAST(row_number() OVER w - 1 AS INTEGER) AS position,
       lag(station_id) OVER w AS a_station_id, lead(station_id) OVER w AS b_station_id
FROM route
WINDOW w AS (PARTITION BY line ORDER BY "order" NULLS FIRST, station_id NULLS FIRST)"""

ROUTE_TOPOLOGY_BY_NAME_SQL = f"""
WITH {STOP_LINES_SQL},
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY line, station_name ORDER BY "order" NULLS FIRST, stop_id) AS rn
  FROM on_line
),
route AS (SELECT line, station_name, station_id, "order", stop_id FROM firsts WHERE rn = 1)
SELECT line, station_name, station_id, "order",
       CAST(row_number() OVER w - 1 AS INTEGER) AS position,
       lag(station_id) OVER w AS a_station_id, lead(station_id) OVER w AS b_station_id
FROM route
WINDOW w AS (PARTITION BY line ORDER BY "order" NULLS FIRST, stop_id)"""

SLUG_SQL = ("replace(replace(replace(replace(lower(station_name), '/', '_and_'), ' ', '_'), '-', '_'), "
            "'''', '')")

STATION_TOPICS_SQL = f"""
SELECT DISTINCT station_id, station_name, {SLUG_SQL} AS slug,
       'transit.station.arrivals.' || {SLUG_SQL} AS topic
FROM transit_stops WHERE station_name IS NOT NULL"""

STATION_NAME_CONFLICTS_SQL = f"""
WITH named AS (SELECT station_id, station_name, {SLUG_SQL} AS slug FROM transit_stops
               WHERE station_name IS NOT NULL)
SELECT 'names_per_station' AS kind, CAST(station_id AS VARCHAR) AS subject,
       count(DISTINCT station_name) AS variants
FROM named GROUP BY station_id HAVING count(DISTINCT station_name) > 1
UNION ALL
SELECT 'stations_per_name', station_name, count(DISTINCT station_id)
FROM named GROUP BY station_name HAVING count(DISTINCT station_id) > 1
UNION ALL
SELECT 'stations_per_slug', slug, count(DISTINCT station_id)
FROM named GROUP BY slug HAVING count(DISTINCT station_id) > 1"""

RIDERSHIP_PROFILE_MISSES_SQL = """
WITH flagged AS (
  SELECT * FROM transit_stops
  WHERE coalesce(red, false) OR coalesce(blue, false) OR coalesce(green, false)
),
ranked AS (SELECT station_id, station_name,
                  row_number() OVER (PARTITION BY station_id ORDER BY stop_id DESC) AS rn FROM flagged)
SELECT station_id, station_name FROM ranked
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM ridership_profiles p WHERE p.station_id = ranked.station_id)"""

INCREMENTAL_STOP_INGEST_SQL = "SELECT * FROM transit_stops"

# Breadth-first search over the route graph: walks of every length up to
# the number of stations, then the shortest per pair.
STATION_HOP_DISTANCES_SQL = f"""
WITH RECURSIVE {STOP_LINES_SQL},
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY line, station_id ORDER BY "order" NULLS FIRST, stop_id) AS rn
  FROM on_line
),
route AS (SELECT line, station_id, "order" FROM firsts WHERE rn = 1),
linked AS (
  SELECT station_id, lead(station_id) OVER (PARTITION BY line ORDER BY "order" NULLS FIRST,
                                                                  station_id NULLS FIRST) AS nxt
  FROM route
),
edges AS (
  SELECT station_id AS src, nxt AS dst FROM linked WHERE nxt IS NOT NULL AND station_id IS NOT NULL
  UNION SELECT nxt, station_id FROM linked WHERE nxt IS NOT NULL AND station_id IS NOT NULL
),
walks(src, dst, hops) AS (
  SELECT DISTINCT src, src, 0 FROM edges
  UNION
  SELECT w.src, e.dst, w.hops + 1 FROM walks w JOIN edges e ON e.src = w.dst
  WHERE w.hops < (SELECT count(DISTINCT src) FROM edges)
)
SELECT src AS from_station_id, dst AS to_station_id, CAST(min(hops) AS INTEGER) AS hops
FROM walks WHERE src <> dst GROUP BY src, dst"""
