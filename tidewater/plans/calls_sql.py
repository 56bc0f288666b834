"""Expected-result SQL (DuckDB dialect) for the call jobs, over views named like
the feed tables.  Tests run these against the same Parquet files and compare
with the Spark jobs row for row."""

from tidewater.schemas import CALL_FIELDS

# Decoded call rows: valid UTF-8, valid JSON, an object; call_date_time only
# from the exact yyyy-MM-ddTHH:mm:ss.SSS layout.
DECODED_CALLS_SQL = r"""
raw AS (
  SELECT topic, "partition", "offset", "timestamp", value, try(decode(value)) AS txt
  FROM call_messages
),
checked AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN json_type(txt) = 'OBJECT'
                 ELSE false END AS is_object
  FROM raw
),
decoded AS (
  SELECT topic, "partition", "offset", "timestamp",
    json_extract_string(txt, '$.crime_id') AS crime_id,
    json_extract_string(txt, '$.original_crime_type_name') AS original_crime_type_name,
    json_extract_string(txt, '$.report_date') AS report_date,
    json_extract_string(txt, '$.call_date') AS call_date,
    json_extract_string(txt, '$.offense_date') AS offense_date,
    json_extract_string(txt, '$.call_time') AS call_time,
    CASE WHEN regexp_full_match(json_extract_string(txt, '$.call_date_time'),
                                '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
         THEN try_strptime(json_extract_string(txt, '$.call_date_time'), '%Y-%m-%dT%H:%M:%S.%g')
    END AS call_date_time,
    json_extract_string(txt, '$.disposition') AS disposition,
    json_extract_string(txt, '$.address') AS address,
    json_extract_string(txt, '$.city') AS city,
    json_extract_string(txt, '$.state') AS state,
    json_extract_string(txt, '$.agency_id') AS agency_id,
    json_extract_string(txt, '$.address_type') AS address_type,
    json_extract_string(txt, '$.common_location') AS common_location
  FROM checked WHERE is_object
)"""

DECODE_CALL_MESSAGES_SQL = f"""WITH {DECODED_CALLS_SQL}
SELECT topic, "partition", "offset", crime_id, original_crime_type_name, report_date, call_date,
       offense_date, call_time, call_date_time, disposition, address, city, state, agency_id,
       address_type, common_location
FROM decoded"""

CALL_DECODE_REJECTS_SQL = f"""WITH {DECODED_CALLS_SQL}
SELECT topic, "partition", "offset", "timestamp", value FROM checked WHERE NOT is_object"""

DISTINCT_CALL_EVENTS_SQL = f"""WITH {DECODED_CALLS_SQL}
SELECT DISTINCT original_crime_type_name, disposition, call_date_time FROM decoded"""

_TRIPLE_COUNTS = """
triples AS (
  SELECT DISTINCT original_crime_type_name, disposition, call_date_time FROM decoded
  WHERE call_date_time IS NOT NULL
),
counts AS (
  SELECT date_trunc('hour', call_date_time) AS ws, original_crime_type_name, disposition,
         count(*) AS n
  FROM triples GROUP BY ALL
)"""

HOURLY_COUNTS_BY_DISPOSITION_SQL = f"""WITH {DECODED_CALLS_SQL}, {_TRIPLE_COUNTS}
SELECT strftime(ws, '%Y-%m-%d %H:%M:%S') AS "start",
       strftime(ws + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S') AS "end",
       original_crime_type_name, disposition, n AS "count"
FROM counts"""

HOURLY_CALL_COUNTS_SQL = f"""WITH {DECODED_CALLS_SQL}, {_TRIPLE_COUNTS}
SELECT strftime(ws, '%Y-%m-%d %H:%M:%S') AS "start",
       strftime(ws + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S') AS "end",
       original_crime_type_name, c.description, n AS "count"
FROM counts JOIN disposition_codes c ON counts.disposition = c.disposition_code"""

CALLS_WITHOUT_CODE_SQL = f"""WITH {DECODED_CALLS_SQL}
SELECT disposition, count(*) AS calls FROM decoded
WHERE NOT EXISTS (SELECT 1 FROM disposition_codes c WHERE c.disposition_code = decoded.disposition)
GROUP BY disposition"""

LATEST_CALL_BY_ID_SQL = f"""WITH {DECODED_CALLS_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY crime_id
                               ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM decoded WHERE crime_id IS NOT NULL
)
SELECT crime_id, original_crime_type_name, call_date_time, disposition, address, address_type,
       common_location, "partition", "offset"
FROM ranked WHERE rn = 1"""

# Streamed-count lateness: batch b holds offsets [200b, 200b + 200); the
# watermark at its start is the greatest call time of earlier batches - 10 min.
LATE_CALL_DROPS_SQL = f"""WITH {DECODED_CALLS_SQL},
rows AS (SELECT *, "offset" // 200 AS b FROM decoded WHERE call_date_time IS NOT NULL),
maxima AS (SELECT b, max(call_date_time) AS m FROM rows GROUP BY b),
marks AS (
  SELECT b, max(m) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 10 MINUTE AS wm
  FROM maxima
)
SELECT topic, "partition", "offset", crime_id, call_date_time,
       date_trunc('hour', call_date_time) + INTERVAL 1 HOUR AS window_end,
       CAST(epoch(wm) - epoch(call_date_time) AS BIGINT) AS lateness_seconds
FROM rows JOIN marks USING (b)
WHERE date_trunc('hour', call_date_time) + INTERVAL 1 HOUR <= wm"""

# Emitted rows of the streamed count: late rows dropped, windows closed by the
# final watermark only.
HOURLY_CALL_COUNTS_STREAMED_SQL = f"""WITH {DECODED_CALLS_SQL},
rows AS (SELECT *, "offset" // 200 AS b FROM decoded WHERE call_date_time IS NOT NULL),
maxima AS (SELECT b, max(call_date_time) AS m FROM rows GROUP BY b),
marks AS (
  SELECT b, max(m) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 10 MINUTE AS wm
  FROM maxima
),
kept AS (
  SELECT rows.* FROM rows JOIN marks USING (b)
  WHERE wm IS NULL OR date_trunc('hour', call_date_time) + INTERVAL 1 HOUR > wm
),
triples AS (SELECT DISTINCT original_crime_type_name, disposition, call_date_time FROM kept),
counts AS (
  SELECT date_trunc('hour', call_date_time) AS ws, original_crime_type_name, disposition,
         count(*) AS n
  FROM triples GROUP BY ALL
)
SELECT strftime(ws, '%Y-%m-%d %H:%M:%S') AS "start",
       strftime(ws + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S') AS "end",
       original_crime_type_name, c.description, n AS "count"
FROM counts JOIN disposition_codes c ON counts.disposition = c.disposition_code
WHERE ws + INTERVAL 1 HOUR <= (SELECT max(call_date_time) - INTERVAL 10 MINUTE FROM rows)"""

CALL_TYPE_VARIANTS_SQL = f"""WITH {DECODED_CALLS_SQL},
per_variant AS (
  SELECT lower(trim(original_crime_type_name)) AS normalized_type, original_crime_type_name AS variant,
         count(*) AS calls
  FROM decoded WHERE original_crime_type_name IS NOT NULL GROUP BY ALL
)
SELECT * FROM per_variant
WHERE normalized_type IN (SELECT normalized_type FROM per_variant GROUP BY 1 HAVING count(*) > 1)"""

REPEAT_CALL_ADDRESSES_SQL = f"""WITH {DECODED_CALLS_SQL},
latest AS (
  SELECT lower(trim(address, ' ')) AS address, call_date_time AS made_at,
         row_number() OVER (PARTITION BY crime_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS place
  FROM decoded WHERE crime_id IS NOT NULL
),
calls AS (SELECT address, made_at FROM latest WHERE place = 1 AND made_at IS NOT NULL AND address <> ''),
spans AS (
  SELECT address, made_at, count(*) OVER (PARTITION BY address ORDER BY made_at RANGE BETWEEN CURRENT ROW
                                     AND INTERVAL '23:59:59.999999' FOLLOWING) AS within
  FROM calls
)
SELECT address, count(*) AS calls, max(within) AS most_in_24h, arg_min(made_at, (-within, made_at)) AS busiest_from
FROM spans GROUP BY address HAVING max(within) > 1"""

HOURLY_CALL_SPIKES_SQL = f"""WITH {DECODED_CALLS_SQL},
hourly AS (
  SELECT date_trunc('hour', call_date_time) AS window_start, lower(trim(original_crime_type_name, ' ')) AS crime_type,
         count(DISTINCT crime_id) AS calls
  FROM decoded
  WHERE crime_id IS NOT NULL AND original_crime_type_name IS NOT NULL AND call_date_time IS NOT NULL
  GROUP BY ALL
),
judged AS (
  SELECT h.window_start, h.crime_type, h.calls, coalesce(sum(p.calls), 0) / 7 AS expected
  FROM hourly h LEFT JOIN hourly p ON p.crime_type = h.crime_type
    AND p.window_start IN (SELECT h.window_start - to_days(CAST(d AS INTEGER)) FROM range(1, 8) t(d))
  GROUP BY ALL
)
SELECT window_start, crime_type, calls, expected, calls > expected + 3 * sqrt(greatest(expected, 1)) AS spike
FROM judged WHERE window_start >= (SELECT min(window_start) FROM hourly) + INTERVAL 7 DAY"""


CALL_SCHEMA_DRIFT_SQL = f"""WITH {DECODED_CALLS_SQL},
declared AS (SELECT unnest({CALL_FIELDS!r}) AS field),
objects AS (SELECT "timestamp", txt, json_keys(txt) AS names FROM checked WHERE is_object),
fields AS (
  SELECT "timestamp", name AS field, json_type(txt, '$."' || name || '"') AS kind,
         json_extract_string(txt, '$."' || name || '"') AS content
  FROM (SELECT "timestamp", txt, unnest(list_distinct(names)) AS name FROM objects)
),
seen AS (
  SELECT field, count(*) AS present, count(CASE WHEN kind = 'VARCHAR' THEN 1 END) AS texts,
         count(CASE WHEN kind = 'NULL' THEN 1 END) AS nulls, min("timestamp") AS first_at, max("timestamp") AS last_at,
         count(CASE WHEN field = 'call_date_time' AND kind = 'VARCHAR' AND (
           NOT regexp_full_match(content, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}')
           OR try_strptime(content, '%Y-%m-%dT%H:%M:%S.%g') IS NULL) THEN 1 END) AS unreadable
  FROM fields GROUP BY field
)
SELECT coalesce(s.field, d.field) AS field, d.field IS NOT NULL AS declared, coalesce(texts, 0), coalesce(nulls, 0),
       coalesce(present - texts - nulls, 0) AS others, (SELECT count(*) FROM objects) - coalesce(present, 0) AS missing,
       coalesce(unreadable, 0), first_at, last_at
FROM seen s FULL JOIN declared d ON s.field = d.field"""

# Hourly counts with and without the rows that the stream ignored as late.
HOURLY_COUNT_CORRECTIONS_SQL = f"""WITH {DECODED_CALLS_SQL},
rows AS (SELECT *, "offset" // 200 AS b FROM decoded WHERE call_date_time IS NOT NULL),
maxima AS (SELECT b, max(call_date_time) AS m FROM rows GROUP BY b),
marks AS (
  SELECT b, max(m) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS wm
  FROM maxima
),
events AS (
  SELECT original_crime_type_name, disposition, call_date_time, date_trunc('hour', call_date_time) AS ws,
         bool_or(wm IS NULL OR date_trunc('hour', call_date_time) + INTERVAL 1 HOUR > wm) AS in_time
  FROM rows JOIN marks USING (b) GROUP BY ALL
)
SELECT strftime(ws, '%Y-%m-%d %H:%M:%S') AS "start", strftime(ws + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S') AS "end",
       original_crime_type_name, disposition, count(CASE WHEN in_time THEN 1 END) AS published, count(*) AS complete
FROM events WHERE disposition IN (SELECT disposition_code FROM disposition_codes)
GROUP BY ws, original_crime_type_name, disposition HAVING NOT bool_and(in_time)"""
