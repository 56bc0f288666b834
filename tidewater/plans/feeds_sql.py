"""Expected-result SQL (DuckDB dialect) for the feed inventory."""

FEED_INVENTORY_SQL = """
WITH feeds AS (
  SELECT 'call_messages' AS feed, topic, "partition", "offset", timezone('UTC', "timestamp") AS sent_at FROM call_messages
  UNION ALL SELECT 'train_arrivals', topic, "partition", "offset", make_timestamp(key_ts * 1000) FROM train_arrivals
  UNION ALL SELECT 'turnstile_entries', topic, "partition", "offset", make_timestamp(key_ts * 1000) FROM turnstile_entries
  UNION ALL SELECT 'weather_readings', topic, "partition", "offset", make_timestamp(key_ts * 1000) FROM weather_readings
),
ordered AS (SELECT *, lag("offset") OVER (PARTITION BY feed, topic, "partition" ORDER BY "offset") AS before FROM feeds)
SELECT feed, topic, "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       CAST(coalesce(sum("offset" - before - 1), 0) AS BIGINT) AS missing,
       count(CASE WHEN "offset" > before + 1 THEN 1 END) AS gaps, max(sent_at) AS latest_at
FROM ordered GROUP BY feed, topic, "partition" """
