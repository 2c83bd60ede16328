WITH messages AS (
  SELECT DISTINCT topic, "partition", "offset", key AS key_bytes, value AS value_bytes,
         "timestamp" AS ts, timestamp_type
  FROM topic_records
), decoded AS (
  SELECT topic, "partition", "offset", ts, timestamp_type, key_bytes, value_bytes,
         coalesce(try(decode(key_bytes)), key_bytes::VARCHAR) AS key,
         (epoch_ms(ts) // 10000 + 1) * 10000 AS window_end_ms,
         -- Non-ASCII characters separate words; only U+0130 and U+212A lower-case to ASCII.
         lower(regexp_replace(replace(replace(value_bytes::VARCHAR, '\xC4\xB0', 'i '),
                                      '\xE2\x84\xAA', 'k'),
                              '\\x[0-9A-F][0-9A-F]', ' ', 'g')) AS low
  FROM messages
), token_lists AS (
  SELECT *, list_concat(
           CASE WHEN low = '' OR regexp_matches(low, '^[^a-z0-9_]+[a-z0-9_]') THEN [''] ELSE [] END,
           regexp_extract_all(low, '[a-z0-9_]+')) AS toks
  FROM decoded WHERE value_bytes IS NOT NULL
), tokens AS (
  SELECT topic, "partition", "offset", ts, window_end_ms, key, unnest(toks) AS word FROM token_lists
)
, bounds AS (SELECT topic, "partition", min("offset") AS e, max("offset") AS l FROM messages GROUP BY ALL),
req AS (SELECT DISTINCT request_id, topic, "partition", start_offset FROM replay_requests),
eff AS (
  SELECT r.request_id, r.topic, r."partition",
         CASE WHEN r.start_offset = -2 OR r.start_offset < b.e THEN b.e ELSE r.start_offset END AS s
  FROM req r JOIN bounds b USING (topic, "partition")
  WHERE r.start_offset <> -1 AND r.start_offset <= b.l
)
SELECT e.request_id, t.word, count(*)::BIGINT AS count
FROM eff e JOIN tokens t ON t.topic = e.topic AND t."partition" = e."partition" AND t."offset" >= e.s
GROUP BY ALL
