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
, spans AS (SELECT topic, "partition", min("offset") AS e, max("offset") AS l FROM messages GROUP BY ALL),
grid AS (SELECT topic, "partition", unnest(range(0, (l - e) // 500 + 1)) AS batch_id, e, l FROM spans),
ranges AS (SELECT topic, batch_id, "partition", e + 500 * batch_id AS start_offset, least(e + 500 * (batch_id + 1), l + 1) AS end_offset FROM grid)
SELECT r.topic, r.batch_id::BIGINT AS batch_id, r."partition", r.start_offset, r.end_offset, count(m."offset")::BIGINT AS messages
FROM ranges r LEFT JOIN messages m ON m.topic = r.topic AND m."partition" = r."partition"
  AND m."offset" >= r.start_offset AND m."offset" < r.end_offset
GROUP BY ALL
