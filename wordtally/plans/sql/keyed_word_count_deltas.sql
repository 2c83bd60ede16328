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
, counted AS (
  SELECT topic, window_end_ms, key, word, count(*) AS count FROM tokens GROUP BY ALL
), active AS (
  SELECT DISTINCT topic, window_end_ms, key FROM counted
), pairs AS (
  SELECT topic, window_end_ms, key, word FROM counted
  UNION
  SELECT topic, window_end_ms + 10000, key, word FROM counted
)
SELECT p.topic, p.window_end_ms, p.key, p.word, coalesce(c.count, 0)::BIGINT AS count,
       coalesce(b.count, 0)::BIGINT AS previous_count, (coalesce(c.count, 0) - coalesce(b.count, 0))::BIGINT AS delta
FROM pairs p
JOIN active a ON a.topic = p.topic AND a.window_end_ms = p.window_end_ms AND a.key IS NOT DISTINCT FROM p.key
LEFT JOIN counted c ON c.topic = p.topic AND c.window_end_ms = p.window_end_ms AND c.word = p.word
  AND c.key IS NOT DISTINCT FROM p.key
LEFT JOIN counted b ON b.topic = p.topic AND b.window_end_ms = p.window_end_ms - 10000 AND b.word = p.word
  AND b.key IS NOT DISTINCT FROM p.key
