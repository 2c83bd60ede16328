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
), latest AS (
  SELECT topic, batch_id, "partition", start_offset, end_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, batch_id, "partition" ORDER BY planned_at DESC) AS r
    FROM batch_offsets) WHERE r = 1
), tagged AS (
  SELECT l.topic, l.batch_id, d."partition", d."offset", d.key, d.ts, d.value_bytes
  FROM latest l JOIN decoded d ON d.topic = l.topic AND d."partition" = l."partition"
   AND d."offset" >= l.start_offset AND d."offset" < l.end_offset
), tagged_tokens AS (
  SELECT l.topic, l.batch_id, t.key, t.word
  FROM latest l JOIN tokens t ON t.topic = l.topic AND t."partition" = l."partition"
   AND t."offset" >= l.start_offset AND t."offset" < l.end_offset
), batch_words AS (
  SELECT topic, batch_id, word, count(*)::BIGINT AS count FROM tagged_tokens GROUP BY ALL
)
SELECT topic, batch_id, word || chr(9) || count::VARCHAR AS line FROM batch_words
