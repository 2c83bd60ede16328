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
), window_word_counts AS (
  SELECT topic, window_end_ms, word, count(*)::BIGINT AS count FROM tokens GROUP BY ALL
)
SELECT 'wordcount.results' AS topic, NULL::VARCHAR AS key, encode(word || chr(9) || count::VARCHAR) AS value FROM window_word_counts
