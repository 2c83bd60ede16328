WITH latest AS (
  SELECT topic, "partition", batch_id, start_offset, end_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, batch_id, "partition" ORDER BY planned_at DESC) AS r
    FROM batch_offsets) WHERE r = 1
), per_batch AS (
  SELECT topic, "partition", batch_id,
         bool_or(end_offset < start_offset) AS neg,
         count(DISTINCT (start_offset, end_offset)) > 1 AS conflict
  FROM batch_offsets GROUP BY ALL
), ordered AS (
  SELECT l.*, lag(end_offset) OVER (PARTITION BY topic, "partition" ORDER BY batch_id) AS prev_end, p.neg, p.conflict
  FROM latest l JOIN per_batch p USING (topic, "partition", batch_id)
)
SELECT topic, "partition", batch_id, 'negative_range' AS problem FROM ordered WHERE neg
UNION ALL SELECT topic, "partition", batch_id, 'conflicting_replan' FROM ordered WHERE conflict
UNION ALL SELECT topic, "partition", batch_id, 'gap' FROM ordered WHERE start_offset > prev_end
UNION ALL SELECT topic, "partition", batch_id, 'overlap' FROM ordered WHERE start_offset < prev_end
