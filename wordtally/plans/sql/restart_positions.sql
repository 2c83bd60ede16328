WITH last AS (
  SELECT topic, "partition", max(batch_id) AS b FROM batch_offsets GROUP BY ALL
), rows_b AS (
  SELECT o.* FROM batch_offsets o JOIN last l ON o.topic = l.topic AND o."partition" = l."partition" AND o.batch_id = l.b
), agg AS (
  SELECT topic, "partition", batch_id, bool_or(committed) AS done,
         arg_max(start_offset, planned_at) AS s, arg_max(end_offset, planned_at) AS e
  FROM rows_b GROUP BY ALL
)
SELECT topic, "partition",
       CASE WHEN done THEN batch_id + 1 ELSE batch_id END AS next_batch_id,
       NOT done AS rerun,
       CASE WHEN done THEN e ELSE s END AS start_offset,
       CASE WHEN done THEN NULL ELSE e END::BIGINT AS end_offset
FROM agg
