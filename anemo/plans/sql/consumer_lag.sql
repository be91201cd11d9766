-- Committed position, end offset and messages left per group and partition.
WITH pos AS (
  SELECT group_id, topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS position
  FROM committed_offsets GROUP BY 1, 2, 3
), parts AS (
  SELECT topic, "partition", max("offset") + 1 AS end_offset FROM topic_messages GROUP BY 1, 2
), pairs AS (
  SELECT g.group_id, p.topic, p."partition", p.end_offset
  FROM (SELECT DISTINCT group_id FROM committed_offsets) g CROSS JOIN parts p
)
SELECT pr.group_id, pr.topic, pr."partition", pos.position, pr.end_offset,
       (SELECT count(*) FROM topic_messages m WHERE m.topic = pr.topic AND m."partition" = pr."partition"
          AND (pos.position IS NULL OR m."offset" >= pos.position)) AS lag_messages
FROM pairs pr LEFT JOIN pos ON pos.group_id = pr.group_id AND pos.topic = pr.topic AND pos."partition" = pr."partition"
