-- Offset range, selected and read messages per selection and topic partition.
WITH pos AS (
  SELECT topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS position
  FROM committed_offsets WHERE group_id = 'readings-loader' GROUP BY 1, 2
), chosen AS (
  SELECT 'committed' AS selection, m.topic, m."partition", m."offset", pos.position IS NULL OR m."offset" >= pos.position AS picked
  FROM topic_messages m LEFT JOIN pos ON pos.topic = m.topic AND pos."partition" = m."partition"
  UNION ALL
  SELECT 'time', topic, "partition", "offset", "timestamp" >= '2026-02-03 00:00:00+00' AND "timestamp" < '2026-02-04 00:00:00+00'
  FROM topic_messages
), ranges AS (
  SELECT selection, topic, "partition", coalesce(min("offset") FILTER (WHERE picked), max("offset") + 1) AS start_offset,
         coalesce(max("offset") FILTER (WHERE picked), max("offset")) + 1 AS end_offset,
         count(*) FILTER (WHERE picked) AS selected_messages
  FROM chosen GROUP BY 1, 2, 3
)
SELECT r.*, (SELECT count(*) FROM topic_messages m WHERE m.topic = r.topic AND m."partition" = r."partition"
               AND m."offset" >= r.start_offset AND m."offset" < r.end_offset) AS read_messages
FROM ranges r
