-- Commits that moved a group backwards on a partition.
WITH c AS (SELECT DISTINCT group_id, topic, "partition", committed_at, committed_offset FROM committed_offsets),
l AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                            ORDER BY committed_at, committed_offset) AS previous_offset FROM c)
SELECT group_id, topic, "partition", committed_at, committed_offset, previous_offset,
       previous_offset - committed_offset AS rewound
FROM l WHERE committed_offset < previous_offset
