-- Message values that occur at two or more positions.
SELECT value, count(*) AS copies, count(DISTINCT "partition") AS partitions,
       min("timestamp") AS first_published, max("timestamp") AS last_published
FROM topic_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1
