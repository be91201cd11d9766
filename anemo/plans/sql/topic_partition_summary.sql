-- Messages, null values, offsets, publish times and bytes per topic partition.
SELECT topic, "partition", count(*) AS messages, count(*) - count(value) AS null_values,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       min("timestamp") AS first_published, max("timestamp") AS last_published,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes
FROM topic_messages GROUP BY 1, 2
