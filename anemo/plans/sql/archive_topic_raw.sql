-- Messages per topic partition and UTC publish date, with their offset range.
SELECT topic, "partition",
       DATE '1970-01-01' + CAST(floor(epoch_us("timestamp") / 86400000000) AS INTEGER) AS publish_date,
       count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset
FROM topic_messages GROUP BY 1, 2, 3
