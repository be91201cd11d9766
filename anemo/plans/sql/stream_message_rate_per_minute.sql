-- Messages and value bytes per topic partition and UTC publish minute.
SELECT topic, "partition", to_timestamp(floor(epoch_us("timestamp") / 60000000) * 60) AS minute_start,
       count(*) AS messages, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes
FROM topic_messages GROUP BY 1, 2, 3
