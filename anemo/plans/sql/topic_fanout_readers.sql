-- Each reader sees every message once: the topic's own counts per partition, once per reader.
SELECT r.reader, m.topic, m."partition", count(*) AS messages, min(m."offset") AS min_offset,
       max(m."offset") AS max_offset
FROM topic_messages m CROSS JOIN (VALUES ('readings-loader'), ('topic-inspector')) AS r(reader)
GROUP BY 1, 2, 3
