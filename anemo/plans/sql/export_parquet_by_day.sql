-- Rows per calendar day at UTC-06:00 (null for rows without a time), with their lowest and highest id.
SELECT CASE WHEN "timestamp" IS NOT NULL THEN
         DATE '1970-01-01' + CAST(floor((epoch_us("timestamp") - 21600000000) / 86400000000) AS INTEGER) END
         AS local_date,
       count(*) AS readings, min(id) AS min_id, max(id) AS max_id
FROM stored_readings GROUP BY 1
