-- Readings per UTC day, and the turbine-hours kept of the days before 2026-01-25.
SELECT DATE '1970-01-01' + floor(epoch_us("timestamp") / 86400000000)::INTEGER AS utc_date,
       coalesce("timestamp" < TIMESTAMPTZ '2026-01-25 00:00:00+00', false) AS retired, count(*) AS readings,
       CASE WHEN retired THEN count(DISTINCT (turbine_id, epoch_us("timestamp") // 3600000000)) FILTER (turbine_id IS NOT NULL) ELSE 0 END AS hourly_rows
FROM stored_readings GROUP BY 1, 2
