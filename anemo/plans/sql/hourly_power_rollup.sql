-- Power totals per hour and turbine, per hour, and overall.
WITH r AS (
  SELECT to_timestamp(floor(epoch_us("timestamp") / 3600000000) * 3600) AS hour_start, turbine_id,
         CASE WHEN NOT isnan(power) THEN power END AS power
  FROM stored_readings WHERE turbine_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT 'turbine' AS level, hour_start, turbine_id, count(*) AS readings, sum(power) AS sum_power FROM r GROUP BY 2, 3
UNION ALL
SELECT 'hour', hour_start, NULL, count(*), sum(power) FROM r GROUP BY 2
UNION ALL
SELECT 'all', NULL, NULL, count(*), sum(power) FROM r
