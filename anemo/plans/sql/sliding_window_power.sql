-- One-hour windows starting every UTC quarter hour; each reading falls in four of them.
WITH r AS (
  SELECT turbine_id, epoch_us("timestamp") AS us, CASE WHEN NOT isnan(power) THEN power END AS power
  FROM stored_readings WHERE turbine_id IS NOT NULL AND "timestamp" IS NOT NULL
), w AS (
  SELECT turbine_id, power, (floor(us / 900000000) - k) * 900 AS start_s
  FROM r, range(0, 4) AS t(k)
)
SELECT turbine_id, to_timestamp(start_s) AS window_start, to_timestamp(start_s + 3600) AS window_end,
       count(*) AS readings, avg(power) AS avg_power
FROM w GROUP BY turbine_id, start_s
