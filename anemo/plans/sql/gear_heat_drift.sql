-- Per turbine and local day (UTC-06:00) from 2026-01-25: gear temperature beside the line fitted to earlier days.
WITH s AS (
  SELECT max(coalesce(lo, -1e308)) FILTER (column_name = 'power') AS p0, max(coalesce(hi, 1e308)) FILTER (column_name = 'power') AS p1,
         max(coalesce(lo, -1e308)) FILTER (column_name = 'gear_temp') AS g0, max(coalesce(hi, 1e308)) FILTER (column_name = 'gear_temp') AS g1
  FROM field_specs
), d AS (
  SELECT DISTINCT * EXCLUDE (id) FROM stored_readings
), r AS (
  SELECT turbine_id, DATE '1970-01-01' + floor((epoch_us("timestamp") - 21600000000) / 86400000000)::INTEGER AS local_date, power, gear_temp
  FROM d, s
  WHERE turbine_id IS NOT NULL AND "timestamp" IS NOT NULL AND power BETWEEN p0 AND p1 AND gear_temp BETWEEN g0 AND g1
), l AS (
  SELECT turbine_id, regr_slope(gear_temp, power) AS a, regr_intercept(gear_temp, power) AS b
  FROM r WHERE local_date < DATE '2026-01-25'
  GROUP BY turbine_id HAVING count(*) >= 10 AND count(DISTINCT power) > 1
)
SELECT turbine_id, local_date, count(*) AS readings, avg(gear_temp) AS avg_gear_temp, avg(b + a * power) AS expected_gear_temp,
       avg(gear_temp) - avg(b + a * power) AS excess_temp
FROM r JOIN l USING (turbine_id)
WHERE local_date >= DATE '2026-01-25'
GROUP BY turbine_id, local_date
