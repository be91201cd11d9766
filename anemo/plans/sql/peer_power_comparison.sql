-- Each turbine's mean power beside the mean power of all others in the same wind.
WITH p AS (SELECT coalesce(lo, -1e308) AS lo, coalesce(hi, 1e308) AS hi FROM field_specs WHERE column_name = 'power'),
w AS (SELECT coalesce(lo, -1e308) AS lo, coalesce(hi, 1e308) AS hi FROM field_specs WHERE column_name = 'wind_speed'), r AS (
  SELECT turbine_id, floor(wind_speed) AS ws_bin, power FROM stored_readings
  WHERE turbine_id IS NOT NULL AND power BETWEEN (SELECT lo FROM p) AND (SELECT hi FROM p)
    AND wind_speed BETWEEN (SELECT lo FROM w) AND (SELECT hi FROM w)
), own AS (SELECT DISTINCT turbine_id, ws_bin FROM r), expected AS (
  SELECT own.turbine_id, own.ws_bin, avg(r.power) AS expected
  FROM own JOIN r ON r.ws_bin = own.ws_bin AND r.turbine_id <> own.turbine_id GROUP BY 1, 2
)
SELECT turbine_id, count(*) AS readings, avg(power) AS avg_power, avg(expected) AS expected_power,
       avg(power) / avg(expected) AS power_ratio
FROM r JOIN expected USING (turbine_id, ws_bin) GROUP BY turbine_id
