-- Gear temperatures more than three population deviations from the turbine mean.
WITH v AS (SELECT id, turbine_id, gear_temp FROM stored_readings WHERE turbine_id IS NOT NULL AND isfinite(gear_temp)),
s AS (SELECT turbine_id, avg(gear_temp) AS m, stddev_pop(gear_temp) AS sd FROM v GROUP BY 1)
SELECT v.id, v.turbine_id, v.gear_temp, (v.gear_temp - s.m) / s.sd AS z
FROM v JOIN s USING (turbine_id) WHERE s.sd > 0 AND abs((v.gear_temp - s.m) / s.sd) > 3
